"""Exact percentiles for groups of any size.

Spark's ``percentile`` holds a group's distinct values in a single task's memory. This module counts each
group first. Small groups are sorted after a single shuffle. Large groups stay distributed: successively
finer histograms narrow down the bucket containing each target rank until one value remains.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sponsorscope.storage.scratch import materialize

MAX_SORTED_ROWS = 200_000
MAX_LISTED_GROUPS = 20_000

# Order-preserving buckets from coarse to fine: a width of about 0.2% of the value, then a thousandth
# of that, then the exact value.
_BUCKET_EXPRS = (
    "signum(_value) * floor(log1p(abs(_value)) * 512)",
    "signum(_value) * floor(log1p(abs(_value)) * 524288)",
    "_value",
)


def aggregate_with_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[str],
    value: str,
    percentiles: Mapping[str, float],
    max_sorted_rows: int = MAX_SORTED_ROWS,
    weight: str = "1",
) -> DataFrame:
    """Group by ``keys`` and return the SQL ``aggregates`` followed by the named percentiles of ``value``.

    ``value`` is a SQL expression that yields finite numbers. Nulls are ignored, and an all-null group
    has null percentiles. Percentile p of n values is linearly interpolated at zero-based position p(n-1).
    ``weight`` is a SQL expression giving each row's frequency as a positive integer.
    ``df`` is scanned more than once, so it should be materialized.
    """
    df = df.selectExpr(
        "*",
        f"xxhash64({', '.join(keys)}) AS _hash",
        f"double({value}) AS _value",
        f"bigint({weight}) AS _weight",
    )
    agg_columns = [F.expr(aggregate) for aggregate in aggregates]
    small_df, large_df = _split_by_group_size(df, max_sorted_rows)
    result_df = _percentiles_by_sorting(small_df, keys, agg_columns, percentiles)
    if large_df is None:
        return result_df

    group_expr = f"struct({', '.join(keys)}) AS _group"
    aggregates_df = (
        large_df.groupBy(*keys).agg(*agg_columns).selectExpr("*", group_expr)
    )
    percentiles_df = _percentiles_by_histogram(
        large_df.selectExpr(group_expr, "_value", "_weight"),
        percentiles,
        max_sorted_rows,
    )
    return result_df.unionByName(
        aggregates_df.join(percentiles_df, "_group", "left").drop("_group")
    )


def _split_by_group_size(
    df: DataFrame, max_sorted_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of small groups and the rows of large groups (None if there are no large groups).

    Groups are counted by key hash. A collision only routes both groups to the same path, and both paths are exact.
    """
    large_hashes_df = (
        df.groupBy("_hash").count().filter(f"count > {max_sorted_rows}").select("_hash")
    )
    hash_rows = large_hashes_df.take(MAX_LISTED_GROUPS + 1)
    if not hash_rows:
        return df, None
    if len(hash_rows) > MAX_LISTED_GROUPS:
        materialized_df = materialize(large_hashes_df)
        return df.join(materialized_df, "_hash", "left_anti"), df.join(
            materialized_df, "_hash", "left_semi"
        )
    is_large = f"_hash IN ({', '.join(f'{row[0]}L' for row in hash_rows)})"
    return df.filter(f"NOT {is_large}"), df.filter(is_large)


def _percentiles_by_sorting(
    df: DataFrame,
    keys: Sequence[str],
    agg_columns: Sequence[Column],
    percentiles: Mapping[str, float],
) -> DataFrame:
    """Compute percentiles over a sorted window. The aggregation reuses its partitioning, so there is one shuffle."""
    window = f"PARTITION BY _hash, {', '.join(keys)} ORDER BY _value NULLS LAST"
    unbounded_window = (
        f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    ranked_df = df.selectExpr(
        "*",
        f"sum(_weight) OVER ({window} ROWS UNBOUNDED PRECEDING) - _weight AS _before",
        f"sum(if(_value IS NULL, 0, _weight)) OVER ({unbounded_window}) AS _size",
    )
    return (
        ranked_df.groupBy("_hash", *keys)
        .agg(*agg_columns, *_build_interpolation_columns(percentiles))
        .drop("_hash")
    )


def _percentiles_by_histogram(
    df: DataFrame, percentiles: Mapping[str, float], max_sorted_rows: int
) -> DataFrame:
    """Compute percentiles by counting values per bucket and refining only the buckets that contain a target rank."""
    values_df = df.filter("_value IS NOT NULL").selectExpr(
        "*", "0L AS _before", "bigint(NULL) AS _size"
    )
    for bucket_expr in _BUCKET_EXPRS[:-1]:
        values_df = values_df.selectExpr("*", f"{bucket_expr} AS _cell")
        target_buckets_df = materialize(
            _find_target_buckets(values_df, percentiles.values()).drop("_weight")
        )
        candidates_df = values_df.drop("_before", "_size").join(
            target_buckets_df, ["_group", "_cell"]
        )
        values_df = materialize(
            candidates_df.groupBy("_group", "_value", "_before", "_size").agg(
                F.expr("sum(_weight) AS _weight")
            )
        )
        if values_df.count() <= max_sorted_rows:
            break
    exact_df = _find_target_buckets(
        values_df.selectExpr("*", f"{_BUCKET_EXPRS[-1]} AS _cell"), percentiles.values()
    )
    return (
        exact_df.withColumnRenamed("_cell", "_value")
        .groupBy("_group")
        .agg(*_build_interpolation_columns(percentiles))
    )


def _find_target_buckets(values_df: DataFrame, quantiles: Iterable[float]) -> DataFrame:
    """Return the buckets that contain a target rank, each with the count of preceding values in its group.

    In the input, ``_before`` is the rank offset of a value's parent bucket, so it also identifies that bucket.
    """
    counts_df = values_df.groupBy("_group", "_before", "_size", "_cell").agg(
        F.expr("sum(_weight) AS _weight")
    )
    cumulative_df = counts_df.selectExpr(
        "_group",
        "_cell",
        "_weight",
        "_before + sum(_weight) OVER (PARTITION BY _group, _before ORDER BY _cell) - _weight AS _before",
        "coalesce(_size, sum(_weight) OVER (PARTITION BY _group, _before)) AS _size",
    )
    return cumulative_df.filter(
        " OR ".join(
            _contains_rank_sql(rounding, p)
            for p in quantiles
            for rounding in ("floor", "ceil")
        )
    )


def _rank_position_sql(quantile: float, size_expr: str = "_size") -> str:
    return f"{float(quantile)!r}D * ({size_expr} - 1)"


def _contains_rank_sql(rounding: str, quantile: float) -> str:
    rank = f"{rounding}({_rank_position_sql(quantile)})"
    return f"({rank} >= _before AND {rank} < _before + _weight)"


def _build_interpolation_columns(percentiles: Mapping[str, float]) -> list[Column]:
    columns = []
    for name, quantile in percentiles.items():
        low, high = (
            f"max(if({_contains_rank_sql(rounding, quantile)}, _value, NULL))"
            for rounding in ("floor", "ceil")
        )
        position = _rank_position_sql(quantile, "max(_size)")
        columns.append(
            F.expr(
                f"{low} + ({high} - {low}) * ({position} - floor({position})) AS {name}"
            )
        )
    return columns

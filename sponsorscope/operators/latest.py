"""Deduplicate records by key, keeping the latest version."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sponsorscope.operators import screening


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the full row with the highest ``version`` expressions for each key.

    Spark also applies the rank filter before the shuffle, so each task emits at most one row per key
    regardless of the number of duplicates. Putting the key's hash first lets both sorts compare eight
    bytes instead of identifiers with a long common prefix.
    """
    keys_sql = ", ".join(keys)
    order_sql = ", ".join(f"{expr} DESC" for expr in version)
    row_number_expr = f"row_number() OVER (PARTITION BY xxhash64({keys_sql}), {keys_sql} ORDER BY {order_sql}) AS _age"
    return rows.selectExpr("*", row_number_expr).filter("_age = 1").drop("_age")


def drop_superseded(
    rows: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Deduplicate like ``latest_per_key``, but sort and shuffle only rows whose key may be duplicated.

    Best for wide rows with mostly unique keys. ``rows`` is counted eagerly and scanned more than
    once, so it should be materialized.
    """
    row_count = rows.count()
    if row_count <= screening.MAX_UNSCREENED_ROWS:
        return latest_per_key(rows, keys, version)
    maybe_duplicate = screening.build_duplicate_key_filter(rows, keys, row_count)
    return rows.filter(~maybe_duplicate).union(
        latest_per_key(rows.filter(maybe_duplicate), keys, version)
    )


def filter_new_or_updated(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    keys: Sequence[str],
    version: Sequence[str],
) -> DataFrame:
    """Return incoming rows with a new key or a higher version. Both inputs must have one row per key.

    The existing row being replaced is added as the struct column ``previous``, which is null for new keys.
    """
    previous_df = existing_df.selectExpr(*keys, "struct(*) AS previous").hint("merge")
    previous_version = ", ".join(f"previous.{column}" for column in version)
    return incoming_df.join(previous_df, list(keys), "left").filter(
        f"previous.{keys[0]} IS NULL OR struct({', '.join(version)}) > struct({previous_version})"
    )

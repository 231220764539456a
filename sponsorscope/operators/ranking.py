"""Row ranking within groups of any size. The sort order must be total, with no ties within a group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sponsorscope.functions.text import ColumnOrName
from sponsorscope.storage.scratch import materialize


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    k: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their one-based rank in ``rank_column``.

    For ``k`` up to the window group limit threshold, Spark limits each group per task before the shuffle.
    Above it, a window would sort an entire group in one task, so rows are numbered by range partition instead.
    """
    if k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return df.withColumn(rank_column, row_number).filter(f"{rank_column} <= {k}")
    top_df = add_row_numbers(df, keys, order, rank_column).filter(
        f"{rank_column} <= {k}"
    )
    return top_df.withColumn(rank_column, F.col(rank_column).cast("int"))


def add_row_numbers(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], rank_column: str
) -> DataFrame:
    """Add one-based row numbers within each group, or across the whole DataFrame if ``keys`` is empty.

    Range partitioning spreads a large group across tasks, and each task numbers its own partition. A window
    over just one count per partition and group then computes the offsets. The sorted rows are materialized
    first because partition boundaries are sampled and must not change between reads.
    """
    group_expr = f"struct({', '.join(keys)})" if keys else "0"
    sorted_df = materialize(
        df.orderBy(*keys, *order).selectExpr(
            "*",
            f"{group_expr} AS _group",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _place",
        )
    )
    offsets_df = (
        sorted_df.groupBy("_group", "_range")
        .agg(F.expr("count(*) AS size"), F.expr("min(_place) AS start"))
        .selectExpr(
            "_group",
            "_range",
            "sum(size) OVER (PARTITION BY _group ORDER BY _range) - size - start + 1 AS _shift",
        )
    )
    return sorted_df.join(offsets_df, ["_group", "_range"]).selectExpr(
        *df.columns, f"_place + _shift AS {rank_column}"
    )

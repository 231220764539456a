"""Per-group modes, computed from counts so that no task holds all of a group's values in memory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def max_by_weight(value: str, weight: str) -> Column:
    """Return an aggregate that selects the non-null value with the highest weight. Ties go to the smallest value."""
    return F.expr(
        f"min(if({value} IS NULL, NULL, struct(-{weight} AS rank, {value} AS value))).value"
    )


def mode_per_group(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return each group's most frequent non-null value. Groups with only nulls are omitted."""
    counts_df = df.filter(f"{column} IS NOT NULL").groupBy(*keys, column).count()
    return counts_df.groupBy(*keys).agg(max_by_weight(column, "count").alias(column))

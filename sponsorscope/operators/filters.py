"""Filters on columns that are expensive to compute."""

from pyspark.sql import DataFrame


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """Drop rows where a computed column is null, evaluating the column only once.

    Predicate pushdown would inline the column's entire expression into a plain filter. Exploding a
    single-element array blocks the pushdown. The column moves to the end of the schema.
    """
    exploded_df = df.selectExpr(
        f"* EXCEPT ({column})", f"explode(array({column})) AS {column}"
    )
    return exploded_df.filter(f"{column} IS NOT NULL")

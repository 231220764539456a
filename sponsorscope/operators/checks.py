"""Data quality checks. Each returns the violating rows, so an empty result means the check passed."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsorscope.functions.text import sql_string
from sponsorscope.operators.screening import build_null_safe_join_condition
from sponsorscope.operators.union import union_all


def find_null_rows(df: DataFrame, column: str) -> DataFrame:
    """Return the rows in which a required column is null."""
    return df.filter(f"{column} IS NULL")


def count_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each distinct key with its ``row_count``. Nulls are treated as equal."""
    return df.groupBy(*keys).agg(F.expr("count(*) AS row_count"))


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the single-column or composite keys that appear in more than one row."""
    return count_by_key(df, keys).filter("row_count > 1")


def find_unexpected_values(
    df: DataFrame, column: str, accepted_values: Sequence[str]
) -> DataFrame:
    """Return each non-null value not in ``accepted_values`` as ``bad_value``, with its ``row_count``."""
    invalid_df = df.filter(
        f"{column} NOT IN ({', '.join(map(sql_string, accepted_values))})"
    )
    return count_by_key(invalid_df.selectExpr(f"{column} AS bad_value"), ["bad_value"])


def find_orphan_rows(
    child_df: DataFrame, parent_df: DataFrame, column: str
) -> DataFrame:
    """Return the child rows whose non-null foreign key ``column`` has no matching parent row."""
    return child_df.filter(f"{column} IS NOT NULL").join(
        parent_df.select(column), column, "left_anti"
    )


def control_totals(
    tables: Mapping[str, DataFrame], measure_exprs: Mapping[str, str]
) -> DataFrame:
    """Return each table's row count and the sum of its SQL measure, for reconciling two copies of the table."""
    return union_all(
        df.selectExpr(
            f"{sql_string(name)} AS table_name",
            "count(*) AS row_count",
            f"coalesce(sum({measure_exprs[name]}), 0) AS control_total",
        )
        for name, df in tables.items()
    )


def count_changes(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str], measure_expr: str
) -> DataFrame:
    """Count inserted, updated, deleted and unchanged rows by key, and sum ``measure_expr`` over ``new_df``.

    Comparisons are null-safe, and doubles use an absolute tolerance of 1e-6. The other columns are
    compared as a single 64-bit hash to avoid shuffling full rows.
    """
    double_columns = [name for name, dtype in new_df.dtypes if dtype == "double"]
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_args = ", ".join(
        f"{name}, {name} IS NULL"
        for name in new_df.columns
        if name not in double_columns
    )
    row_struct = f"struct({', '.join([f'xxhash64({hash_args or 0}) AS _digest', *double_columns])})"
    tolerance_checks = (
        f"(old.{name} <=> new.{name} OR abs(old.{name} - new.{name}) <= 1e-6)"
        for name in double_columns
    )
    is_unchanged = " AND ".join(["old._digest = new._digest", *tolerance_checks])
    joined_df = (
        old_df.selectExpr(*keys, f"{row_struct} AS old")
        .alias("was")
        .join(
            new_df.selectExpr(
                *keys, f"{row_struct} AS new", f"{measure_expr} AS figure"
            ).alias("now"),
            build_null_safe_join_condition(
                [f"was.{name}" for name in keys], [f"now.{name}" for name in keys]
            ),
            "full",
        )
    )
    change_expr = f"""CASE
        WHEN old IS NULL THEN 'inserted'
        WHEN new IS NULL THEN 'deleted'
        ELSE if({is_unchanged}, 'unchanged', 'updated')
    END"""
    return joined_df.selectExpr(f"{change_expr} AS change", "figure").selectExpr(
        *(
            f"count_if(change = '{change}') AS {change}"
            for change in ("inserted", "updated", "deleted", "unchanged")
        ),
        "coalesce(sum(figure), 0) AS control_total",
    )

"""Fiscal year coverage, and year-over-year comparisons restricted to overlapping months."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsorscope.plans.cases import IS_SPONSORED


def fiscal_coverage(fact: DataFrame) -> DataFrame:
    """Summarize the coverage of each loaded fiscal year. A month is covered if it has at least one case."""
    month_count_expr = "bigint(bit_count(bit_or(shiftleft(1, month(decision_date)))))"
    return fact.groupBy("fiscal_year").agg(
        F.expr("min(decision_date) AS first_decision"),
        F.expr("max(decision_date) AS last_decision"),
        F.expr(f"{month_count_expr} AS months_covered"),
        F.expr(f"{month_count_expr} = 12 AS is_complete"),
        F.expr("count(*) AS applications"),
        F.expr(f"count_if({IS_SPONSORED}) AS certified_h1b"),
    )


def get_reference_years(coverage: DataFrame) -> DataFrame:
    """Return one row of reference years for reports. The default is the latest complete year, else the latest."""
    latest_complete_expr = "max(fiscal_year) FILTER (WHERE is_complete)"
    return coverage.selectExpr(
        "max(fiscal_year) AS latest_year",
        "max(fiscal_year) FILTER (WHERE certified_h1b > 0) AS latest_sponsored_year",
        f"{latest_complete_expr} AS latest_complete_year",
        f"coalesce({latest_complete_expr}, max(fiscal_year)) AS default_year",
    )


def monthly_counts(fact: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Count certified H-1B cases by year, month and ``dimensions``. Groups with only other cases get 0."""
    month = F.expr("month(decision_date) AS month")
    return fact.groupBy("fiscal_year", month, *dimensions).agg(
        F.expr(f"count_if({IS_SPONSORED}) AS sponsored")
    )


def find_overlapping_months(counts: DataFrame) -> DataFrame:
    """Return the sorted ``months`` each year shares with ``fiscal_year - 1``, omitting years with no overlap."""
    years_by_month = counts.groupBy("month").agg(
        F.expr("collect_set(fiscal_year) AS years")
    )
    overlapping_months = years_by_month.selectExpr(
        "month",
        "explode(array_intersect(years, transform(years, year -> year + 1))) AS fiscal_year",
    )
    return overlapping_months.groupBy("fiscal_year").agg(
        F.expr("sort_array(collect_list(month)) AS months")
    )


def compare_years(
    counts: DataFrame,
    overlapping_months: DataFrame,
    dimensions: Sequence[str],
    *,
    keep_idle: bool = False,
) -> DataFrame:
    """Return ``prior_count`` and ``current_count`` by year and ``dimensions``, over the overlapping ``months``.

    With ``keep_idle``, a group whose cases in those months all fall in other years is included with zero counts.
    """
    nonzero_counts = counts.filter("sponsored > 0")
    periods = overlapping_months.selectExpr(
        "fiscal_year", "months", "explode(months) AS month"
    )
    stack_expr = "stack(2, fiscal_year, 0L, sponsored, fiscal_year + 1, sponsored, 0L)"
    period_counts = nonzero_counts.selectExpr(
        "month",
        *dimensions,
        f"{stack_expr} AS (fiscal_year, prior_count, current_count)",
    ).join(periods, ["fiscal_year", "month"])
    if keep_idle:
        zeros = nonzero_counts.selectExpr(
            "month", *dimensions, "0L AS prior_count", "0L AS current_count"
        ).distinct()
        period_counts = period_counts.unionByName(zeros.join(periods, "month"))
    return period_counts.groupBy("fiscal_year", *dimensions, "months").agg(
        F.expr("sum(prior_count) AS prior_count"),
        F.expr("sum(current_count) AS current_count"),
    )

"""Year-over-year growth reports. A partial year is compared only with the same months of the prior year."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sponsorscope.functions.dates import comparison_label, trend_label
from sponsorscope.functions.numbers import relative_change
from sponsorscope.plans.periods import (
    compare_years,
    monthly_counts,
    find_overlapping_months,
)
from sponsorscope.storage.scratch import materialize
from sponsorscope.warehouse import Warehouse

# Minimum prior-year application count. Percent change on a small base is misleading: 1 to 8 is +700%.
MIN_GROWTH_BASE = 20


def comparable_years(warehouse: Warehouse) -> DataFrame:
    """List the years whose loaded months overlap with the prior year's, with comparison labels."""
    return find_overlapping_months(
        monthly_counts(warehouse.fact_applications, [])
    ).select(
        "fiscal_year",
        F.array_join("months", ",").alias("months"),
        comparison_label("fiscal_year", "months").alias("comparison"),
        trend_label("fiscal_year", "months").alias("trend_period"),
    )


def role_growth(warehouse: Warehouse, labels: DataFrame) -> DataFrame:
    """Return overlapping ``months``, prior and current counts and ``pct_change`` per labeled role and comparable year.

    The fact table is scanned once to materialize monthly counts, which all comparisons reuse.
    """
    monthly_df = materialize(
        monthly_counts(warehouse.fact_applications, ["role_family"])
    )
    labeled_df = monthly_df.join(labels, "role_family", "left_semi")
    comparison_df = compare_years(
        labeled_df, find_overlapping_months(monthly_df), ["role_family"], keep_idle=True
    )
    return comparison_df.withColumn(
        "pct_change", relative_change("current_count", "prior_count")
    )


def same_month_growth(warehouse: Warehouse, labels: DataFrame) -> DataFrame:
    """Return each role's current and prior-year counts, with the overlapping months as a comma-separated string."""
    return role_growth(warehouse, labels).selectExpr(
        "fiscal_year",
        "role_family",
        "array_join(months, ',') AS months",
        "prior_count",
        "current_count",
    )


def growth_ranking(
    warehouse: Warehouse, labels: DataFrame, min_base: int = MIN_GROWTH_BASE
) -> DataFrame:
    """Rank each year's roles by growth, flagging the direction and whether the prior count meets ``min_base``."""
    rank_window = "PARTITION BY fiscal_year ORDER BY pct_change DESC, current_count DESC, role_family"
    return (
        role_growth(warehouse, labels)
        .filter("prior_count > 0")
        .selectExpr(
            "* EXCEPT (months)",
            "if(pct_change >= 0, 'Growing', 'Shrinking') AS direction",
            f"prior_count >= {min_base} AS enough_base",
            f"row_number() OVER ({rank_window}) AS row_position",
        )
    )


def state_role_growth(
    warehouse: Warehouse, min_base: int = MIN_GROWTH_BASE
) -> DataFrame:
    """Return each role's growth per worksite state, along with its national growth."""
    group_keys = ["role_family", "worksite_state"]
    monthly_df = materialize(monthly_counts(warehouse.fact_applications, group_keys))
    comparison_df = compare_years(
        monthly_df, find_overlapping_months(monthly_df), group_keys
    ).drop("months")
    national_window = Window.partitionBy("fiscal_year", "role_family")
    national_totals = (
        F.sum(column).over(national_window)
        for column in ("current_count", "prior_count")
    )
    return comparison_df.withColumns(
        {
            "pct_change": relative_change("current_count", "prior_count", min_base),
            "national_pct_change": relative_change(*national_totals, min_base),
        }
    ).filter("worksite_state IS NOT NULL")

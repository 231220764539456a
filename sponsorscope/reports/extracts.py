"""Tidy, labeled and ranked tables for a business-intelligence tool."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsorscope.functions.dates import comparison_label
from sponsorscope.operators.ranking import add_row_numbers
from sponsorscope.plans.wages import PERCENTILES
from sponsorscope.reports import gold
from sponsorscope.reports.growth import role_growth
from sponsorscope.reports.roles import filter_reported_roles, with_role_names
from sponsorscope.reports.sponsors import (
    get_sponsor_sort_order,
    reported_sponsors,
    with_new_hire_decisions,
)
from sponsorscope.warehouse import Warehouse


def sponsors(warehouse: Warehouse, labels: DataFrame) -> DataFrame:
    """Rank sponsors within each reported role and year, with median wage and new-hire petition outcomes."""
    sponsors_df = with_new_hire_decisions(
        reported_sponsors(warehouse, labels), warehouse
    ).drop("employer_key")
    ranked_df = add_row_numbers(
        with_role_names(sponsors_df, labels),
        ["fiscal_year", "role"],
        get_sponsor_sort_order(),
        "rank_in_role",
    )
    return ranked_df.selectExpr(
        "employer",
        "hq_state",
        "fiscal_year",
        "role",
        "role_group",
        "certified_applications",
        "entry_level",
        "new_hires",
        "median_wage",
        "uscis_new_approved",
        "uscis_new_denied",
        "int(rank_in_role) AS rank_in_role",
    )


def wages(warehouse: Warehouse, labels: DataFrame) -> DataFrame:
    """Return national wage percentiles per reported role, year and official wage level."""
    national_wages_df = gold.role_wages(warehouse).filter(
        "worksite_state = 'ALL' AND wage_level IN ('I', 'II', 'III', 'IV', 'ALL')"
    )
    return with_role_names(
        filter_reported_roles(national_wages_df, labels), labels
    ).selectExpr(
        "fiscal_year", "role", "role_group", "wage_level", "applications", *PERCENTILES
    )


def states(warehouse: Warehouse, labels: DataFrame) -> DataFrame:
    """Rank worksite states within each reported role and year. Each window partition has one row per state."""
    rank_window = (
        "PARTITION BY fiscal_year, role ORDER BY certified_applications DESC, state"
    )
    return with_role_names(gold.state_role_year(warehouse, labels), labels).selectExpr(
        "fiscal_year",
        "role",
        "role_group",
        "state",
        "certified_applications",
        "median_wage",
        f"row_number() OVER ({rank_window}) AS rank_in_role",
    )


def leading_states(warehouse: Warehouse, labels: DataFrame, k: int = 15) -> DataFrame:
    """Return the top ``k`` states per role and year for the location chart, with no minimum application count."""
    return states(warehouse, labels).filter(F.col("rank_in_role") <= k)


def growth(warehouse: Warehouse, labels: DataFrame) -> DataFrame:
    """Return each labeled role's year-over-year change, with a description of the months compared."""
    growth_df = with_role_names(role_growth(warehouse, labels), labels)
    return growth_df.withColumn(
        "comparison", comparison_label("fiscal_year", "months")
    ).selectExpr(
        "fiscal_year",
        "comparison",
        "role",
        "role_group",
        "prior_count AS prior_year",
        "current_count AS this_year",
        "pct_change",
    )

"""Wage distribution by year, role, wage level and worksite state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsorscope.operators.percentiles import aggregate_with_percentiles
from sponsorscope.plans.cases import HAS_USABLE_WAGE, IS_SPONSORED

WAGE_GRAIN = ("fiscal_year", "role_family", "wage_level", "worksite_state")
PERCENTILES = {
    "p10_wage": 0.1,
    "p25_wage": 0.25,
    "median_wage": 0.5,
    "p75_wage": 0.75,
    "p90_wage": 0.9,
}


def expand_wage_rollups(fact: DataFrame) -> DataFrame:
    """Expand each usable wage to three rollup grains: wage level and state, wage level only, and role total."""
    return _expand_to_all_grains(_select_usable_wages(fact))


def wage_counts(fact: DataFrame) -> DataFrame:
    """Count ``filings`` per wage at the finest grain. Wages repeat, so this is far smaller than the fact table."""
    wages = _select_usable_wages(fact)
    return wages.groupBy(wages.columns).agg(F.expr("count(*) AS filings"))


def wage_distribution(counts: DataFrame) -> DataFrame:
    """Return the count and five exact percentiles for each group and subtotal, from materialized ``wage_counts``."""
    return aggregate_with_percentiles(
        _expand_to_all_grains(counts),
        WAGE_GRAIN,
        ["sum(filings) AS applications"],
        "annual_wage",
        PERCENTILES,
        weight="filings",
    )


def _select_usable_wages(fact: DataFrame) -> DataFrame:
    """Select usable certified H-1B wages. A source value of ``ALL`` maps to unknown, as it is reserved for subtotals."""
    return fact.filter(f"{IS_SPONSORED} AND {HAS_USABLE_WAGE}").selectExpr(
        "fiscal_year",
        "role_family",
        "coalesce(nullif(wage_level, 'ALL'), 'Unknown') AS level",
        "coalesce(nullif(worksite_state, 'ALL'), 'UNKNOWN') AS state",
        "annual_wage",
    )


def _expand_to_all_grains(wages: DataFrame) -> DataFrame:
    stack_expr = "stack(3, level, state, level, 'ALL', 'ALL', 'ALL') AS (wage_level, worksite_state)"
    return wages.selectExpr("* EXCEPT (level, state)", stack_expr)

"""The six gold-layer aggregate tables for ad hoc queries. None contains case-level rows or internal keys."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsorscope.functions.numbers import whole_dollars
from sponsorscope.operators.percentiles import aggregate_with_percentiles
from sponsorscope.plans.cases import USABLE_WAGE, IS_SPONSORED
from sponsorscope.plans.employers import with_employer_names
from sponsorscope.plans.petitions import COUNT_COLUMNS, RATE_COLUMNS
from sponsorscope.plans.wages import PERCENTILES
from sponsorscope.reports.roles import filter_reported_roles
from sponsorscope.warehouse import Warehouse


def round_wages(df: DataFrame, *wage_columns: str) -> DataFrame:
    """Round the named wage columns to whole dollars."""
    return df.withColumns({column: whole_dollars(column) for column in wage_columns})


def employer_role_year(warehouse: Warehouse) -> DataFrame:
    """Return certified application counts and wages per employer, year and role, with employer names."""
    wage_columns = ("median_wage", "p25_wage", "p75_wage")
    return round_wages(warehouse.employer_role_year, *wage_columns).selectExpr(
        "display_name AS employer",
        "hq_state",
        "fiscal_year",
        "role_family",
        "certified_applications",
        "new_employment",
        "change_employer",
        "entry_level",
        "worksite_states",
        *wage_columns,
    )


def employer_state_role_year(warehouse: Warehouse) -> DataFrame:
    """Return application counts and median wage per employer, worksite state, role and year."""
    group_keys = ["fiscal_year", "role_family", "worksite_state"]
    metrics_df = aggregate_with_percentiles(
        warehouse.fact_applications.filter(
            f"{IS_SPONSORED} AND employer_key IS NOT NULL AND worksite_state IS NOT NULL"
        ),
        keys=["employer_key", *group_keys],
        aggregates=["count(*) AS certified_applications"],
        value=USABLE_WAGE,
        percentiles={"median_wage": 0.5},
    )
    enriched_df = with_employer_names(
        round_wages(metrics_df, "median_wage"), warehouse.employer_dimension
    )
    return enriched_df.selectExpr(
        "display_name AS employer", *group_keys, "certified_applications", "median_wage"
    )


def employer_approvals(warehouse: Warehouse) -> DataFrame:
    """Return petition outcomes per employer and year, with employer names and rates rounded to four decimals."""
    return with_employer_names(
        warehouse.employer_outcomes, warehouse.employer_dimension
    ).selectExpr(
        "display_name AS employer",
        "hq_state",
        "fiscal_year",
        "match_type",
        *COUNT_COLUMNS,
        *(f"round({rate}, 4) AS {rate}" for rate in RATE_COLUMNS),
    )


def state_role_year(warehouse: Warehouse, labels: DataFrame | None = None) -> DataFrame:
    """Return application counts, distinct sponsor counts and median wage per state, role and year.

    If ``labels`` is provided, only reported roles are aggregated.
    """
    fact_df = (
        warehouse.fact_applications
        if labels is None
        else filter_reported_roles(warehouse.fact_applications, labels)
    )
    metrics_df = aggregate_with_percentiles(
        fact_df.filter(f"{IS_SPONSORED} AND worksite_state IS NOT NULL"),
        keys=["fiscal_year", "worksite_state", "role_family"],
        aggregates=[
            "count(*) AS certified_applications",
            "count(DISTINCT employer_key) AS employers",
        ],
        value=USABLE_WAGE,
        percentiles={"median_wage": 0.5},
    )
    return round_wages(metrics_df, "median_wage").withColumnRenamed(
        "worksite_state", "state"
    )


def role_wages(warehouse: Warehouse) -> DataFrame:
    """Return the wage distribution rounded to whole dollars."""
    return round_wages(warehouse.wage_distribution, *PERCENTILES)


def coverage(warehouse: Warehouse) -> DataFrame:
    """Return the date range loaded for each fiscal year, oldest first."""
    return warehouse.fiscal_coverage.orderBy(F.asc("fiscal_year"))


TABLES: dict[str, Callable[[Warehouse], DataFrame]] = {
    "employer_role_year": employer_role_year,
    "employer_state_role_year": employer_state_role_year,
    "employer_approvals": employer_approvals,
    "state_role_year": state_role_year,
    "role_wages": role_wages,
    "coverage": coverage,
}

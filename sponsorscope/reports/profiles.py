"""Profiles of active sponsors, one row each, to help job seekers target their applications."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsorscope.functions.employers import possibly_cap_exempt
from sponsorscope.operators.percentiles import aggregate_with_percentiles
from sponsorscope.plans.cases import IS_SPONSORED
from sponsorscope.plans.employers import employer_sectors, with_employer_names
from sponsorscope.reports.gold import round_wages
from sponsorscope.reports.sponsors import with_new_hire_decisions
from sponsorscope.warehouse import Warehouse

PROFILE_GROUPS = ("analyst", "data_science", "ai", "data_engineering", "software")
MIN_FILINGS = 3

_ACTIVE_MONTHS = "count(DISTINCT trunc(decision_date, 'month'))"
_ACTIVITY_COLUMNS = (
    "filings_all",
    *(f"filings_{group}" for group in PROFILE_GROUPS),
    "active_months",
    "new_hires_latest_fy",
    "new_hire_share",
    "median_wage_data",
    "last_filing",
)


def _get_recent_applications(warehouse: Warehouse) -> DataFrame:
    """Return certified H-1B cases from the last two loaded years.

    The year filter enables partition pruning when the fact table is read from storage.
    """
    start_year = F.lit(warehouse.years.latest_year) - 1
    return warehouse.fact_applications.filter(IS_SPONSORED).filter(
        F.col("fiscal_year") >= start_year
    )


def recent_sponsors(warehouse: Warehouse, labels: DataFrame) -> DataFrame:
    """Summarize each employer's sponsorship activity over the last two loaded fiscal years.

    Unlike the other wage statistics, ``median_wage_data`` includes part-time jobs at their annualized rate.
    """
    recent_df = _get_recent_applications(warehouse).filter("employer_key IS NOT NULL")
    labeled_df = recent_df.join(
        labels.select("role_family", "profile_group"), "role_family", "left"
    )
    metrics_df = aggregate_with_percentiles(
        labeled_df.withColumn(
            "latest_year", F.lit(warehouse.years.latest_sponsored_year)
        ),
        keys=["employer_key"],
        aggregates=[
            "count(*) AS filings_all",
            *(
                f"count_if(profile_group = '{group}') AS filings_{group}"
                for group in PROFILE_GROUPS
            ),
            f"{_ACTIVE_MONTHS} AS active_months",
            "count_if(is_new_employment AND fiscal_year = latest_year) AS new_hires_latest_fy",
            "round(count_if(is_new_employment) / count(*), 3) AS new_hire_share",
            "max(decision_date) AS last_filing",
            "bool_or(is_willful_violator) AS willful_violator",
            "sort_array(collect_set(worksite_state)) AS states",
        ],
        value="if(is_data_role AND is_wage_valid, annual_wage, NULL)",
        percentiles={"median_wage_data": 0.5},
    )
    return (
        round_wages(metrics_df, "median_wage_data")
        .join(employer_sectors(recent_df), "employer_key", "left")
        .selectExpr(
            "employer_key",
            *_ACTIVITY_COLUMNS,
            "willful_violator",
            "naics_sector",
            "if(size(states) > 0, array_join(states, ','), NULL) AS worksite_states",
        )
    )


def sponsor_profiles(
    warehouse: Warehouse, labels: DataFrame, min_filings: int = MIN_FILINGS
) -> DataFrame:
    """Profile recent sponsors with no declared willful violation, adding the latest complete year's petition outcomes."""
    sponsors_df = recent_sponsors(warehouse, labels).filter(
        f"filings_all >= {min_filings} AND NOT willful_violator"
    )
    enriched_df = with_employer_names(
        sponsors_df, warehouse.employer_dimension
    ).withColumns(
        {
            "fiscal_year": F.lit(warehouse.years.latest_complete_year).cast("int"),
            "months_covered": F.lit(
                _get_recent_applications(warehouse)
                .selectExpr(_ACTIVE_MONTHS)
                .first()[0]
            ),
            "possibly_cap_exempt": possibly_cap_exempt("display_name", "naics_sector"),
        }
    )
    return with_new_hire_decisions(enriched_df, warehouse).selectExpr(
        "employer_key",
        "display_name AS employer",
        *_ACTIVITY_COLUMNS,
        "naics_sector",
        "bigint(months_covered) AS months_covered",
        "coalesce(uscis_new_approved, 0) AS uscis_new_approved",
        "coalesce(uscis_new_denied, 0) AS uscis_new_denied",
        "possibly_cap_exempt",
    )

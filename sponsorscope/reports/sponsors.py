"""Sponsor rankings and petition denial rate reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sponsorscope.functions.measures import denial_rate
from sponsorscope.operators.ranking import top_k
from sponsorscope.plans.cases import IS_SPONSORED
from sponsorscope.plans.employers import (
    employer_dimension,
    employer_role_year,
    employer_sectors,
)
from sponsorscope.plans.periods import get_reference_years
from sponsorscope.reports.gold import round_wages
from sponsorscope.reports.roles import filter_reported_roles, with_role_names
from sponsorscope.storage.scratch import materialize
from sponsorscope.warehouse import Warehouse

# Minimum decisions for a comparable denial rate, and minimum applications to count as a big sponsor.
MIN_DECISIONS = 20
BIG_SPONSOR_APPLICATIONS = 50

_ROLE_YEAR = ["fiscal_year", "role_family"]


def get_sponsor_sort_order() -> list[Column]:
    """Return the sort order for sponsors within a role and year. Names are unique, so there are no ties."""
    return [F.desc("certified_applications"), F.asc("employer")]


def reported_sponsors(warehouse: Warehouse, labels: DataFrame) -> DataFrame:
    """Return each employer's metrics per reported role and year, formatted for sponsor lists."""
    return round_wages(
        filter_reported_roles(warehouse.employer_role_year, labels), "median_wage"
    ).selectExpr(
        "employer_key",
        "display_name AS employer",
        "hq_state",
        *_ROLE_YEAR,
        "certified_applications",
        "entry_level",
        "new_employment AS new_hires",
        "median_wage",
    )


def with_new_hire_decisions(df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add yearly new-hire decision counts. These are employer-level totals, so never sum them across roles."""
    outcomes = warehouse.employer_outcomes.selectExpr(
        "employer_key",
        "fiscal_year",
        "new_employment_approved AS uscis_new_approved",
        "new_employment_denied AS uscis_new_denied",
    )
    return df.join(outcomes, ["employer_key", "fiscal_year"], "left")


def _prune_to_top_k_candidates(
    warehouse: Warehouse, labels: DataFrame, k: int
) -> Warehouse:
    """Rank by application count, then compute names and wages only for the top ``k`` employers, including ties."""
    fact = warehouse.fact_applications
    group_keys = ["employer_key", *_ROLE_YEAR]
    counts = (
        filter_reported_roles(fact, labels)
        .filter(f"{IS_SPONSORED} AND employer_key IS NOT NULL")
        .groupBy(group_keys)
        .count()
    )
    top_counts = top_k(
        counts, _ROLE_YEAR, [F.desc("count"), "employer_key"], k, "place"
    )
    thresholds = top_counts.groupBy(_ROLE_YEAR).agg(F.expr("min(count) AS bar"))
    candidate_keys = materialize(
        counts.join(thresholds, _ROLE_YEAR).filter("count >= bar").select(group_keys)
    )
    employers = employer_dimension(
        fact.join(candidate_keys, "employer_key", "left_semi")
    )
    pruned_warehouse = Warehouse()
    pruned_warehouse.use(
        "employer_role_year",
        employer_role_year(
            fact.join(candidate_keys, group_keys, "left_semi"), employers
        ),
    )
    return pruned_warehouse


def top_sponsors(warehouse: Warehouse, labels: DataFrame, k: int = 15) -> DataFrame:
    """Return the top ``k`` sponsors per reported role and year, with their median wages."""
    source_warehouse = (
        warehouse
        if warehouse.is_stored("employer_role_year")
        else _prune_to_top_k_candidates(warehouse, labels, k)
    )
    ranked_sponsors = top_k(
        reported_sponsors(source_warehouse, labels),
        _ROLE_YEAR,
        get_sponsor_sort_order(),
        k,
        "rank_in_role",
    )
    default_year = (
        get_reference_years(warehouse.fiscal_coverage).select("default_year").scalar()
    )
    return ranked_sponsors.selectExpr(
        *_ROLE_YEAR,
        "rank_in_role",
        "employer",
        "certified_applications",
        "entry_level",
        "new_hires",
        "median_wage",
    ).withColumn("is_default_year", F.col("fiscal_year") == default_year)


def denial_leaderboard(
    warehouse: Warehouse, labels: DataFrame, k: int = 25
) -> DataFrame:
    """Rank each role's ``k`` largest sponsors by new-hire denial rate, excluding those below ``MIN_DECISIONS``.

    If USCIS reports no denial count, the rate is null and the sponsor ranks last.
    """
    counts = filter_reported_roles(warehouse.sponsor_counts, labels).withColumnRenamed(
        "display_name", "employer"
    )
    ranked_sponsors = top_k(
        with_role_names(counts, labels),
        ["fiscal_year", "role"],
        get_sponsor_sort_order(),
        k,
        "rank_in_role",
    )
    sponsor_rates = with_new_hire_decisions(ranked_sponsors, warehouse).withColumns(
        {
            "decisions": F.expr(
                "coalesce(uscis_new_approved, 0) + coalesce(uscis_new_denied, 0)"
            ),
            "denial_rate": denial_rate("uscis_new_approved", "uscis_new_denied"),
        }
    )
    window_sql = "PARTITION BY fiscal_year, role ORDER BY denial_rate DESC NULLS LAST, rank_in_role"
    return sponsor_rates.filter(f"decisions >= {MIN_DECISIONS}").selectExpr(
        "fiscal_year",
        "role",
        f"row_number() OVER ({window_sql}) AS row_position",
        "employer",
        "rank_in_role",
        "decisions",
        "denial_rate",
    )


def lowest_denial_sponsors(warehouse: Warehouse, k: int = 25) -> DataFrame:
    """Return each role's sponsors with the lowest new-hire denial rates, ranking big and small ones separately.

    Approval and denial counts must both be non-null, so missing denials are not mistaken for a low rate.
    """
    sponsor_rates = (
        with_new_hire_decisions(warehouse.sponsor_counts, warehouse)
        .withColumn(
            "denial_rate", denial_rate("uscis_new_approved", "uscis_new_denied")
        )
        .selectExpr(
            "*",
            "display_name AS employer",
            "uscis_new_approved + uscis_new_denied AS decisions",
            f"certified_applications >= {BIG_SPONSOR_APPLICATIONS} AS is_big",
        )
        .filter(f"decisions >= {MIN_DECISIONS}")
    )
    group_keys = [*_ROLE_YEAR, "is_big"]
    return top_k(
        sponsor_rates,
        group_keys,
        ["denial_rate", *get_sponsor_sort_order()],
        k,
        "row_position",
    ).selectExpr(
        *group_keys,
        "row_position",
        "employer",
        "certified_applications",
        "decisions",
        "denial_rate",
    )


def denial_rates_by_sector(warehouse: Warehouse) -> DataFrame:
    """Aggregate decisions by year and industry sector, returning sector and overall denial rates for each year."""
    sector_totals = (
        warehouse.employer_outcomes.filter("fiscal_year IS NOT NULL")
        .join(employer_sectors(warehouse.fact_applications), "employer_key", "left")
        .groupBy("fiscal_year", "naics_sector")
        .agg(
            F.expr("count(*) AS employers"),
            F.expr("coalesce(sum(total_approved), 0) AS approved"),
            F.expr("coalesce(sum(total_denied), 0) AS denied"),
        )
    )
    yearly_totals = (
        F.sum(column).over(Window.partitionBy("fiscal_year"))
        for column in ("approved", "denied")
    )
    return sector_totals.withColumns(
        {
            "denial_rate": denial_rate("approved", "denied", MIN_DECISIONS),
            "overall_rate": denial_rate(*yearly_totals, MIN_DECISIONS),
        }
    )

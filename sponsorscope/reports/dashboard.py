"""Dashboard data feeds and the views derived from them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsorscope.functions.dates import trend_label, year_label
from sponsorscope.functions.measures import denial_rate
from sponsorscope.functions.text import trim_white_space
from sponsorscope.operators.ranking import add_row_numbers, top_k
from sponsorscope.plans.cases import IS_SPONSORED
from sponsorscope.plans.periods import monthly_counts, find_overlapping_months
from sponsorscope.plans.wages import WAGE_GRAIN
from sponsorscope.reports import gold
from sponsorscope.reports.growth import role_growth
from sponsorscope.reports.roles import filter_reported_roles
from sponsorscope.reports.sponsors import reported_sponsors, with_new_hire_decisions
from sponsorscope.storage.scratch import materialize
from sponsorscope.warehouse import Warehouse

# Minimum sample sizes. Metrics based on fewer records are unreliable and are suppressed.
MIN_EMPLOYER_APPLICATIONS = 3
MIN_STATE_APPLICATIONS = 5
MIN_WAGE_APPLICATIONS = 10
MIN_LISTED_DECISIONS = 10

PAGE_SIZE = 25
_ROLE_YEAR = ["fiscal_year", "role_family"]


def role_totals(warehouse: Warehouse, labels: DataFrame) -> DataFrame:
    """Count certified applications and distinct sponsors per year and reported role."""
    return (
        filter_reported_roles(warehouse.fact_applications.filter(IS_SPONSORED), labels)
        .groupBy(*_ROLE_YEAR)
        .agg(
            F.expr("count(*) AS certified"),
            F.expr("count(DISTINCT employer_key) AS employers"),
        )
    )


def wage_feed(warehouse: Warehouse, labels: DataFrame) -> DataFrame:
    """Return wage percentiles for reported roles. Small groups are suppressed but still count toward subtotals."""
    return (
        filter_reported_roles(gold.role_wages(warehouse), labels)
        .filter(f"applications >= {MIN_WAGE_APPLICATIONS}")
        .selectExpr(
            *WAGE_GRAIN,
            "applications",
            "p10_wage AS p10",
            "p25_wage AS p25",
            "median_wage AS p50",
            "p75_wage AS p75",
            "p90_wage AS p90",
        )
    )


def state_feed(warehouse: Warehouse, labels: DataFrame) -> DataFrame:
    """Return application counts and median wage per worksite state for reported roles, suppressing small groups."""
    return (
        gold.state_role_year(warehouse, labels)
        .filter(f"certified_applications >= {MIN_STATE_APPLICATIONS}")
        .selectExpr(
            "fiscal_year",
            "state",
            "role_family",
            "certified_applications AS apps",
            "median_wage",
        )
    )


def _get_eligible_sponsors(warehouse: Warehouse, labels: DataFrame) -> DataFrame:
    """Keep employers that meet the minimum application total. Each window partition has one row per role and year."""
    employer_total_expr = (
        "sum(certified_applications) OVER (PARTITION BY employer_key) AS overall"
    )
    sponsors_df = reported_sponsors(warehouse, labels).selectExpr(
        "*", employer_total_expr
    )
    return with_new_hire_decisions(
        sponsors_df.filter(f"overall >= {MIN_EMPLOYER_APPLICATIONS}"), warehouse
    ).selectExpr(
        "employer_key",
        "employer AS name",
        "hq_state AS hq",
        "fiscal_year AS fy",
        "role_family AS role",
        "certified_applications AS apps",
        "entry_level AS entry",
        "new_hires",
        "median_wage",
        "uscis_new_approved AS uscis_new_ok",
        "uscis_new_denied",
    )


def employer_feed(warehouse: Warehouse, labels: DataFrame) -> DataFrame:
    """List sponsors per reported role and year, with deterministic row numbers so that rebuilds are identical."""
    sort_order = [F.desc("apps"), "employer_key", "fy", "role"]
    numbered_df = add_row_numbers(
        _get_eligible_sponsors(warehouse, labels), [], sort_order, "row_position"
    )
    return numbered_df.selectExpr(
        "row_position", "* EXCEPT (row_position, employer_key)"
    )


def top_states(warehouse: Warehouse, labels: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` worksite states by application count for each reported role and year."""
    top_states_df = top_k(
        state_feed(warehouse, labels),
        _ROLE_YEAR,
        [F.desc("apps"), "state"],
        k,
        "rank_in_role",
    )
    return top_states_df.selectExpr(
        *_ROLE_YEAR, "rank_in_role", "state", "apps", "median_wage"
    )


def role_summary(warehouse: Warehouse, labels: DataFrame) -> DataFrame:
    """Return volume, sponsors, wages and trend per loaded year and reported role, labeled with the periods covered."""
    reported_families = (
        labels.filter("is_reported").agg(F.collect_list("role_family")).scalar()
    )
    overlapping_months_df = find_overlapping_months(
        monthly_counts(warehouse.fact_applications, [])
    )
    years_df = warehouse.fiscal_coverage.join(
        overlapping_months_df, "fiscal_year", "left"
    ).select(
        "fiscal_year",
        year_label(
            "fiscal_year", "is_complete", "first_decision", "last_decision"
        ).alias("year_label"),
        trend_label("fiscal_year", "months").alias("trend_period"),
        reported_families.alias("families"),
    )
    national_wages_df = wage_feed(warehouse, labels).filter(
        "wage_level = 'ALL' AND worksite_state = 'ALL'"
    )
    return (
        years_df.selectExpr("*", "explode(families) AS role_family")
        .join(role_totals(warehouse, labels), _ROLE_YEAR, "left")
        .join(national_wages_df, _ROLE_YEAR, "left")
        .join(role_growth(warehouse, labels), _ROLE_YEAR, "left")
        .selectExpr(
            *_ROLE_YEAR,
            "year_label",
            "certified",
            "employers",
            "p25",
            "p50",
            "p75",
            "pct_change",
            "trend_period",
        )
    )


def sponsor_search(
    warehouse: Warehouse, labels: DataFrame, requests_df: DataFrame
) -> DataFrame:
    """Return the top ``shown`` sponsors matching each search request's role, year and name text.

    The text is matched as a literal, case-insensitive substring. Requests without a year use the
    default year. The denial rate requires ``MIN_LISTED_DECISIONS`` decisions and treats null denials as zero.
    """
    normalized_requests_df = requests_df.select(
        "view_id",
        "shown",
        F.expr("role_family AS role"),
        F.coalesce("fiscal_year", F.lit(warehouse.years.default_year)).alias("fy"),
        F.coalesce(F.lower(trim_white_space("search_text")), F.lit("")).alias("wanted"),
    )
    matches_df = materialize(
        _get_eligible_sponsors(warehouse, labels)
        .join(normalized_requests_df, ["role", "fy"])
        .filter("contains(lower(name), wanted)")
    )
    max_results = requests_df.agg(F.max("shown")).first()[0] or 0
    top_matches_df = top_k(
        matches_df, ["view_id"], [F.desc("apps"), "name"], max_results, "row_position"
    )
    match_counts_df = matches_df.groupBy("view_id").agg(
        F.expr("count(*) AS total_matches")
    )
    denied_count = F.coalesce("uscis_new_denied", F.lit(0))
    return (
        top_matches_df.filter("row_position <= shown")
        .join(match_counts_df, "view_id")
        .withColumn(
            "denial_rate",
            denial_rate("uscis_new_ok", denied_count, MIN_LISTED_DECISIONS),
        )
        .selectExpr(
            "view_id",
            "row_position",
            f"int((row_position - 1) DIV {PAGE_SIZE}) + 1 AS page",
            "total_matches",
            "fy",
            "name",
            "apps",
            "median_wage",
            "denial_rate",
        )
    )

"""Deduplicate and classify filings to produce one current row per case."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsorscope.functions import titles
from sponsorscope.functions.titles import RoleRule
from sponsorscope.functions.wages import DEFAULT_WAGE_LIMITS, WageLimits
from sponsorscope.operators.labeling import with_first_label
from sponsorscope.operators.latest import drop_superseded
from sponsorscope.plans.staging import UNSTAGED_COLUMNS, stage_applications
from sponsorscope.schemas import FACT, FILINGS, RELEASE_COLUMNS

# Predicates for rows that count as sponsorships and rows included in wage statistics.
IS_SPONSORED = "is_certified AND is_h1b"
HAS_USABLE_WAGE = "is_wage_valid AND is_full_time"
USABLE_WAGE = f"if({HAS_USABLE_WAGE}, annual_wage, NULL)"
IS_ENTRY_LEVEL = "(seniority = 'entry' OR wage_level = 'I')"

# A case number like I-200-24123-456789 encodes the year and day of receipt. This buckets cases into 100-day ranges.
CASE_RANGE = "substring(case_number, 7, 3)"

LABEL_COLUMNS = ("case_number", "role_family", "seniority", "is_data_role")


def latest_cases(
    filings: DataFrame,
    limits: WageLimits = DEFAULT_WAGE_LIMITS,
    *,
    repeatable: bool = False,
) -> DataFrame:
    """Return the staged row for each case from the latest release that contains it.

    Deduplication runs before type casting, so superseded rows are never parsed. If a release has
    conflicting rows for a case, an arbitrary one is kept. ``repeatable`` makes that choice deterministic,
    at the cost of reading every staged column. ``filings`` is scanned more than once.
    """
    staged_columns = ", ".join(
        name for name in FILINGS.names if name not in UNSTAGED_COLUMNS
    )
    tiebreaker = [f"xxhash64({staged_columns})"] if repeatable else []
    return stage_applications(
        drop_superseded(filings, ["case_number"], [*RELEASE_COLUMNS, *tiebreaker]),
        limits,
    )


def classify_cases(cases_df: DataFrame, rules: Sequence[RoleRule]) -> DataFrame:
    """Add non-null ``role_family``, ``seniority`` and ``is_data_role`` columns to staged rows."""
    matched_df = with_first_label(
        cases_df, "rule_family", titles.rule_branches("job_title_lower", rules)
    )
    labeled_df = matched_df.withColumns(
        {
            "role_family": F.coalesce(
                "rule_family", titles.fallback_family("job_title_lower", "soc_code")
            ),
            "seniority": titles.seniority("job_title_lower"),
        }
    )
    return labeled_df.withColumn(
        "is_data_role", titles.is_data_role("role_family", rules)
    ).drop("rule_family")


def fact_rows(classified_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Project classified cases onto the fact table schema, including cases without a decision date."""
    return classified_df.selectExpr("*", "visa_class = 'H-1B' AS is_h1b").selectExpr(
        *FACT.names, *extra_columns
    )


def fact_applications(classified_df: DataFrame) -> DataFrame:
    """Return fact rows for cases whose latest version has a decision date. Dates on older versions are ignored."""
    return fact_rows(classified_df).filter("decision_date IS NOT NULL")


def build_versioned_cases(
    filings: DataFrame,
    rules: Sequence[RoleRule],
    limits: WageLimits = DEFAULT_WAGE_LIMITS,
) -> DataFrame:
    """Return each case's latest row with fact and release columns for merging, even if it has no decision date."""
    return fact_rows(
        classify_cases(latest_cases(filings, limits, repeatable=True), rules),
        *RELEASE_COLUMNS,
    )

"""Case change history across releases, merges and reissues."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsorscope.operators.latest import latest_per_key
from sponsorscope.operators.screening import build_null_safe_join_condition, semi_join
from sponsorscope.plans.staging import stage_applications
from sponsorscope.schemas import RELEASE_COLUMNS
from sponsorscope.storage.scratch import materialize

_TRACKED_COLUMNS = {
    "year_changes": "fiscal_year",
    "employer_changes": "employer_key",
    "wage_changes": "annual_wage",
}
_COALESCED_CASE_NUMBER = "coalesce(old.case_number, new.case_number) AS case_number"


def status_changes(filings_df: DataFrame) -> DataFrame:
    """Count transitions between consecutive versions of a case, grouped by old and new status.

    Filings are deduplicated first, so each case's window partition has at most one row per release.
    Only the few cases with multiple versions are then cast to the staging schema.
    """
    versions_df = latest_per_key(
        filings_df, ["case_number", *RELEASE_COLUMNS], ["case_status"]
    )
    republished_df = versions_df.selectExpr(
        "*", "count(*) OVER (PARTITION BY case_number) AS editions"
    ).filter("editions > 1")
    transitions_df = (
        stage_applications(republished_df)
        .selectExpr(
            "case_number",
            *RELEASE_COLUMNS,
            f"struct(case_status, {', '.join(_TRACKED_COLUMNS.values())}) AS new",
        )
        .selectExpr(
            "*",
            f"lag(new) OVER (PARTITION BY case_number ORDER BY {', '.join(RELEASE_COLUMNS)}) AS old",
        )
        .filter("old IS NOT NULL")
    )
    return transitions_df.groupBy(
        F.expr("old.case_status AS old_status"), F.expr("new.case_status AS new_status")
    ).agg(
        F.expr("count(*) AS step_count"),
        F.expr("count(DISTINCT case_number) AS cases"),
        *(
            F.expr(f"count_if(NOT old.{column} <=> new.{column}) AS {name}")
            for name, column in _TRACKED_COLUMNS.items()
        ),
    )


def _join_snapshots(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Full outer join the ``old`` and ``new`` snapshots on case number. A missing side has a null fiscal year."""
    return before_df.alias("old").join(
        after_df.alias("new"),
        build_null_safe_join_condition(["old.case_number"], ["new.case_number"]),
        "full",
    )


def merge_report(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Classify each case's change between pre- and post-merge fact snapshots. Both must include release columns."""
    is_same_release = " AND ".join(
        f"old.{column} = new.{column}" for column in RELEASE_COLUMNS
    )
    output_columns = (
        "fiscal_year",
        "case_status",
        "employer_key",
        "role_family",
        "annual_wage",
        "source_file",
    )
    return _join_snapshots(before_df, after_df).selectExpr(
        _COALESCED_CASE_NUMBER,
        "CASE WHEN old.fiscal_year IS NULL THEN 'inserted' WHEN new.fiscal_year IS NULL THEN 'deleted' "
        f"WHEN {is_same_release} THEN 'unchanged' ELSE 'updated' END AS change",
        *(f"new.{column}" for column in output_columns),
    )


def reissue_report(
    original_df: DataFrame,
    reissue_df: DataFrame,
    before_df: DataFrame,
    after_df: DataFrame,
) -> DataFrame:
    """Classify cases that are in the original release but not its reissue as removed, restored or reverted."""
    combined_df = original_df.selectExpr("case_number", "false AS stays").union(
        reissue_df.selectExpr("case_number", "true")
    )
    case_flags_df = (
        combined_df.filter("case_number IS NOT NULL")
        .groupBy("case_number")
        .agg(F.expr("bool_or(stays) AS stays"))
    )
    dropped_cases_df = materialize(
        case_flags_df.filter("NOT stays").select("case_number")
    )
    return _join_snapshots(
        *(
            semi_join(fact_df, dropped_cases_df, ["case_number"])
            for fact_df in (before_df, after_df)
        )
    ).selectExpr(
        _COALESCED_CASE_NUMBER,
        "CASE WHEN new.fiscal_year IS NULL THEN 'removed' WHEN old.fiscal_year IS NULL THEN 'restored' "
        "ELSE 'reverted' END AS change",
        "old.case_status AS old_status",
        "new.case_status AS new_status",
        "new.fiscal_year AS new_fiscal_year",
        "new.source_file AS new_source_file",
    )

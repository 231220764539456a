"""Queries that run data quality checks, by type or as a full suite."""

from pyspark.sql import DataFrame, SparkSession

from sponsorscope.jobs.build import check_warehouse
from sponsorscope.queries.inputs import (
    EMPLOYER_COLUMNS,
    SPONSOR_COLUMNS,
    derive_warehouse,
)
from sponsorscope.reports import quality
from sponsorscope.session import run_concurrently
from sponsorscope.storage.scratch import scratch_path
from sponsorscope.warehouse import Warehouse


def _prepare_quality_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = derive_warehouse(spark, data_dir, petitions=True)
    checked_columns = (
        *SPONSOR_COLUMNS,
        "case_number",
        "case_status",
        "visa_class",
        "source_file",
    )
    run_concurrently(
        spark,
        lambda: warehouse.keep("fact_applications", checked_columns),
        lambda: warehouse.keep("stage_decisions"),
    )
    return warehouse.keep("employer_dimension").keep("employer_match")


def warehouse_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all 32 build checks and report the result of each."""
    return quality.check_report(_prepare_quality_warehouse(spark, data_dir))


def check_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the violating rows for each failed check as JSON records."""
    return check_warehouse(
        _prepare_quality_warehouse(spark, data_dir), scratch_path(spark, "checks")
    ).violations


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each required column."""
    warehouse = derive_warehouse(
        spark,
        data_dir,
        (*EMPLOYER_COLUMNS, "case_number", "role_family"),
        petitions=True,
    )
    return quality.null_counts(warehouse)


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates for each declared unique key and for the bronze layer."""
    return quality.key_repeats(
        derive_warehouse(
            spark, data_dir, (*SPONSOR_COLUMNS, "case_number"), petitions=True
        )
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statuses, classes, levels and labels outside their accepted values."""
    checked_columns = (
        "case_status",
        "visa_class",
        "seniority",
        "wage_level",
        "employer_key",
    )
    return quality.unexpected_values(
        derive_warehouse(spark, data_dir, checked_columns, rules=False, petitions=True)
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity: find role families without a rule and outcomes without an employer."""
    return quality.orphan_values(
        derive_warehouse(
            spark, data_dir, (*EMPLOYER_COLUMNS, "role_family"), petitions=True
        )
    )


def check_invalid_wage_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the share of invalid wages against its threshold, with a breakdown by release."""
    return quality.invalid_wage_share(derive_warehouse(spark, data_dir, rules=False))


def check_lost_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every case with at least one dated record is present in the fact table."""
    return quality.lost_cases(derive_warehouse(spark, data_dir, rules=False))


def check_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each year's share of approvals matched to a filing employer meets the threshold."""
    return quality.match_rate(
        derive_warehouse(spark, data_dir, rules=False, petitions=True)
    )

"""Queries for the BI extracts and sponsor profiles."""

from pyspark.sql import DataFrame, SparkSession

from sponsorscope.jobs import extracts as extract_jobs
from sponsorscope.queries.inputs import (
    EMPLOYER_COLUMNS,
    PROFILE_COLUMNS,
    SPONSOR_COLUMNS,
    STATE_COLUMNS,
    WAGE_DISTRIBUTION_COLUMNS,
    derive_warehouse,
    derive_reported_warehouse,
    labels,
)
from sponsorscope.reports import extracts, profiles
from sponsorscope.storage.scratch import scratch_path


def bi_sponsors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sponsors within each reported role and year."""
    return extracts.sponsors(
        derive_warehouse(spark, data_dir, SPONSOR_COLUMNS, petitions=True),
        labels(spark, data_dir),
    )


def bi_wages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return national wage percentiles per reported role, year and wage level."""
    return extracts.wages(
        derive_reported_warehouse(spark, data_dir, WAGE_DISTRIBUTION_COLUMNS),
        labels(spark, data_dir),
    )


def bi_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all worksite states within each reported role and year."""
    return extracts.states(
        derive_reported_warehouse(spark, data_dir, STATE_COLUMNS),
        labels(spark, data_dir),
    )


def bi_leading_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 states for each role's location chart."""
    return extracts.leading_states(
        derive_reported_warehouse(spark, data_dir, STATE_COLUMNS),
        labels(spark, data_dir),
    )


def bi_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-over-year growth per role with display labels."""
    return extracts.growth(derive_warehouse(spark, data_dir), labels(spark, data_dir))


def export_bi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four CSV extracts and return a reconciliation summary."""
    warehouse = derive_warehouse(spark, data_dir, SPONSOR_COLUMNS, petitions=True)
    return extract_jobs.export_bi(
        warehouse, labels(spark, data_dir), scratch_path(spark, "extracts")
    )


def recent_sponsors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each employer's sponsorship activity over the last two loaded fiscal years."""
    return profiles.recent_sponsors(
        derive_warehouse(spark, data_dir, PROFILE_COLUMNS), labels(spark, data_dir)
    )


def export_sponsor_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the profiles of active sponsors without violations, and return the written records."""
    warehouse = derive_warehouse(
        spark, data_dir, PROFILE_COLUMNS + EMPLOYER_COLUMNS, petitions=True
    )
    location = scratch_path(spark, "profiles")
    return extract_jobs.export_sponsor_profiles(
        warehouse, labels(spark, data_dir), location
    )

"""Queries for the dashboard feeds and views."""

from pyspark.sql import DataFrame, SparkSession

from sponsorscope.jobs import feeds
from sponsorscope.queries.inputs import (
    CALENDAR_COLUMNS,
    SPONSOR_COLUMNS,
    STATE_COLUMNS,
    WAGE_DISTRIBUTION_COLUMNS,
    derive_warehouse,
    derive_reported_warehouse,
    labels,
    read,
)
from sponsorscope.reports import dashboard, roles
from sponsorscope.storage.scratch import scratch_path


def role_menu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported roles and their groups in dashboard menu order."""
    return roles.role_menu(labels(spark, data_dir))


def role_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count certified applications and distinct sponsors per reported role and year."""
    return dashboard.role_totals(
        derive_warehouse(spark, data_dir), labels(spark, data_dir)
    )


def feed_wages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rounded wage percentiles for reported roles, suppressing small groups."""
    return dashboard.wage_feed(
        derive_reported_warehouse(spark, data_dir, WAGE_DISTRIBUTION_COLUMNS),
        labels(spark, data_dir),
    )


def feed_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return application counts and median wage per worksite state for reported roles, suppressing small groups."""
    return dashboard.state_feed(
        derive_reported_warehouse(spark, data_dir, STATE_COLUMNS),
        labels(spark, data_dir),
    )


def feed_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sponsors and their petition outcomes per reported role and year, in deterministic order."""
    warehouse = derive_warehouse(spark, data_dir, SPONSOR_COLUMNS, petitions=True)
    return dashboard.employer_feed(warehouse, labels(spark, data_dir))


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 worksite states per reported role and year."""
    return dashboard.top_states(
        derive_reported_warehouse(spark, data_dir, STATE_COLUMNS),
        labels(spark, data_dir),
    )


def role_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary metrics per reported role and year."""
    warehouse = derive_warehouse(
        spark, data_dir, CALENDAR_COLUMNS + WAGE_DISTRIBUTION_COLUMNS + STATE_COLUMNS
    )
    return dashboard.role_summary(warehouse, labels(spark, data_dir))


def sponsor_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sponsor search results for each request in ``dashboard_views``."""
    warehouse = derive_warehouse(spark, data_dir, SPONSOR_COLUMNS, petitions=True)
    views = read(spark, data_dir, "dashboard_views")
    return dashboard.sponsor_search(warehouse, labels(spark, data_dir), views)


def export_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five JSON feeds and return a reconciliation summary."""
    warehouse = derive_warehouse(spark, data_dir, SPONSOR_COLUMNS, petitions=True)
    manifests = read(spark, data_dir, "ingest_manifests")
    return feeds.export_dashboard(
        warehouse, labels(spark, data_dir), scratch_path(spark, "feeds"), manifests
    )

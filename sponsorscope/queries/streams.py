"""Queries that run a streaming job over an entire input table and then stop it."""

from pyspark.sql import DataFrame, SparkSession

from sponsorscope.jobs.merge import StoredFact
from sponsorscope.queries.inputs import derive_warehouse, read, role_rules
from sponsorscope.sources.lake import Lake
from sponsorscope.sources.tables import TableFolder
from sponsorscope.storage.scratch import scratch_path
from sponsorscope.streaming import alerts, filings, ingest, petitions
from sponsorscope.streaming.runner import StreamConfig


def _create_run_once_schedule(spark: SparkSession) -> StreamConfig:
    return StreamConfig(scratch_path(spark, "checkpoint"))


def lake_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw files into the bronze layer and return each file's ingestion status."""
    lake = Lake(spark, scratch_path(spark, "lake"))
    stream_df = TableFolder(spark, data_dir).stream("raw_files")
    ingest.stream_ingest(
        stream_df, lake, _create_run_once_schedule(spark)
    ).awaitTermination()
    return ingest.list_file_statuses(lake)


def stream_fact_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of filings into the fact table and return the stored table."""
    fact_table = StoredFact(
        spark, scratch_path(spark, "fact"), role_rules(spark, data_dir)
    )
    stream_df = TableFolder(spark, data_dir).stream("lca_filings")
    filings.stream_fact(
        stream_df, fact_table, _create_run_once_schedule(spark)
    ).awaitTermination()
    return fact_table.read()


def stream_monthly_role_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update monthly counts per role from a stream of filings and return the stored table."""
    monthly_role_counts = filings.MonthlyRoleCounts(
        spark, scratch_path(spark, "monthly"), role_rules(spark, data_dir)
    )
    stream_df = TableFolder(spark, data_dir).stream("lca_filings")
    filings.stream_monthly_counts(
        stream_df, monthly_role_counts, _create_run_once_schedule(spark)
    ).awaitTermination()
    return monthly_role_counts.counts.read()


def stream_employer_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update totals and denial rates from a stream of petition counts and return the stored table."""
    outcomes_table = petitions.open_outcomes_table(
        spark, scratch_path(spark, "outcomes")
    )
    stream_df = TableFolder(spark, data_dir).stream("petition_counts")
    warehouse = derive_warehouse(spark, data_dir, rules=False)
    petitions.stream_outcomes(
        stream_df, warehouse, outcomes_table, _create_run_once_schedule(spark)
    ).awaitTermination()
    return outcomes_table.read()


def stream_release_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert once per new release in a stream of fetched pages, and return when and how often each was linked."""
    alerts_path = scratch_path(spark, "alerts")
    stream_df = TableFolder(spark, data_dir).stream("release_pages")
    seen_releases_df = read(spark, data_dir, "seen_releases")
    alerts.stream_alerts(
        stream_df, seen_releases_df, alerts_path, _create_run_once_schedule(spark)
    ).awaitTermination()
    return alerts.open_link_stats_table(spark, alerts_path).read()

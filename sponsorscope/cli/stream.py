"""Commands that run streaming jobs, either once over the available data or on a trigger interval."""

from argparse import Namespace

from pyspark.sql import SparkSession

from sponsorscope import schemas
from sponsorscope.cli import options
from sponsorscope.cli.build import open_stored_fact
from sponsorscope.jobs.watch import open_seen_files
from sponsorscope.sources.lake import Lake
from sponsorscope.sources.landing import FolderLanding
from sponsorscope.sources.tables import read_table, stream_table
from sponsorscope.streaming import alerts, filings, ingest, petitions
from sponsorscope.streaming.runner import StreamConfig
from sponsorscope.warehouse import Warehouse

_SCHEDULE_OPTIONS = "--checkpoint [--every] [--files-per-batch]"


def _build_schedule(chosen: Namespace) -> StreamConfig:
    return StreamConfig(chosen.checkpoint, chosen.every)


def stream_ingest(spark: SparkSession, chosen: Namespace) -> None:
    """Ingest raw files into the bronze layer as they arrive."""
    lake = Lake(spark, chosen.lake)
    stream_config = _build_schedule(chosen)
    if chosen.raw.endswith(".parquet"):
        stream_df = stream_table(
            spark, chosen.raw, schemas.RAW_FILES, chosen.files_per_batch
        )
        ingest.stream_ingest(stream_df, lake, stream_config).awaitTermination()
    else:
        landing = FolderLanding(spark, chosen.raw, chosen.files_per_batch)
        ingest.stream_folder(landing, lake, stream_config).awaitTermination()


def stream_fact(spark: SparkSession, chosen: Namespace) -> None:
    """Update the fact table as bronze filings arrive."""
    stream_df = stream_table(
        spark, chosen.filings, schemas.FILINGS, chosen.files_per_batch
    )
    filings.stream_fact(
        stream_df, open_stored_fact(spark, chosen), _build_schedule(chosen)
    ).awaitTermination()


def stream_monthly_counts(spark: SparkSession, chosen: Namespace) -> None:
    """Update monthly counts per role as bronze filings arrive."""
    monthly_counts = filings.MonthlyRoleCounts(
        spark, chosen.output, options.rules(spark, chosen)
    )
    stream_df = stream_table(
        spark, chosen.filings, schemas.FILINGS, chosen.files_per_batch
    )
    filings.stream_monthly_counts(
        stream_df, monthly_counts, _build_schedule(chosen)
    ).awaitTermination()


def stream_outcomes(spark: SparkSession, chosen: Namespace) -> None:
    """Update each sponsor's petition totals and denial rates as petition counts arrive."""
    warehouse = Warehouse(read_table(spark, chosen.filings, schemas.FILINGS))
    stream_df = stream_table(
        spark, chosen.petitions, schemas.PETITIONS, chosen.files_per_batch
    )
    outcomes_table = petitions.open_outcomes_table(spark, chosen.output)
    petitions.stream_outcomes(
        stream_df, warehouse, outcomes_table, _build_schedule(chosen)
    ).awaitTermination()


def stream_alerts(spark: SparkSession, chosen: Namespace) -> None:
    """Emit one alert per previously unseen release file as fetched pages arrive."""
    stream_df = stream_table(
        spark, chosen.pages, schemas.RELEASE_PAGES, chosen.files_per_batch
    )
    seen_files_df = open_seen_files(spark, chosen.seen).read()
    alerts.stream_alerts(
        stream_df, seen_files_df, chosen.output, _build_schedule(chosen)
    ).awaitTermination()


COMMANDS = {
    stream_ingest: f"--raw --lake {_SCHEDULE_OPTIONS}",
    stream_fact: f"--filings --fact {options.TUNING} {_SCHEDULE_OPTIONS}",
    stream_monthly_counts: f"--filings --output --rules {_SCHEDULE_OPTIONS}",
    stream_outcomes: f"--petitions --filings --output {_SCHEDULE_OPTIONS}",
    stream_alerts: f"--pages --seen --output {_SCHEDULE_OPTIONS}",
}

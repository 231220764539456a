"""Streaming ingestion of raw files into the bronze layer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sponsorscope.jobs.ingest import ingest
from sponsorscope.operators.union import union_all
from sponsorscope.sources.keyed_table import MicroBatch
from sponsorscope.sources.lake import Lake
from sponsorscope.sources.landing import FolderLanding, ListedFiles, TableLanding
from sponsorscope.sources.raw import SOURCES
from sponsorscope.streaming.runner import StreamConfig, start_foreach_batch


def stream_ingest(
    raw_files_df: DataFrame, lake: Lake, config: StreamConfig
) -> StreamingQuery:
    """Ingest each micro-batch of a raw files table and record rejects. Replays treat ingested files as unchanged."""
    return start_foreach_batch(
        raw_files_df,
        config,
        lambda batch_df, _: ingest(TableLanding(batch_df), lake, streamed=True),
    )


def stream_folder(
    landing: FolderLanding, lake: Lake, config: StreamConfig
) -> StreamingQuery:
    """Ingest new files from a landing folder. Files overwritten in place are only picked up by the batch job.

    Each micro-batch also checks for empty files, so that failed uploads are recorded rather than silently skipped.
    """

    def process_batch(batch_df: DataFrame, _: MicroBatch) -> None:
        known_paths_df = batch_df.select("file_path").union(
            lake.rejects.read().select("file_path")
        )
        empty_files_df = (
            landing.files()
            .filter("source_bytes = 0")
            .join(known_paths_df, "file_path", "left_anti")
        )
        ingest(ListedFiles(batch_df.unionByName(empty_files_df)), lake, streamed=True)

    return start_foreach_batch(landing.stream(), config, process_batch)


def list_file_statuses(lake: Lake) -> DataFrame:
    """Return the status, checksum and bronze row count of every file known to the lake."""
    row_counts_df = (
        union_all(lake.rows(source).select("file_path") for source in SOURCES)
        .groupBy("file_path")
        .agg(F.expr("count(*) AS bronze_rows"))
    )
    row_count_expr = (
        "if(status = 'processed', coalesce(bronze_rows, 0), NULL) AS bronze_rows"
    )
    files_df = lake.known_files().join(row_counts_df, "file_path", "left")
    return files_df.selectExpr("file_path", "status", "sha256", row_count_expr)

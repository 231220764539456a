"""Raise one alert per unseen release file from a stream of page fetches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sponsorscope.plans.links import extract_release_links
from sponsorscope.schemas import TIMESTAMP, LONG, STRING, build_schema
from sponsorscope.sources.keyed_table import MicroBatch, KeyedTable
from sponsorscope.storage.scratch import materialize
from sponsorscope.streaming.runner import StreamConfig, start_foreach_batch

_ALERTS_SCHEMA = build_schema(
    file_name=STRING, download_url=STRING, raised_at=TIMESTAMP
)
_LINK_STATS_SCHEMA = build_schema(
    file_name=STRING, first_seen_at=TIMESTAMP, last_seen_at=TIMESTAMP, fetches=LONG
)


def open_alerts_table(spark: SparkSession, base_path: str) -> KeyedTable:
    """Return the append-only alerts table. An alert is added the first time a file name appears."""
    return KeyedTable(spark, f"{base_path}/alerts", _ALERTS_SCHEMA, ["file_name"])


def open_link_stats_table(spark: SparkSession, base_path: str) -> KeyedTable:
    """Return the table that tracks when and how often each unseen file was linked."""
    return KeyedTable(
        spark, f"{base_path}/sightings", _LINK_STATS_SCHEMA, ["file_name"]
    )


def stream_alerts(
    pages_df: DataFrame, seen_df: DataFrame, base_path: str, config: StreamConfig
) -> StreamingQuery:
    """Aggregate release links across fetches and alert on unseen files, keeping one state row per file name.

    Links are aggregated before the anti-join with ``seen_df``, so a file linked from every page is one row in that join.
    """
    alerts = open_alerts_table(seen_df.sparkSession, base_path)
    link_stats = open_link_stats_table(seen_df.sparkSession, base_path)
    running_totals_df = (
        extract_release_links(pages_df)
        .groupBy("file_name")
        .agg(
            F.expr("min(fetched_at) AS first_seen_at"),
            F.expr("max(fetched_at) AS last_seen_at"),
            F.expr("count(*) AS fetches"),
            F.expr(
                "max_by(download_url, struct(fetched_at, fetch_id)) AS download_url"
            ),
        )
    )

    def process_batch(updates_df: DataFrame, batch: MicroBatch) -> None:
        updates_df = materialize(
            updates_df.join(seen_df.distinct(), "file_name", "left_anti")
        )
        new_alerts_df = updates_df.join(alerts.read(), "file_name", "left_anti")
        alerts.upsert(
            new_alerts_df.withColumn("raised_at", F.current_timestamp()), batch
        )
        link_stats.upsert(updates_df, batch)

    return start_foreach_batch(running_totals_df, config, process_batch)

"""Start streaming queries that write to tables through ``foreachBatch``."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sponsorscope.sources.keyed_table import MicroBatch
from sponsorscope.storage import files
from sponsorscope.storage.scratch import scratch_scope


@dataclass(frozen=True)
class StreamConfig:
    """A stream's checkpoint location and trigger interval, such as ``6 hours``.

    Without an interval, the stream processes all available data and stops. The next run resumes from the checkpoint.
    """

    checkpoint: str
    interval: str | None = None


def start_foreach_batch(
    stream_df: DataFrame,
    config: StreamConfig,
    handler: Callable[[DataFrame, MicroBatch], object],
) -> StreamingQuery:
    """Call ``handler`` for each micro-batch. After a restart, the last batch may be replayed with the same ID."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark generates a query ID for each new checkpoint, so a fresh one is never mistaken for a replay.
        query_metadata = files.read_text(
            batch_df.sparkSession, f"{config.checkpoint}/metadata"
        )
        with scratch_scope(batch_df.sparkSession):
            handler(batch_df, MicroBatch(query_metadata.strip(), batch_id))

    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", config.checkpoint).start()

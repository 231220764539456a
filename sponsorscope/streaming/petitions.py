"""Incrementally update each sponsor's petition totals and denial rates from a stream of petition counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sponsorscope.plans import petitions
from sponsorscope.plans.staging import stage_decisions
from sponsorscope.schemas import INT, LONG, DOUBLE, STRING, build_schema
from sponsorscope.session import run_concurrently
from sponsorscope.sources.keyed_table import MicroBatch, KeyedTable
from sponsorscope.storage.scratch import materialize
from sponsorscope.streaming.runner import StreamConfig, start_foreach_batch
from sponsorscope.warehouse import Warehouse

_OUTCOMES_SCHEMA = build_schema(
    employer_key=STRING,
    fiscal_year=INT,
    match_type=STRING,
    **dict.fromkeys(petitions.COUNT_COLUMNS, LONG),
    **dict.fromkeys(petitions.RATE_COLUMNS, DOUBLE),
)


def open_outcomes_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the outcomes table, keyed by employer and fiscal year."""
    return KeyedTable(spark, path, _OUTCOMES_SCHEMA, ["employer_key", "fiscal_year"])


def stream_outcomes(
    petition_counts_df: DataFrame,
    warehouse: Warehouse,
    outcomes: KeyedTable,
    config: StreamConfig,
) -> StreamingQuery:
    """Match each micro-batch to the warehouse's employers and add it to their outcomes exactly once.

    Batches are pre-aggregated, so even the largest petitioner has only a few rows in each join. Employers
    are snapshotted at startup, and unmatched counts are dropped. To match them against newer filings,
    restart with a new checkpoint and a new table.
    """
    tax_digits_df = warehouse.filed_tax_digits
    employers_df = warehouse.filing_employers
    lookup_dfs = run_concurrently(
        outcomes.spark,
        lambda: materialize(tax_digits_df),
        lambda: materialize(employers_df),
    )

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        if outcomes.has_taken(batch):
            return
        matches_df = materialize(
            petitions.employer_match(
                petitions.decision_pivot(stage_decisions(batch_df)), *lookup_dfs
            )
        )
        combined_df = matches_df.unionByName(
            outcomes.lookup(matches_df), allowMissingColumns=True
        )
        outcomes.upsert(petitions.employer_outcomes(combined_df), batch)

    return start_foreach_batch(petition_counts_df, config, process_batch)

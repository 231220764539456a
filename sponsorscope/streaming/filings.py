"""Incrementally update the fact table and its monthly counts from a stream of bronze filings.

The latest version of each case is kept in a persisted table rather than in Spark's state store. It
can never expire, and a table of every case is cheaper to keep as Parquet than as state.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sponsorscope.functions.titles import RoleRule
from sponsorscope.jobs.merge import StoredFact
from sponsorscope.operators.latest import filter_new_or_updated
from sponsorscope.plans.cases import CASE_RANGE, IS_SPONSORED, build_versioned_cases
from sponsorscope.plans.staging import UNSTAGED_COLUMNS
from sponsorscope.schemas import DATE, INT, LONG, RELEASE_COLUMNS, STRING, build_schema
from sponsorscope.sources.keyed_table import MicroBatch, KeyedTable
from sponsorscope.storage.scratch import materialize
from sponsorscope.streaming.runner import StreamConfig, start_foreach_batch

_GROUP_KEY_TYPES = {"decision_month": DATE, "role_family": STRING, "fiscal_year": INT}
_METRIC_TYPES = {"applications": LONG, "worker_positions": LONG, "new_hires": LONG}
# Spark cannot push column pruning through foreachBatch, so the streams project their input up front.
_COUNT_INPUT_COLUMNS = (
    "case_number",
    "case_status",
    "decision_date",
    "visa_class",
    "job_title",
    "soc_code",
    "total_worker_positions",
    "new_employment",
    *RELEASE_COLUMNS,
)


def stream_fact(
    filings_df: DataFrame, fact: StoredFact, config: StreamConfig
) -> StreamingQuery:
    """Merge each micro-batch into the fact table. A replayed or late batch cannot overwrite a newer row."""
    return start_foreach_batch(
        filings_df.drop(*UNSTAGED_COLUMNS),
        config,
        lambda batch_df, _: fact.merge(batch_df),
    )


@dataclass(frozen=True)
class MonthlyRoleCounts:
    """Certified H-1B application counts per month and role, along with each case's contribution."""

    spark: SparkSession
    path: str
    rules: Sequence[RoleRule]

    @property
    def counts(self) -> KeyedTable:
        """The published monthly aggregates."""
        return KeyedTable(
            self.spark,
            f"{self.path}/counts",
            build_schema(**_GROUP_KEY_TYPES, **_METRIC_TYPES),
            list(_GROUP_KEY_TYPES),
        )

    @property
    def shares(self) -> KeyedTable:
        """Each case's release and its contribution to the aggregates, stored so that it can be retracted."""
        schema = build_schema(
            case_number=STRING,
            **dict.fromkeys(RELEASE_COLUMNS, INT),
            **_GROUP_KEY_TYPES,
            **_METRIC_TYPES,
        )
        return KeyedTable(
            self.spark, f"{self.path}/shares", schema, ["case_number"], CASE_RANGE
        )

    def take(self, filings_df: DataFrame, batch: MicroBatch) -> None:
        """Apply a micro-batch: add the contributions of new case versions and retract the superseded ones.

        ``counts`` is committed before ``shares``. If the job stops in between, the replay computes the
        same changes, skips ``counts`` and completes the upsert into ``shares``.
        """
        incoming_df = materialize(self._shares_of(filings_df))
        changes_df = materialize(
            filter_new_or_updated(
                incoming_df,
                self.shares.lookup(incoming_df),
                ["case_number"],
                RELEASE_COLUMNS,
            )
        )
        if not self.counts.has_taken(batch):
            retractions_df = changes_df.filter("previous.applications > 0").selectExpr(
                *(f"previous.{name}" for name in _GROUP_KEY_TYPES),
                *(f"-previous.{name} AS {name}" for name in _METRIC_TYPES),
            )
            totals_df = (
                changes_df.filter("applications > 0")
                .select(*_GROUP_KEY_TYPES, *_METRIC_TYPES)
                .unionByName(retractions_df)
                .unionByName(self.counts.read())
                .groupBy(*_GROUP_KEY_TYPES)
                .agg(*(F.sum(name).alias(name) for name in _METRIC_TYPES))
            )
            self.counts.overwrite(totals_df.filter("applications > 0"), batch)
        self.shares.upsert(changes_df)

    def _shares_of(self, filings_df: DataFrame) -> DataFrame:
        return build_versioned_cases(filings_df, self.rules).selectExpr(
            "case_number",
            *RELEASE_COLUMNS,
            "trunc(decision_date, 'month') AS decision_month",
            "role_family",
            "fiscal_year",
            f"if({IS_SPONSORED} AND decision_date IS NOT NULL, 1, 0) AS applications",
            "worker_positions",
            "int(is_new_employment) AS new_hires",
        )


def stream_monthly_counts(
    filings_df: DataFrame, counts: MonthlyRoleCounts, config: StreamConfig
) -> StreamingQuery:
    """Update the monthly counts with each micro-batch."""
    select_exprs = (
        name if name in _COUNT_INPUT_COLUMNS else f"string(NULL) AS {name}"
        for name in filings_df.columns
    )
    return start_foreach_batch(
        filings_df.selectExpr(*select_exprs), config, counts.take
    )

"""Incremental merge of new and reissued releases into the stored fact table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sponsorscope.errors import InvalidInputError
from sponsorscope.functions.titles import RoleRule
from sponsorscope.functions.wages import DEFAULT_WAGE_LIMITS, WageLimits
from sponsorscope.operators.latest import latest_per_key, filter_new_or_updated
from sponsorscope.operators.screening import (
    build_membership_filter,
    build_null_safe_join_condition,
)
from sponsorscope.plans.cases import CASE_RANGE, build_versioned_cases
from sponsorscope.schemas import FACT, FILINGS, RELEASE_COLUMNS
from sponsorscope.sources.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from sponsorscope.sources.releases import Release, overwrite_release, read_releases
from sponsorscope.storage.scratch import materialize

_CASES_SCHEMA = StructType([*FACT, *(FILINGS[column] for column in RELEASE_COLUMNS)])


@dataclass(frozen=True)
class StoredFact:
    """The fact table, stored with the source release of each row.

    A case whose latest row is undated is soft-deleted: the row is excluded from the fact but stays in
    storage, so that a late-arriving older release cannot reinsert the case.
    """

    spark: SparkSession
    path: str
    rules: Sequence[RoleRule]
    limits: WageLimits = DEFAULT_WAGE_LIMITS

    @property
    def cases(self) -> KeyedTable:
        """The latest row of every case, including undated cases."""
        return KeyedTable(
            self.spark, self.path, _CASES_SCHEMA, ["case_number"], CASE_RANGE
        )

    def read(self, *, with_release: bool = False) -> DataFrame:
        """Return a snapshot of the current fact table that is unaffected by later merges."""
        dated_df = self.cases.read().filter("fiscal_year IS NOT NULL")
        return dated_df if with_release else dated_df.drop(*RELEASE_COLUMNS)

    def merge(self, filings_df: DataFrame) -> None:
        """Upsert new cases and newer versions, soft-deleting cases whose newer version is undated.

        Only the table parts containing these cases are read. Changes are detected by case number and
        release before any casting or classification, and are written in a single commit.
        The merge is idempotent. ``filings_df`` is read more than once.
        """
        if not self.cases.exists():
            self.cases.upsert(
                build_versioned_cases(filings_df, self.rules, self.limits)
            )
            return
        key_cols = ["case_number"]
        incoming_df = materialize(
            latest_per_key(
                filings_df.select(*key_cols, *RELEASE_COLUMNS),
                key_cols,
                RELEASE_COLUMNS,
            )
        )
        existing_df = self.cases.lookup(incoming_df).select(*key_cols, *RELEASE_COLUMNS)
        changed_keys_df = materialize(
            filter_new_or_updated(
                incoming_df, existing_df, key_cols, RELEASE_COLUMNS
            ).select(*key_cols)
        )
        candidates_df = build_versioned_cases(
            filings_df.filter(build_membership_filter(changed_keys_df, key_cols)),
            self.rules,
            self.limits,
        )
        self.cases.upsert(
            candidates_df.join(
                changed_keys_df.toDF("newer").hint("merge"),
                build_null_safe_join_condition(key_cols, ["newer"]),
                "left_semi",
            )
        )

    def replace_release(
        self, bronze_path: str, release: Release, reissue_df: DataFrame
    ) -> None:
        """Overwrite a stored release with a reissue, which may be empty, and recompute the affected cases.

        A case dropped by the reissue falls back to its latest remaining release in ``bronze_path``, or is
        deleted if there is none. Cases superseded by a later release are unchanged. Affected cases are read
        from the fact table rather than the old bronze data, so an interrupted run is safe to retry.
        """
        reissue_df = materialize(reissue_df)
        if not reissue_df.filter(f"{release.condition} IS NOT TRUE").isEmpty():
            raise InvalidInputError(
                f"the reissue holds rows of another release than {release}"
            )
        overwrite_release(reissue_df, bronze_path, release)

        existing_df = self.cases.lookup(reissue_df).select(
            "case_number", *RELEASE_COLUMNS
        )
        reissued_cases_df = (
            reissue_df.select("case_number")
            .distinct()
            .join(existing_df.hint("merge"), "case_number", "left")
        )
        not_superseded_df = reissued_cases_df.filter(
            f"{release.superseding_condition} IS NOT TRUE"
        ).select("case_number")
        stale_keys_df = (
            self.cases.read().filter(release.condition).select("case_number")
        )
        affected_keys_df = materialize(
            stale_keys_df.union(not_superseded_df).distinct()
        )
        versions_df = read_releases(self.spark, bronze_path).filter(
            build_membership_filter(affected_keys_df, ["case_number"])
        )
        recomputed_df = build_versioned_cases(versions_df, self.rules, self.limits)
        updates_df = affected_keys_df.join(
            recomputed_df.hint("merge"), "case_number", "left"
        )
        self.cases.upsert(
            updates_df.selectExpr(
                "*", f"source_fiscal_year IS NULL AS {TOMBSTONE_COLUMN}"
            )
        )

"""Incremental update of a stored warehouse with new filings and petition counts.

Only incoming rows are cast and classified, and only the affected employers, roles and years are
reaggregated. All other rows are copied unchanged. The result is written as a new build, so an
interrupted update leaves the previous build intact and is safe to retry.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from sponsorscope.jobs.build import CONTROL_TOTAL_EXPRS, BuildResult, StagedBuild
from sponsorscope.operators.checks import count_changes
from sponsorscope.operators.latest import filter_new_or_updated
from sponsorscope.operators.screening import (
    build_membership_filter,
    semi_join,
    anti_join,
)
from sponsorscope.operators.union import union_all
from sponsorscope.plans import cases, employers, periods, petitions, wages
from sponsorscope.schemas import RELEASE_COLUMNS
from sponsorscope.session import run_concurrently
from sponsorscope.storage.scratch import materialize, scratch_scope
from sponsorscope.warehouse import Warehouse, open_warehouse

TABLE_KEYS = {
    "latest_cases": ("case_number",),
    "classify_cases": ("case_number",),
    "fact_applications": ("case_number",),
    "employer_dimension": ("employer_key",),
    "employer_role_year": ("employer_key", "fiscal_year", "role_family"),
    "wage_distribution": wages.WAGE_GRAIN,
    "fiscal_coverage": ("fiscal_year",),
    "employer_match": ("employer_key", "tax_id_last4", "fiscal_year"),
    "employer_outcomes": ("employer_key", "fiscal_year"),
}


class BronzeTables(NamedTuple):
    """Bronze filings and petition counts. Either may be empty."""

    filings: DataFrame
    petitions: DataFrame


@dataclass(frozen=True)
class UpdateResult:
    """The previous warehouse and the build that replaced it."""

    before: Warehouse
    build: BuildResult

    def revisions(self) -> DataFrame:
        """Return each table's inserted, updated, deleted and unchanged row counts, and its new control total."""

        def diff_table(name: str) -> DataFrame:
            versions = self.before.table(name), self.build.warehouse.table(name)
            return count_changes(*versions, TABLE_KEYS[name], CONTROL_TOTAL_EXPRS[name])

        return union_all(
            diff_table(name).selectExpr(f"'{name}' AS table_name", "*")
            for name in TABLE_KEYS
        )


def update_warehouse(
    location: str, bronze: BronzeTables, incoming: BronzeTables
) -> UpdateResult:
    """Update all tables in ``location`` from the complete files in ``incoming``, then run the data quality checks.

    ``bronze`` is the data the warehouse was built from, with or without the incoming rows; the checks and
    petition matching read it. A petition file replaces any file of the same name. A filing updates an existing
    case only if its release is newer than the stored one, so a reissued release requires a full rebuild.
    """
    spark = incoming.filings.sparkSession
    previous = open_warehouse(spark, location)
    updated = Warehouse(
        _replace_deliveries(
            bronze.filings, incoming.filings, ["source_file", *RELEASE_COLUMNS]
        ),
        _replace_deliveries(bronze.petitions, incoming.petitions, ["source_file"]),
        previous.role_rules,
        previous.limits,
    )
    staged_build = StagedBuild(updated, location)
    with scratch_scope(spark):
        tax_digits_df = previous.filed_tax_digits.unionByName(
            petitions.filed_tax_digits(incoming.filings)
        ).distinct()
        affected_groups_df, *_ = run_concurrently(
            spark,
            lambda: _update_case_tables(staged_build, previous, incoming.filings),
            lambda: staged_build.store("filing_sources", "role_rules"),
            lambda: staged_build.store_as("filed_tax_digits", tax_digits_df),
            lambda: updated.keep("stage_decisions").keep("decision_pivot"),
        )
        _update_marts(staged_build, previous, affected_groups_df)
        return UpdateResult(previous, staged_build.publish())


def _replace_deliveries(
    existing_df: DataFrame, incoming_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    unchanged_df = existing_df.join(
        incoming_df.select(*key_cols).distinct(), list(key_cols), "left_anti"
    )
    return incoming_df.unionByName(unchanged_df)


def _update_case_tables(
    staged_build: StagedBuild, previous: Warehouse, filings_df: DataFrame
) -> DataFrame:
    """Upsert the three case-level tables and return the keys of the groups that gain or lose a fact row."""
    incoming_df = cases.latest_cases(filings_df, previous.limits, repeatable=True)
    existing_df = previous.latest_cases.select("case_number", *RELEASE_COLUMNS)
    newer_df = filter_new_or_updated(
        incoming_df, existing_df, ["case_number"], RELEASE_COLUMNS
    ).drop("previous")
    changed_df = materialize(cases.classify_cases(newer_df, previous.rules))
    new_facts_df = cases.fact_applications(changed_df)

    def upsert_table(name: str, updates_df: DataFrame) -> None:
        unchanged_df = anti_join(previous.table(name), changed_df, ["case_number"])
        staged_build.store_as(
            name, unchanged_df.unionByName(updates_df.select(unchanged_df.columns))
        )

    group_cols = ["employer_key", "fiscal_year", "role_family"]
    old_facts_df = semi_join(previous.fact_applications, changed_df, ["case_number"])
    *_, affected_groups_df = run_concurrently(
        filings_df.sparkSession,
        lambda: upsert_table("latest_cases", changed_df),
        lambda: upsert_table("classify_cases", changed_df),
        lambda: upsert_table("fact_applications", new_facts_df),
        lambda: materialize(
            old_facts_df.select(group_cols)
            .union(new_facts_df.select(group_cols))
            .distinct()
        ),
    )
    return affected_groups_df


def _update_marts(
    staged_build: StagedBuild, previous: Warehouse, affected_groups_df: DataFrame
) -> None:
    updated = staged_build.warehouse

    def refresh_mart(
        name: str, key_cols: list[str], aggregate: Callable[[DataFrame], DataFrame]
    ) -> None:
        # False positives from the membership filter are harmless: those groups are just recomputed.
        is_affected = build_membership_filter(
            affected_groups_df,
            key_cols,
            affected_groups_df.select(key_cols).distinct().count(),
        )
        recomputed_df = aggregate(updated.fact_applications.filter(is_affected))
        unchanged_df = previous.table(name).filter(~is_affected)
        staged_build.store_as(
            name,
            unchanged_df.unionByName(recomputed_df).select(
                previous.table(name).columns
            ),
        )

    def refresh_employer_marts() -> None:
        refresh_mart(
            "employer_dimension", ["employer_key"], employers.employer_dimension
        )
        build_role_year = partial(
            employers.employer_role_year,
            dimension=updated.employer_dimension.hint("merge"),
        )
        refresh_mart("employer_role_year", ["employer_key"], build_role_year)

    def build_wage_distribution(fact_df: DataFrame) -> DataFrame:
        return wages.wage_distribution(materialize(wages.wage_counts(fact_df)))

    run_concurrently(
        updated.spark,
        refresh_employer_marts,
        lambda: refresh_mart(
            "wage_distribution", ["fiscal_year", "role_family"], build_wage_distribution
        ),
        lambda: refresh_mart(
            "fiscal_coverage", ["fiscal_year"], periods.fiscal_coverage
        ),
        lambda: staged_build.store("employer_match", "employer_outcomes"),
    )

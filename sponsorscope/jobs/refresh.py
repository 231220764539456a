"""Scheduled jobs: the daily refresh and the end-to-end pipeline from raw files to gold."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from sponsorscope.functions.wages import DEFAULT_WAGE_LIMITS, WageLimits
from sponsorscope.jobs.build import BuildResult, build_warehouse
from sponsorscope.jobs.feeds import export_dashboard
from sponsorscope.jobs.gold import export_gold
from sponsorscope.jobs.ingest import ingest
from sponsorscope.plans.inventory import manifest_sources, detect_source_changes
from sponsorscope.reports.roles import DISPLAY_ORDER
from sponsorscope.schemas import BUILD_SOURCES
from sponsorscope.session import run_concurrently
from sponsorscope.sources.keyed_table import KeyedTable
from sponsorscope.sources.lake import Lake
from sponsorscope.sources.landing import Landing


class RefreshResult(NamedTuple):
    """The outcome of a refresh. ``fact_rows`` and ``failed_checks`` are None if nothing was rebuilt."""

    changed_files: int
    rebuilt: bool = False
    fact_rows: int | None = None
    failed_checks: int | None = None
    published: bool = False


@dataclass(frozen=True)
class PipelineResult:
    """The raw file ingestion report, the build result, and the gold table summary."""

    files: DataFrame
    build: BuildResult
    gold: DataFrame


def published_sources(spark: SparkSession, site: str) -> KeyedTable:
    """Return the table of source files that the outputs in ``site`` were built from."""
    return KeyedTable(spark, f"{site}/sources", BUILD_SOURCES, ["source_file"])


def refresh(
    manifests_df: DataFrame,
    read_bronze: Callable[[], tuple[DataFrame, DataFrame]],
    role_rules: DataFrame,
    labels: DataFrame,
    warehouse_location: str,
    site: str,
    *,
    waive_failures: bool = False,
    limits: WageLimits = DEFAULT_WAGE_LIMITS,
    role_order: Sequence[str] = DISPLAY_ORDER,
) -> RefreshResult:
    """Rebuild if the manifests differ from the published sources, and publish if the checks pass or are waived.

    ``read_bronze`` returns filings and petition counts, and is called only if a source changed.
    ``gold`` and ``dashboard`` are written to ``site`` before the source list, so an interrupted run is retried.
    """
    spark = manifests_df.sparkSession
    sources_table = published_sources(spark, site)
    changed_file_count = detect_source_changes(
        manifests_df, sources_table.read()
    ).count()
    if not changed_file_count:
        return RefreshResult(changed_file_count)

    build = build_warehouse(*read_bronze(), role_rules, warehouse_location, limits)
    should_publish = waive_failures or not build.checks.failed
    if should_publish:
        run_concurrently(
            spark,
            lambda: export_gold(build.warehouse, f"{site}/gold"),
            lambda: export_dashboard(
                build.warehouse, labels, f"{site}/dashboard", manifests_df, role_order
            ),
        )
        sources_table.overwrite(manifest_sources(manifests_df))
    fact_row_count = build.warehouse.fact_applications.count()
    return RefreshResult(
        changed_file_count, True, fact_row_count, build.checks.failed, should_publish
    )


def raw_to_gold(
    landing: Landing,
    lake: Lake,
    role_rules: DataFrame,
    warehouse_location: str,
    gold_location: str,
    limits: WageLimits = DEFAULT_WAGE_LIMITS,
) -> PipelineResult:
    """Ingest, build and export. Rejected files and failed checks are reported but do not stop the run."""
    report_df = ingest(landing, lake)
    build = build_warehouse(*lake.bronze(), role_rules, warehouse_location, limits)
    return PipelineResult(report_df, build, export_gold(build.warehouse, gold_location))

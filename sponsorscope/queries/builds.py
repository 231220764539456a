"""End-to-end builds: bronze to warehouse, change-triggered refresh, and raw to gold."""

from pyspark.sql import DataFrame, SparkSession

from sponsorscope.jobs import build, refresh
from sponsorscope.jobs.gold import read_gold_tables
from sponsorscope.queries.inputs import labels, read
from sponsorscope.sources.lake import Lake
from sponsorscope.sources.landing import TableLanding
from sponsorscope.storage.scratch import scratch_path

_REFRESH_LOG_SCHEMA = (
    "run_number int, changed_files bigint, rebuilt boolean, fact_rows bigint, failed_checks bigint, "
    "published boolean"
)


def _read_bronze_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read(spark, data_dir, "lca_filings"), read(
        spark, data_dir, "petition_counts"
    )


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and validate the nine warehouse tables, and return a reconciliation summary."""
    rules = read(spark, data_dir, "role_rules")
    location = scratch_path(spark, "warehouse")
    return build.build_warehouse(
        *_read_bronze_tables(spark, data_dir), rules, location
    ).summary()


def refresh_on_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three refreshes, waiving failed checks only on the second, and return the run log."""
    location = scratch_path(spark, "refresh")
    refresh.published_sources(spark, f"{location}/site").overwrite(
        read(spark, data_dir, "build_sources")
    )
    runs = [
        refresh.refresh(
            read(spark, data_dir, "ingest_manifests"),
            lambda: _read_bronze_tables(spark, data_dir),
            read(spark, data_dir, "role_rules"),
            labels(spark, data_dir),
            f"{location}/warehouse",
            f"{location}/site",
            waive_failures=waive_failures,
        )
        for waive_failures in (False, True, False)
    ]
    return spark.createDataFrame(
        [(run_number, *run) for run_number, run in enumerate(runs, start=1)],
        _REFRESH_LOG_SCHEMA,
    )


def raw_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from raw files to gold, and return each sponsor's filings, wages and petition outcomes."""
    location = scratch_path(spark, "full-run")
    landing = TableLanding(read(spark, data_dir, "raw_files"))
    lake = Lake(spark, f"{location}/lake")
    rules = read(spark, data_dir, "role_rules")
    refresh.raw_to_gold(
        landing, lake, rules, f"{location}/warehouse", f"{location}/gold"
    )
    gold = read_gold_tables(spark, f"{location}/gold")
    sponsors = gold["employer_role_year"].join(
        gold["employer_approvals"], ["employer", "fiscal_year"], "left"
    )
    return sponsors.selectExpr(
        "employer",
        "fiscal_year",
        "role_family",
        "certified_applications",
        "median_wage",
        "match_type",
        "total_approved",
        "total_denied",
    )

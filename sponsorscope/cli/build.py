"""Commands that build, validate or repair stored tables."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sponsorscope import schemas
from sponsorscope.cli import options
from sponsorscope.cli.ingest import report_files
from sponsorscope.jobs import refresh as scheduled
from sponsorscope.jobs.build import CheckResult, build_warehouse, check_warehouse
from sponsorscope.jobs.merge import StoredFact
from sponsorscope.jobs.update import BronzeTables, update_warehouse
from sponsorscope.reports.history import merge_report, reissue_report
from sponsorscope.sources.lake import Lake
from sponsorscope.sources.releases import Release, add_releases, read_releases
from sponsorscope.sources.rules import read_labels, read_rules
from sponsorscope.sources.tables import create_empty_table, read_table
from sponsorscope.storage.scratch import materialize
from sponsorscope.warehouse import open_warehouse


def _report_checks(checks: CheckResult) -> bool:
    print(f"{checks.failed} checks failed")
    if checks.failed:
        options.deliver(
            checks.report.filter("NOT passed").orderBy("check_kind", "target")
        )
    return checks.failed > 0


def open_stored_fact(spark: SparkSession, chosen: Namespace) -> StoredFact:
    """Open the fact table specified by ``--fact``."""
    return StoredFact(
        spark, chosen.fact, options.rules(spark, chosen), options.limits(chosen)
    )


def build(spark: SparkSession, chosen: Namespace) -> bool:
    """Rebuild the warehouse from the bronze tables and run data quality checks."""
    rules_df = read_rules(spark, chosen.rules)
    result = build_warehouse(
        *options.bronze(spark, chosen),
        rules_df,
        chosen.warehouse,
        options.limits(chosen),
    )
    options.deliver(result.summary())
    return _report_checks(result.checks)


def update(spark: SparkSession, chosen: Namespace) -> bool:
    """Incrementally update a built warehouse, run data quality checks and report revised row counts."""

    def read_or_empty(path: str | None, schema: StructType) -> DataFrame:
        return (
            read_table(spark, path, schema)
            if path
            else create_empty_table(spark, schema)
        )

    batch = BronzeTables(
        read_or_empty(chosen.new_filings, schemas.FILINGS),
        read_or_empty(chosen.new_petitions, schemas.PETITIONS),
    )
    result = update_warehouse(
        chosen.warehouse, BronzeTables(*options.bronze(spark, chosen)), batch
    )
    options.deliver(result.revisions())
    return _report_checks(result.build.checks)


def check(spark: SparkSession, chosen: Namespace) -> bool:
    """Rerun data quality checks on a built warehouse, optionally overriding its role rules."""
    warehouse = open_warehouse(spark, chosen.warehouse, *options.bronze(spark, chosen))
    if chosen.rules:
        warehouse.use("role_rules", read_rules(spark, chosen.rules))
    return _report_checks(check_warehouse(warehouse, chosen.warehouse))


def refresh(spark: SparkSession, chosen: Namespace) -> bool:
    """Rebuild if the lake has changed, and publish gold tables and the dashboard if checks pass or are waived."""
    lake = Lake(spark, chosen.lake)
    result = scheduled.refresh(
        lake.sources(),
        lake.bronze,
        read_rules(spark, chosen.rules),
        read_labels(spark, chosen.labels),
        chosen.warehouse,
        chosen.output,
        waive_failures=chosen.waive_failures,
        limits=options.limits(chosen),
        role_order=chosen.role_order,
    )
    print(result)
    return result.rebuilt and not result.published


def raw_to_gold(spark: SparkSession, chosen: Namespace) -> bool:
    """Ingest raw files, build the warehouse and export gold tables, reporting rejected files and failed checks."""
    result = scheduled.raw_to_gold(
        options.landing(spark, chosen),
        Lake(spark, chosen.lake),
        read_rules(spark, chosen.rules),
        chosen.warehouse,
        chosen.gold,
        options.limits(chosen),
    )
    failure_flags = [report_files(result.files), _report_checks(result.build.checks)]
    options.deliver(result.gold)
    return any(failure_flags)


def merge_release(spark: SparkSession, chosen: Namespace) -> None:
    """Merge complete new releases into the fact table, optionally archiving their bronze rows for reissues."""
    filings_df = read_table(spark, chosen.filings, schemas.FILINGS)
    if chosen.releases:
        add_releases(filings_df, chosen.releases)
    fact = open_stored_fact(spark, chosen)
    before_df = fact.read(with_release=True)
    fact.merge(filings_df)
    if chosen.output:
        changes_df = merge_report(before_df, fact.read(with_release=True)).filter(
            "change <> 'unchanged'"
        )
        options.deliver(changes_df, chosen.output, "changed_cases")


def replace_release(spark: SparkSession, chosen: Namespace) -> None:
    """Replace a release with its reissue and repair the fact table."""
    reissue_df = read_table(spark, chosen.filings, schemas.FILINGS)
    fact = open_stored_fact(spark, chosen)
    release = Release(chosen.year, chosen.quarter)
    original_df = materialize(
        read_releases(spark, chosen.releases)
        .filter(release.condition)
        .select("case_number")
    )
    before_df = fact.read()
    fact.replace_release(chosen.releases, release, reissue_df)
    if chosen.output:
        options.deliver(
            reissue_report(original_df, reissue_df, before_df, fact.read()),
            chosen.output,
            "dropped_cases",
        )


COMMANDS = {
    build: f"{options.BRONZE} --warehouse {options.TUNING}",
    update: f"{options.BRONZE} --warehouse [--new-filings] [--new-petitions]",
    check: f"{options.BRONZE} --warehouse [--rules]",
    refresh: f"--lake --warehouse --output [--labels] [--role-order] [--waive-failures] {options.TUNING}",
    raw_to_gold: f"--raw --lake --warehouse --gold {options.TUNING}",
    merge_release: f"--filings --fact [--releases] [--output] {options.TUNING}",
    replace_release: f"--filings --year --quarter --releases --fact [--output] {options.TUNING}",
}

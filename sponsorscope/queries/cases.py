"""Queries that stage, deduplicate and classify bronze records to build the fact table."""

from pyspark.sql import DataFrame, SparkSession

from sponsorscope.plans import employers, staging
from sponsorscope.queries.inputs import derive_warehouse, read
from sponsorscope.reports import history
from sponsorscope.sources.sinks import write_parquet
from sponsorscope.storage.scratch import scratch_path


def employer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every employer name variant in both sources to its join key."""
    filings, petitions = (
        read(spark, data_dir, name) for name in ("lca_filings", "petition_counts")
    )
    return employers.employer_spellings(filings, petitions)


def stage_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and clean every bronze filing row."""
    return staging.stage_applications(read(spark, data_dir, "lca_filings"))


def annual_wages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filing row's parsed and annualized wages with a validity flag."""
    return stage_applications(spark, data_dir).selectExpr(
        "case_number",
        "source_file",
        "wage_from",
        "wage_to",
        "prevailing_wage",
        "annual_wage",
        "annual_prevailing_wage",
        "is_wage_valid",
    )


def filing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filing row's parsed dates and the fiscal year of its decision."""
    date_columns = ("received_date", "decision_date", "begin_date", "end_date")
    return stage_applications(spark, data_dir).selectExpr(
        "case_number", "source_file", *date_columns, "fiscal_year"
    )


def stage_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the petition counts and split each measure into petition type and decision."""
    return staging.stage_decisions(read(spark, data_dir, "petition_counts"))


def latest_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate cases, keeping the latest published version of each."""
    return derive_warehouse(spark, data_dir, rules=False).latest_cases


def classify_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each case a role family, seniority and data-role flag."""
    return derive_warehouse(spark, data_dir).classify_cases


def fact_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table, one classified row per dated case, partitioned by fiscal year."""
    fact = derive_warehouse(spark, data_dir).fact_applications
    return write_parquet(
        fact, scratch_path(spark, "fact"), partition_by=["fiscal_year"]
    )


def status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count case status transitions between releases."""
    return history.status_changes(read(spark, data_dir, "lca_filings"))

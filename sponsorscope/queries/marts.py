"""Queries for the employer dimension, petitioner matching and aggregate tables."""

from pyspark.sql import DataFrame, SparkSession

from sponsorscope.plans import periods, petitions, staging
from sponsorscope.queries.inputs import SPONSOR_COLUMNS, derive_warehouse, read
from sponsorscope.reports import identity


def employer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per employer with its most common name, home state, counts and violator flag."""
    return derive_warehouse(spark, data_dir).employer_dimension


def employer_role_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return certified application counts and wage quartiles per employer, year and role."""
    return derive_warehouse(spark, data_dir, SPONSOR_COLUMNS).employer_role_year


def wage_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact wage percentiles per year, role, wage level and state, with national subtotals."""
    return derive_warehouse(spark, data_dir).wage_distribution


def fiscal_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range loaded for each fiscal year."""
    return derive_warehouse(spark, data_dir, rules=False).fiscal_coverage


def default_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default reporting year: the latest complete year, or the latest year if none is complete."""
    return periods.get_reference_years(fiscal_coverage(spark, data_dir))


def decision_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot decisions into approval and denial counts per petitioner, tax ID suffix and year."""
    return petitions.decision_pivot(
        staging.stage_decisions(read(spark, data_dir, "petition_counts"))
    )


def employer_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match petitioners to filing employers by name and tax ID suffix or by name alone, keeping unmatched rows."""
    return derive_warehouse(spark, data_dir, rules=False, petitions=True).employer_match


def employer_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approvals, denials and denial rates per matched employer and year."""
    return derive_warehouse(
        spark, data_dir, rules=False, petitions=True
    ).employer_outcomes


def employer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group employers by shared tax IDs to link affiliates, name changes and misspellings."""
    return identity.employer_groups(derive_warehouse(spark, data_dir, rules=False))


def near_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a filing employer for each unmatched petitioner using fuzzy name matching."""
    warehouse = derive_warehouse(spark, data_dir, rules=False, petitions=True).keep(
        "filed_tax_digits"
    )
    return identity.near_name_matches(warehouse)

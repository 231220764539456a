"""Queries that build the gold tables, export them and run ad hoc SQL against them."""

from pyspark.sql import DataFrame, SparkSession

from sponsorscope.jobs import gold as gold_jobs
from sponsorscope.queries.inputs import (
    EMPLOYER_COLUMNS,
    SPONSOR_COLUMNS,
    STATE_COLUMNS,
    derive_warehouse,
)
from sponsorscope.reports import gold
from sponsorscope.storage.scratch import scratch_path

ANALYST_SPONSORS_IN_TEXAS = """
SELECT employer, fiscal_year, role_family, certified_applications, median_wage, total_approved
FROM employer_state_role_year
LEFT JOIN employer_approvals USING (employer, fiscal_year)
WHERE role_family IN ('data_analyst', 'bi_analyst') AND worksite_state = 'TX'
ORDER BY certified_applications DESC, employer, fiscal_year, role_family
"""


def _run_gold_export(spark: SparkSession, data_dir: str, location: str) -> DataFrame:
    warehouse = derive_warehouse(spark, data_dir, SPONSOR_COLUMNS, petitions=True).keep(
        "employer_dimension"
    )
    return gold_jobs.export_gold(warehouse, location)


def gold_employer_role_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return certified application counts and rounded wages per employer name, year and role."""
    return gold.employer_role_year(derive_warehouse(spark, data_dir, SPONSOR_COLUMNS))


def gold_employer_state_role_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each employer's applications by worksite state, role and year."""
    return gold.employer_state_role_year(
        derive_warehouse(spark, data_dir, EMPLOYER_COLUMNS + STATE_COLUMNS)
    )


def gold_employer_approvals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return petition outcomes and rounded denial rates per employer name and year."""
    warehouse = derive_warehouse(spark, data_dir, rules=False, petitions=True).keep(
        "employer_dimension"
    )
    return gold.employer_approvals(warehouse)


def gold_state_role_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return application counts, distinct sponsors and median wage per worksite state, role and year."""
    return gold.state_role_year(derive_warehouse(spark, data_dir, STATE_COLUMNS))


def gold_role_wages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wage distribution of each role in whole dollars."""
    return gold.role_wages(derive_warehouse(spark, data_dir))


def export_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the six gold tables and return a reconciliation summary."""
    return _run_gold_export(spark, data_dir, scratch_path(spark, "gold"))


def gold_adhoc_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the gold tables, then run a SQL query for the top sponsors of analysts in Texas."""
    location = scratch_path(spark, "gold")
    _run_gold_export(spark, data_dir, location)
    return gold_jobs.query_gold(spark, location, ANALYST_SPONSORS_IN_TEXAS)

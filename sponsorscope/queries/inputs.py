"""Helpers to build a warehouse from a directory of input tables, and the fact columns each workload reads."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sponsorscope.functions.titles import RoleRule
from sponsorscope.plans.cases import IS_SPONSORED
from sponsorscope.reports.roles import filter_reported_roles
from sponsorscope.session import run_concurrently
from sponsorscope.sources.rules import collect_ordered_rules
from sponsorscope.sources.tables import TableFolder
from sponsorscope.warehouse import Warehouse

COUNT_COLUMNS = ("fiscal_year", "is_certified", "is_h1b")
CALENDAR_COLUMNS = (*COUNT_COLUMNS, "decision_date")
WAGE_COLUMNS = (*COUNT_COLUMNS, "annual_wage", "is_wage_valid", "is_full_time")
WAGE_DISTRIBUTION_COLUMNS = (
    *WAGE_COLUMNS,
    "role_family",
    "wage_level",
    "worksite_state",
)
STATE_COLUMNS = (*WAGE_COLUMNS, "role_family", "worksite_state", "employer_key")
SECTOR_COLUMNS = ("employer_key", "naics_sector")
EMPLOYER_COLUMNS = (
    *CALENDAR_COLUMNS,
    "employer_key",
    "employer_name",
    "employer_state",
    "is_data_role",
    "is_willful_violator",
)
SPONSOR_COUNT_COLUMNS = (*EMPLOYER_COLUMNS, "role_family")
SPONSOR_COLUMNS = (
    *EMPLOYER_COLUMNS,
    *WAGE_DISTRIBUTION_COLUMNS,
    "seniority",
    "worker_positions",
    "is_new_employment",
    "is_change_employer",
)
PROFILE_COLUMNS = (
    *CALENDAR_COLUMNS,
    *STATE_COLUMNS,
    *SECTOR_COLUMNS,
    "is_data_role",
    "is_new_employment",
    "is_willful_violator",
)


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one input table."""
    return TableFolder(spark, data_dir).read(table_name)


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the role labels."""
    return read(spark, data_dir, "role_labels")


def role_rules(spark: SparkSession, data_dir: str) -> list[RoleRule]:
    """Read the title classification rules in order of precedence."""
    return collect_ordered_rules(read(spark, data_dir, "role_rules"))


def derive_warehouse(
    spark: SparkSession,
    data_dir: str,
    fact_columns: Sequence[str] = (),
    *,
    rules: bool = True,
    petitions: bool = False
) -> Warehouse:
    """Return a warehouse over the filings and, optionally, the role rules and petition counts.

    Callers that read the fact table more than once pass ``fact_columns`` to materialize, so that cases are
    deduplicated, cast and classified only once. Petition counts, if requested, are aggregated concurrently.
    """
    warehouse = Warehouse(
        read(spark, data_dir, "lca_filings"),
        read(spark, data_dir, "petition_counts") if petitions else None,
        read(spark, data_dir, "role_rules") if rules else None,
    )
    if fact_columns:
        petition_tasks = [
            partial(warehouse.keep, name)
            for name in ("decision_pivot", "filed_tax_digits")
            if petitions
        ]
        run_concurrently(
            spark,
            partial(warehouse.keep, "fact_applications", fact_columns),
            *petition_tasks
        )
    return warehouse


def derive_reported_warehouse(
    spark: SparkSession, data_dir: str, fact_columns: Sequence[str]
) -> Warehouse:
    """Return a warehouse with a pre-filtered fact table, for queries that only need sponsored cases in reported roles."""
    warehouse = derive_warehouse(spark, data_dir)
    warehouse.use(
        "fact_applications",
        filter_reported_roles(
            warehouse.fact_applications.filter(IS_SPONSORED), labels(spark, data_dir)
        ),
    )
    return warehouse.keep("fact_applications", fact_columns)

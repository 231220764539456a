"""Queries for approximate aggregates and machine learning predictions."""

from pyspark.sql import DataFrame, SparkSession

from sponsorscope.learning import denial_rates, title_clusters, title_roles, wages
from sponsorscope.queries.inputs import (
    CALENDAR_COLUMNS,
    WAGE_COLUMNS,
    SECTOR_COLUMNS,
    derive_warehouse,
    role_rules,
)
from sponsorscope.reports import estimates


def approx_wage_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate wage percentiles for each group and subtotal using sketches."""
    return estimates.approx_wage_distribution(derive_warehouse(spark, data_dir))


def approx_employer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct sponsor counts for every combination of year, role and state using sketches."""
    return estimates.approx_employer_counts(derive_warehouse(spark, data_dir))


def approx_leading_sponsors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use sketches to find the sponsors that file at least 1% of a role's applications."""
    return estimates.approx_leading_sponsors(derive_warehouse(spark, data_dir))


def learned_denial_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a denial rate for each sponsor in the latest year with a model trained on earlier years."""
    warehouse = derive_warehouse(
        spark, data_dir, CALENDAR_COLUMNS + SECTOR_COLUMNS, rules=False, petitions=True
    )
    return denial_rates.learned_denial_rates(warehouse)


def learned_wage_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict wages for the latest year's filings with a model trained on earlier years."""
    warehouse = derive_warehouse(
        spark,
        data_dir,
        (
            *CALENDAR_COLUMNS,
            *WAGE_COLUMNS,
            *wages.FEATURE_COLUMNS,
            "case_number",
            "employer_key",
        ),
    )
    return wages.learned_wage_estimate(warehouse)


def learned_title_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a role family for each job title with a model trained on rule-labeled titles."""
    warehouse = derive_warehouse(
        spark, data_dir, (*CALENDAR_COLUMNS, "job_title"), rules=False
    )
    return title_roles.learned_title_roles(warehouse, role_rules(spark, data_dir))


def cluster_unclassified_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster job titles that match no rule into candidate new role families."""
    warehouse = derive_warehouse(spark, data_dir, rules=False)
    return title_clusters.cluster_unclassified_titles(
        warehouse, role_rules(spark, data_dir)
    )

"""Queries for job titles and their classification rules."""

from pyspark.sql import DataFrame, SparkSession

from sponsorscope.queries.inputs import derive_warehouse, labels
from sponsorscope.reports import titles


def classify_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule-based role family and seniority of each distinct title."""
    return titles.classify_titles(derive_warehouse(spark, data_dir))


def rule_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping rules where precedence determines a title's role family."""
    return titles.rule_overlaps(derive_warehouse(spark, data_dir))


def unclassified_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent titles that match no rule, per occupation code."""
    return titles.unclassified_titles(derive_warehouse(spark, data_dir))


def employer_title_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the job titles filed per employer and role group."""
    return titles.employer_title_mix(
        derive_warehouse(spark, data_dir), labels(spark, data_dir)
    )

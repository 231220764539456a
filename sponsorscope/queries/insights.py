"""Queries for sponsor rankings, role growth and wage analysis."""

from pyspark.sql import DataFrame, SparkSession

from sponsorscope.queries.inputs import (
    WAGE_COLUMNS,
    SECTOR_COLUMNS,
    SPONSOR_COUNT_COLUMNS,
    SPONSOR_COLUMNS,
    STATE_COLUMNS,
    WAGE_DISTRIBUTION_COLUMNS,
    derive_warehouse,
    labels,
)
from sponsorscope.reports import growth, market, sponsors


def top_sponsors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 sponsors per reported role and year, with their wages."""
    return sponsors.top_sponsors(
        derive_warehouse(spark, data_dir, SPONSOR_COLUMNS), labels(spark, data_dir)
    )


def denial_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each role's largest sponsors by new-employment denial rate."""
    warehouse = derive_warehouse(spark, data_dir, SPONSOR_COUNT_COLUMNS, petitions=True)
    return sponsors.denial_leaderboard(warehouse, labels(spark, data_dir))


def lowest_denial_sponsors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sponsors with the lowest new-employment denial rates for each role."""
    return sponsors.lowest_denial_sponsors(
        derive_warehouse(spark, data_dir, SPONSOR_COUNT_COLUMNS, petitions=True)
    )


def denial_rates_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return denial rates per industry sector, with the overall rate for the year."""
    return sponsors.denial_rates_by_sector(
        derive_warehouse(spark, data_dir, SECTOR_COLUMNS, rules=False, petitions=True)
    )


def comparable_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overlapping months available for each year-over-year comparison."""
    return growth.comparable_years(derive_warehouse(spark, data_dir, rules=False))


def same_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each role's application count with the prior year, using only overlapping months."""
    return growth.same_month_growth(
        derive_warehouse(spark, data_dir), labels(spark, data_dir)
    )


def growth_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank roles within each year by year-over-year growth, using only overlapping months."""
    return growth.growth_ranking(
        derive_warehouse(spark, data_dir), labels(spark, data_dir)
    )


def state_role_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-over-year growth per state and role."""
    return growth.state_role_growth(derive_warehouse(spark, data_dir))


def role_market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a market summary per role for the latest complete year."""
    warehouse = derive_warehouse(
        spark, data_dir, SPONSOR_COUNT_COLUMNS + WAGE_DISTRIBUTION_COLUMNS
    )
    return market.role_market_overview(warehouse, labels(spark, data_dir))


def entry_pay_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare entry-level wages in each state with the national median."""
    return market.entry_pay_by_state(
        derive_warehouse(spark, data_dir, (*STATE_COLUMNS, "seniority", "wage_level"))
    )


def wage_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sponsor's premium over the prevailing wage."""
    warehouse = derive_warehouse(
        spark,
        data_dir,
        (*WAGE_COLUMNS, "employer_key", "annual_prevailing_wage"),
        rules=False,
    )
    return market.wage_premium(warehouse)

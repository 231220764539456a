"""Employer name variants, the employer dimension, and sponsorship aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsorscope.functions.employers import employer_key
from sponsorscope.operators.filters import filter_not_null
from sponsorscope.operators.modes import max_by_weight, mode_per_group
from sponsorscope.operators.percentiles import aggregate_with_percentiles
from sponsorscope.plans.cases import IS_ENTRY_LEVEL, USABLE_WAGE, IS_SPONSORED

_DIMENSION_AGGREGATES = {
    "total_applications": "count(*)",
    "certified_h1b": f"count_if({IS_SPONSORED})",
    "certified_h1b_data_roles": f"count_if({IS_SPONSORED} AND is_data_role)",
    "first_seen": "min(decision_date)",
    "last_seen": "max(decision_date)",
    "ever_willful_violator": "bool_or(is_willful_violator)",
}


def employer_spellings(filings: DataFrame, petitions: DataFrame) -> DataFrame:
    """Return each distinct employer name in either bronze table with its join key and per-table row counts."""
    names = filings.selectExpr("employer_name", "true AS is_filing").unionByName(
        petitions.selectExpr("employer_name", "false AS is_filing")
    )
    counts = (
        names.filter("employer_name IS NOT NULL")
        .groupBy("employer_name")
        .agg(
            F.expr("count_if(is_filing) AS filing_rows"),
            F.expr("count_if(NOT is_filing) AS petition_rows"),
        )
    )
    return counts.select(
        "employer_name",
        employer_key("employer_name").alias("employer_key"),
        "filing_rows",
        "petition_rows",
    )


def employer_tax_ids(filings: DataFrame) -> DataFrame:
    """Return the employer key and tax ID pairs from all bronze filings, including superseded ones.

    Name and tax ID pairs are deduplicated first, so the key is computed once per pair instead of once per row.
    """
    distinct_pairs = filings.select("employer_name", "employer_fein").distinct()
    keyed_pairs = distinct_pairs.select(
        employer_key("employer_name").alias("employer_key"), "employer_fein"
    )
    return filter_not_null(keyed_pairs, "employer_key")


def filing_employers(fact: DataFrame) -> DataFrame:
    """Return the distinct non-null employer keys in the fact table."""
    return filter_not_null(fact, "employer_key").select("employer_key").distinct()


def employer_dimension(fact: DataFrame) -> DataFrame:
    """Return one row per employer: most frequent name and state, counts, active period and violator flag.

    Grouping sets count names and states per key in a single pass. This avoids a join and reduces
    even the largest employer to a few rows before the second shuffle.
    """
    by_name = ["employer_key", "employer_name"]
    by_state = ["employer_key", "employer_state"]
    partial_aggregates = (
        filter_not_null(fact, "employer_key")
        .groupingSets(
            [by_name, by_state], "employer_key", "employer_name", "employer_state"
        )
        .agg(
            *(
                F.expr(f"{agg_expr} AS {name}")
                for name, agg_expr in _DIMENSION_AGGREGATES.items()
            )
        )
    )
    count_columns = ("total_applications", "certified_h1b", "certified_h1b_data_roles")
    return partial_aggregates.groupBy("employer_key").agg(
        max_by_weight("employer_name", "total_applications").alias("display_name"),
        max_by_weight("employer_state", "total_applications").alias("hq_state"),
        F.expr("count(employer_name) AS name_variants"),
        *(
            F.expr(
                f"sum({column}) FILTER (WHERE employer_name IS NOT NULL) AS {column}"
            )
            for column in count_columns
        ),
        F.expr("min(first_seen) AS first_seen"),
        F.expr("max(last_seen) AS last_seen"),
        F.expr("bool_or(ever_willful_violator) AS ever_willful_violator"),
    )


def with_employer_names(df: DataFrame, dimension: DataFrame) -> DataFrame:
    """Add ``display_name`` and ``hq_state`` after the join key. Rows with no match in the dimension are dropped."""
    return dimension.select("employer_key", "display_name", "hq_state").join(
        df, "employer_key"
    )


def employer_role_year(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """Compute certified H-1B application counts and wage quartiles per employer, year and role."""
    metrics = aggregate_with_percentiles(
        fact.filter(f"{IS_SPONSORED} AND employer_key IS NOT NULL"),
        keys=["employer_key", "fiscal_year", "role_family"],
        aggregates=[
            "bool_or(is_data_role) AS is_data_role",
            "count(*) AS certified_applications",
            "sum(worker_positions) AS worker_positions",
            "count_if(is_new_employment) AS new_employment",
            "count_if(is_change_employer) AS change_employer",
            f"count_if({IS_ENTRY_LEVEL}) AS entry_level",
            "count(DISTINCT worksite_state) AS worksite_states",
        ],
        value=USABLE_WAGE,
        percentiles={"median_wage": 0.5, "p25_wage": 0.25, "p75_wage": 0.75},
    )
    return with_employer_names(metrics, dimension)


def sponsor_counts(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return only the application counts of ``employer_role_year``, avoiding the sort that percentiles need."""
    grouped = fact.filter(IS_SPONSORED).groupBy(
        "employer_key", "fiscal_year", "role_family"
    )
    return with_employer_names(
        grouped.agg(F.expr("count(*) AS certified_applications")), dimension
    )


def employer_sectors(fact: DataFrame) -> DataFrame:
    """Return the most frequent NAICS sector for each employer."""
    return mode_per_group(
        fact.filter("employer_key IS NOT NULL"), ["employer_key"], "naics_sector"
    )

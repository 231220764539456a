"""Aggregate petition decisions and match them to the employers in the filings.

The two agencies share no identifier, so their records are joined on the normalized employer name
and, where both sides have them, the last four digits of the tax ID.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsorscope.functions.employers import filing_tax_digits
from sponsorscope.functions.measures import denial_rate
from sponsorscope.operators.filters import filter_not_null
from sponsorscope.plans.employers import employer_tax_ids

_DECISIONS = {"approved": "approval", "denied": "denial"}
_ITEMIZED_TYPES = ("new_employment", "change_of_employer", "continuation")
COUNT_COLUMNS = tuple(
    f"{prefix}_{outcome}"
    for prefix in (*_ITEMIZED_TYPES, "total")
    for outcome in _DECISIONS
)
RATE_COLUMNS = ("new_employment_denial_rate", "total_denial_rate")


def decision_pivot(decisions: DataFrame) -> DataFrame:
    """Pivot staged counts to one row per employer key, tax ID suffix and year. Missing measures are null."""
    predicates = {
        petition_type: f"petition_type = '{petition_type}'"
        for petition_type in _ITEMIZED_TYPES
    } | {"total": "true"}
    agg_exprs = [
        F.expr(
            f"sum(petitions) FILTER (WHERE {predicate} AND decision = '{decision}') AS {prefix}_{outcome}"
        )
        for prefix, predicate in predicates.items()
        for outcome, decision in _DECISIONS.items()
    ]
    keyed_decisions = filter_not_null(decisions, "employer_key")
    return keyed_decisions.groupBy("employer_key", "tax_id_last4", "fiscal_year").agg(
        *agg_exprs
    )


def filed_tax_digits(filings: DataFrame) -> DataFrame:
    """Return the distinct ``(employer_key, tax_id_last4)`` pairs in the bronze filings."""
    pairs = employer_tax_ids(filings).select(
        "employer_key", filing_tax_digits("employer_fein").alias("tax_id_last4")
    )
    return pairs.distinct()


def employer_match(
    pivoted: DataFrame, tax_digits: DataFrame, employers: DataFrame
) -> DataFrame:
    """Add ``match_type`` to each pivoted row. Both lookups have unique join keys, so the row count is preserved.

    ``tax_digits`` comes from ``filed_tax_digits``, and ``employers`` holds the fact table's distinct keys. Both
    grow with the filings and are far larger in memory than on disk, so neither is broadcast.
    """
    tax_digits = tax_digits.hint("merge")
    employers = employers.hint("merge")
    return (
        pivoted.join(
            tax_digits.selectExpr("*", "true AS by_digits"),
            ["employer_key", "tax_id_last4"],
            "left",
        )
        .join(
            employers.selectExpr("employer_key", "true AS by_name"),
            "employer_key",
            "left",
        )
        .selectExpr(
            *pivoted.columns,
            "CASE WHEN by_digits THEN 'name_and_tax_id' WHEN by_name THEN 'name_only' "
            "ELSE 'unmatched' END AS match_type",
        )
    )


def employer_outcomes(matches: DataFrame) -> DataFrame:
    """Sum matched rows per employer and year, keep the strongest ``match_type`` and add denial rates.

    The output includes every required input column, so it can be re-aggregated with this function.
    """
    totals = (
        matches.filter("match_type <> 'unmatched'")
        .groupBy("employer_key", "fiscal_year")
        .agg(
            F.expr(
                "if(bool_or(match_type = 'name_and_tax_id'), 'name_and_tax_id', 'name_only') AS match_type"
            ),
            *(F.expr(f"sum({column}) AS {column}") for column in COUNT_COLUMNS),
        )
    )
    return totals.withColumns(
        {
            "new_employment_denial_rate": denial_rate(
                "new_employment_approved", "new_employment_denied"
            ),
            "total_denial_rate": denial_rate("total_approved", "total_denied"),
        }
    )

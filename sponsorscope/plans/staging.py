"""Parse bronze strings into typed columns without a shuffle. Unparseable values become null."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sponsorscope.functions import measures
from sponsorscope.functions.dates import fiscal_year, parse_date
from sponsorscope.functions.employers import employer_key, petition_tax_digits
from sponsorscope.functions.numbers import parse_int, parse_number
from sponsorscope.functions.text import trim_spaces
from sponsorscope.functions.wages import (
    DEFAULT_WAGE_LIMITS,
    WageLimits,
    annualize,
    is_plausible,
)

# A case that was withdrawn after certification still shows the intent to sponsor.
CERTIFIED_STATUSES = ("Certified", "Certified - Withdrawn")

# Retained in bronze for reference, but not used by any downstream table.
UNSTAGED_COLUMNS = (
    "original_cert_date",
    "change_previous_employment",
    "new_concurrent_employment",
    "amended_petition",
    "trade_name_dba",
    "employer_city",
    "employer_postal_code",
    "employer_country",
    "agent_representing_employer",
    "secondary_entity",
    "worksite_county",
    "pw_oes_year",
    "total_worksite_locations",
    "support_h1b",
    "h1b_dependent",
    "statutory_basis",
)


def stage_applications(
    filings: DataFrame, limits: WageLimits = DEFAULT_WAGE_LIMITS
) -> DataFrame:
    """Cast and clean every bronze filing row. Implausible wages are flagged but left unchanged."""
    typed_filings = filings.select(*_typed_filing_columns()).select(
        "*", *_derived_filing_columns()
    )
    return typed_filings.withColumn(
        "is_wage_valid", is_plausible("annual_wage", limits)
    )


def stage_decisions(petitions: DataFrame) -> DataFrame:
    """Cast and clean the bronze petition counts, dropping rows with a null employer name."""
    return petitions.filter("employer_name IS NOT NULL").select(
        *_typed_petition_columns()
    )


def _alias_columns(**columns: Column | str) -> tuple[Column, ...]:
    return tuple(
        F.expr(f"{expr} AS {name}") if isinstance(expr, str) else expr.alias(name)
        for name, expr in columns.items()
    )


# Building the expressions below takes hundreds of JVM calls, so each column list is cached.
@cache
def _typed_filing_columns() -> tuple[Column, ...]:
    return _alias_columns(
        case_number="case_number",
        case_status="case_status",
        visa_class="visa_class",
        received_date=parse_date("received_date"),
        decision_date=parse_date("decision_date"),
        begin_date=parse_date("begin_date"),
        end_date=parse_date("end_date"),
        employer_name=trim_spaces("employer_name"),
        employer_key=employer_key("employer_name"),
        employer_state=F.upper(trim_spaces("employer_state")),
        employer_fein="employer_fein",
        naics_sector="substring(naics_code, 1, 2)",
        naics_code="naics_code",
        job_title=trim_spaces("job_title"),
        job_title_lower=F.lower(trim_spaces("job_title")),
        soc_code="substring(soc_code, 1, 7)",
        soc_title="soc_title",
        is_full_time="full_time_position = 'Y'",
        worker_positions=F.coalesce(
            parse_int("total_worker_positions", half_even=True), F.lit(1)
        ),
        is_new_employment=_is_positive("new_employment"),
        is_change_employer=_is_positive("change_employer"),
        is_continued_employment=_is_positive("continued_employment"),
        worksite_city=F.upper(trim_spaces("worksite_city")),
        worksite_state=F.upper(trim_spaces("worksite_state")),
        worksite_zip="substring(worksite_postal_code, 1, 5)",
        wage_from=parse_number("wage_rate_of_pay_from"),
        wage_to=parse_number("wage_rate_of_pay_to"),
        wage_unit="wage_unit_of_pay",
        prevailing_wage=parse_number("prevailing_wage"),
        prevailing_wage_unit="pw_unit_of_pay",
        wage_level="nullif(pw_wage_level, 'N/A')",
        is_willful_violator="willful_violator = 'Y'",
        source_fiscal_year="source_fiscal_year",
        source_quarter="source_quarter",
        source_file="source_file",
    )


@cache
def _derived_filing_columns() -> tuple[Column, ...]:
    return _alias_columns(
        fiscal_year=fiscal_year("decision_date"),
        annual_wage=annualize("wage_from", "wage_unit"),
        annual_prevailing_wage=annualize("prevailing_wage", "prevailing_wage_unit"),
        is_certified=F.col("case_status").isin(*CERTIFIED_STATUSES),
    )


@cache
def _typed_petition_columns() -> tuple[Column, ...]:
    return _alias_columns(
        employer_name="employer_name",
        employer_key=employer_key("employer_name"),
        tax_id_last4=petition_tax_digits("tax_id_last4"),
        fiscal_year=parse_int("fiscal_year"),
        petitioner_state="upper(petitioner_state)",
        petition_type=measures.petition_type("measure_name"),
        decision=measures.decision("measure_name"),
        petitions=F.coalesce(parse_int("measure_value"), F.lit(0)),
        source_file="source_file",
    )


def _is_positive(column: str) -> Column:
    return F.coalesce(parse_number(column) > 0, F.lit(False))

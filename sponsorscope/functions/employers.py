"""Employer name and tax ID normalization for joining the two agencies' records."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sponsorscope.functions.text import (
    ColumnOrName,
    as_column,
    extract_digits,
    null_if_empty,
)

# Legal entity suffixes in company names. The first four may also have dots between letters.
LEGAL_FORMS = (
    "L ?L ?C",
    "L ?L ?P",
    "L ?P",
    "P ?C",
    "PLLC",
    "INC",
    "INCORPORATED",
    "CORP",
    "CORPORATION",
    "CO",
    "COMPANY",
    "LTD",
    "LIMITED",
)

# Name keywords and the education sector code that suggest exemption from the annual cap.
CAP_EXEMPT_KEYWORDS = (
    "universit",
    "college",
    "institute",
    "hospital",
    "medical cent",
    "health system",
    "research",
    "foundation",
)
EDUCATION_SECTOR = "61"

_LEGAL_FORM_INITIALS = "".join(
    sorted({initial for form in LEGAL_FORMS for initial in (form[0], form[0].lower())})
)
_LEGAL_FORM_PATTERN = "|".join(LEGAL_FORMS).replace(" ?", r"\P{Alnum}*+")
# Matches a word separator, plus the rest of the name if only legal suffixes remain.
_SEPARATOR_PATTERN = rf"\P{{Alnum}}\P{{Alnum}}*+(?:(?=[{_LEGAL_FORM_INITIALS}])(?:(?i:{_LEGAL_FORM_PATTERN})(?:\P{{Alnum}}++|\z))++\z)?+"


def employer_key(name: ColumnOrName) -> Column:
    """Normalize an employer name into a join key: ``Vex Co., Ltd.`` and ``vex l.l.p.`` both become VEX.

    ``&`` is replaced with AND because the agencies differ in which they use. Other non-alphanumeric
    characters become spaces before uppercasing so that ``ß`` cannot expand to ASCII letters.
    Return null if the normalized name is empty.
    """
    cleaned_name = F.regexp_replace(
        F.replace(name, F.lit("&"), F.lit(" AND ")), _SEPARATOR_PATTERN, " "
    )
    return null_if_empty(F.upper(F.trim(cleaned_name)))


def filing_tax_digits(tax_id: ColumnOrName) -> Column:
    """Return the last four digits of a full tax ID. Shorter values are not padded, so they never match."""
    return F.substring(extract_digits(tax_id), -4, 4)


def petition_tax_digits(last_four: ColumnOrName) -> Column:
    """Restore leading zeros lost during export. Longer values are truncated to their first four digits."""
    return F.lpad(null_if_empty(extract_digits(last_four)), 4, "0")


def usable_tax_id(tax_id: ColumnOrName) -> Column:
    """Return the nine digits of a tax ID, or null if it is masked or a placeholder like 99-9999999."""
    digits = extract_digits(tax_id)
    return F.when(digits.rlike(r"^(\d)(?!\1{8})\d{8}\z"), digits)


def possibly_cap_exempt(name: ColumnOrName, sector: ColumnOrName) -> Column:
    """Flag likely academic, medical or research employers by name or sector. Return null if unknown."""
    has_keyword = as_column(name).rlike("(?i)" + "|".join(CAP_EXEMPT_KEYWORDS))
    return has_keyword | (as_column(sector) == EDUCATION_SECTOR)

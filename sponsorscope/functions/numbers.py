"""Numeric parsing and formatting, and ratios shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sponsorscope.functions.text import ColumnOrName, as_column, bind_once

_NUMBER_PATTERN = r"^\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"


def parse_number(text: ColumnOrName) -> Column:
    """Parse a finite decimal number with an optional exponent. Return null for other input.

    The format is validated first because a plain cast would also accept ``12d``, ``NaN`` and
    hexadecimal forms. Modulo infinity leaves finite values unchanged and turns an overflow into NaN.
    """
    text = as_column(text)
    finite_value = F.nanvl(text.try_cast("double") % float("inf"), F.lit(None))
    return F.when(text.rlike(_NUMBER_PATTERN), finite_value)


def parse_int(text: ColumnOrName, *, half_even: bool = False) -> Column:
    """Parse a number and round it to a 32-bit integer. Return null on overflow."""
    number = parse_number(text)
    return (F.rint(number) if half_even else F.round(number)).try_cast("int")


def canonical_number(text: ColumnOrName) -> Column:
    """Normalize numeric text to the shortest plain decimal that round-trips to the same double.

    Spreadsheets store 88753.6 as ``88753.600000000006`` and 150000 as ``150000.0`` or ``1.5E5``.
    Non-numeric text is returned unchanged.
    """

    def format_decimal(number: Column) -> Column:
        magnitude = F.abs(number)
        return (
            F.when(number.isNull(), as_column(text))
            .when(
                (magnitude < 1e15) & (number == F.rint(number)),
                number.try_cast("bigint").cast("string"),
            )
            .when((magnitude >= 1e-3) & (magnitude < 1e7), number.cast("string"))
            .otherwise(_to_plain_decimal(number))
        )

    return bind_once(parse_number(text), format_decimal)


def _to_plain_decimal(number: Column) -> Column:
    """Format a double as a plain decimal where a string cast would use scientific notation."""
    candidates = F.transform(
        F.sequence(F.lit(0), F.lit(16)),
        lambda precision: F.printf(F.format_string("%%.%de", precision), number),
    )
    exact_matches = F.filter(
        candidates, lambda candidate: candidate.try_cast("double") == number
    )
    return bind_once(F.get(exact_matches, 0), _expand_scientific_notation)


def _expand_scientific_notation(scientific: Column) -> Column:
    digits = F.regexp_replace(F.substring_index(scientific, "e", 1), r"\D", "")
    decimal_pos = F.substring_index(scientific, "e", -1).cast("int") + 1
    unsigned = (
        F.when(
            decimal_pos <= 0,
            F.concat(F.lit("0."), F.repeat(F.lit("0"), -decimal_pos), digits),
        )
        .when(decimal_pos >= F.length(digits), F.rpad(digits, decimal_pos, "0"))
        .otherwise(F.overlay(digits, F.lit("."), decimal_pos + 1, 0))
    )
    return F.concat(F.regexp_extract(scientific, "^-?", 0), unsigned)


def whole_dollars(amount: ColumnOrName) -> Column:
    """Round half up to whole dollars, first removing floating-point error that could mask an exact half."""
    return F.round(F.round(amount, 6))


def relative_change(
    current: ColumnOrName, prior: ColumnOrName, min_base: int = 1
) -> Column:
    """Return ``current / prior - 1``, or null if ``prior`` is too small to be meaningful (below ``min_base``)."""
    return F.when(as_column(prior) >= min_base, F.try_divide(current, prior) - 1)

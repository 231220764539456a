"""Date parsing, federal fiscal years and period labels, all independent of time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from sponsorscope.functions.numbers import parse_number
from sponsorscope.functions.text import ColumnOrName, as_column, bind_once

# Epoch for spreadsheet serial dates.
SERIAL_EPOCH = date(1899, 12, 30)

_YEAR_MONTH_DAY_PATTERN = r"^\s*+(?!0000)\d{4}([-/])\d\d?+\1\d\d?+(?:[ T]|\s*+\z)"


def parse_date(text: ColumnOrName) -> Column:
    """Parse ``yyyy-m-d`` or ``yyyy/m/d``, ignoring any trailing time. Return null for other input.

    The format is validated first because a plain cast would interpret ``2024`` and ``45000`` as years.
    """
    text = as_column(text)
    return F.when(
        text.rlike(_YEAR_MONTH_DAY_PATTERN),
        F.replace(text, F.lit("/"), F.lit("-")).try_cast("date"),
    )


def serial_to_date_text(text: ColumnOrName) -> Column:
    """Convert a spreadsheet serial date to ``yyyy-MM-dd 00:00:00``.

    Non-numeric text and serial dates outside the years 1 to 9999 are returned unchanged.
    """

    def format_serial(days: Column) -> Column:
        is_in_range = days.between(
            (date.min - SERIAL_EPOCH).days, (date.max - SERIAL_EPOCH).days
        )
        day = F.date_add(
            F.lit(SERIAL_EPOCH.isoformat()).cast("date"), days.try_cast("int")
        )
        return F.when(
            is_in_range, F.concat(day.cast("string"), F.lit(" 00:00:00"))
        ).otherwise(as_column(text))

    return bind_once(F.floor(parse_number(text)), format_serial)


def fiscal_year(day: ColumnOrName) -> Column:
    """Return the federal fiscal year, which starts in October and is named for the year in which it ends."""
    return F.year(F.add_months(day, 3))


def _month_name(month: Column) -> Column:
    return F.monthname(F.make_date(F.lit(2000), month, F.lit(1)))


def year_label(
    year: ColumnOrName,
    is_complete: ColumnOrName,
    first_day: ColumnOrName,
    last_day: ColumnOrName,
) -> Column:
    """Format a fiscal year label, with the month range for a partial year: ``FY2026 (Oct–Jun only)``."""
    partial_label = F.format_string(
        "FY%d (%s–%s only)", year, F.monthname(first_day), F.monthname(last_day)
    )
    return F.when(as_column(is_complete), F.format_string("FY%d", year)).otherwise(
        partial_label
    )


def comparison_label(year: ColumnOrName, months: ColumnOrName) -> Column:
    """Format a year-over-year label with the month count: ``FY2026 vs FY2025 (same 9 months)``."""
    month_count = F.array_size(months)
    period_label = F.when(month_count == 12, "full year").otherwise(
        F.format_string("same %d months", month_count)
    )
    return F.format_string("FY%d vs FY%d (%s)", year, as_column(year) - 1, period_label)


def trend_label(year: ColumnOrName, months: ColumnOrName) -> Column:
    """Format a year-over-year label with the month range (October first), or null if ``months`` is empty."""
    prior_year = as_column(year) - 1
    month_count = F.array_size(months)
    fiscal_offsets = F.transform(months, lambda month: (month + 2) % 12)
    first, last = (
        _month_name((agg_fn(fiscal_offsets) + 9) % 12 + 1)
        for agg_fn in (F.array_min, F.array_max)
    )
    partial_label = F.format_string(
        "%s–%s of FY%d vs the same months of FY%d", first, last, year, prior_year
    )
    return F.when(
        month_count == 12, F.format_string("full year FY%d vs FY%d", year, prior_year)
    ).when(month_count > 0, partial_label)

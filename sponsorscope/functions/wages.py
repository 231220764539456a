"""Wage annualization and range validation."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from sponsorscope.errors import InvalidInputError
from sponsorscope.functions.text import ColumnOrName, as_column

# Pay periods per year, keyed by the unit as spelled in the source data. A work year has 2,080 hours.
PERIODS_PER_YEAR = {"Year": 1, "Month": 12, "Bi-Weekly": 26, "Week": 52, "Hour": 2080}


@dataclass(frozen=True)
class WageLimits:
    """Inclusive bounds for annual wages. Out-of-range values are treated as data entry errors."""

    low: float = 15_000
    high: float = 1_000_000

    def __post_init__(self) -> None:
        if not self.low <= self.high:
            raise InvalidInputError(
                f"the wage limits {self.low} to {self.high} admit no wage"
            )


DEFAULT_WAGE_LIMITS = WageLimits()


def annualize(rate: ColumnOrName, unit: ColumnOrName) -> Column:
    """Convert a pay rate to an annual wage. Return null unless ``unit`` exactly matches a known unit."""
    periods_by_unit = F.create_map(
        *(F.lit(part) for entry in PERIODS_PER_YEAR.items() for part in entry)
    )
    return as_column(rate) * F.try_element_at(periods_by_unit, unit)


def is_plausible(
    annual_wage: ColumnOrName, limits: WageLimits = DEFAULT_WAGE_LIMITS
) -> Column:
    """Return whether an annual wage is within ``limits``. False for null wages."""
    return F.coalesce(
        as_column(annual_wage).between(limits.low, limits.high), F.lit(False)
    )

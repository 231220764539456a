"""Parse petition measures such as ``New Employment Approval`` and compute denial rates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sponsorscope.functions.text import ColumnOrName, as_column, trim_spaces

_APPROVAL = "Approval"
_DENIAL = "Denial"


def decision(measure: ColumnOrName) -> Column:
    """Return ``approval`` or ``denial`` based on the measure's last word, or null for any other word."""
    measure = as_column(measure)
    return F.when(measure.endswith(f" {_APPROVAL}"), "approval").when(
        measure.endswith(f" {_DENIAL}"), "denial"
    )


def petition_type(measure: ColumnOrName) -> Column:
    """Strip the decision suffix from a measure and convert the rest to snake case."""
    type_name = F.regexp_replace(measure, rf" (?:{_APPROVAL}|{_DENIAL})\z", "")
    return F.lower(F.regexp_replace(trim_spaces(type_name), r"\s+", "_"))


def denial_rate(
    approved: ColumnOrName, denied: ColumnOrName, min_decisions: int | None = None
) -> Column:
    """Return the denial rate, or null if a count is null or the total is zero or below ``min_decisions``."""
    total_decisions = as_column(approved) + as_column(denied)
    rate = F.try_divide(denied, total_decisions)
    return (
        rate
        if min_decisions is None
        else F.when(total_decisions >= min_decisions, rate)
    )

"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sponsorscope.queries import (
    builds,
    cases,
    dashboard,
    estimates,
    extracts,
    gold,
    ingestion,
    insights,
    marts,
    quality,
    streams,
    titles,
)

_QUERY_MODULES = (
    ingestion,
    cases,
    marts,
    builds,
    quality,
    gold,
    dashboard,
    extracts,
    insights,
    titles,
    estimates,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }

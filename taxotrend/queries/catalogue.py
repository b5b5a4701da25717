"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from taxotrend.queries import (
    alternatives,
    detection,
    documents,
    explanations,
    headings,
    learning,
    loading,
    maintenance,
    profiles,
    reports,
    rollups,
    streams,
    themes,
)

_QUERY_MODULES = (
    loading,
    profiles,
    headings,
    rollups,
    detection,
    reports,
    alternatives,
    explanations,
    themes,
    documents,
    maintenance,
    streams,
    learning,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }

"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickwatch.queries import (
    alerts,
    dashboard,
    detection,
    ingestion,
    loading,
    modelling,
    quality,
    streams,
    tuning,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingestion,
    streams,
    detection,
    loading,
    dashboard,
    tuning,
    alerts,
    quality,
    modelling,
)


def all_queries() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

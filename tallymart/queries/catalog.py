"""Discover the ready-to-run queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallymart.queries import (
    customers,
    goals,
    loading,
    maintenance,
    predictions,
    quality,
    sales,
    star,
    streams,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    loading,
    star,
    maintenance,
    upkeep,
    quality,
    goals,
    customers,
    sales,
    streams,
    predictions,
)


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }

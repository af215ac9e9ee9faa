"""Catalog of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from postsieve.queries import (
    decoding,
    feeds,
    ingestion,
    insights,
    reports,
    suppression,
    upkeep,
)

MODULES = (decoding, feeds, ingestion, reports, suppression, upkeep, insights)


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return discover_queries(*MODULES)


def discover_queries(
    *modules: ModuleType,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }

"""Registry for looking up the built-in queries by name."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "sources",
    "quality",
    "ingestion",
    "layers",
    "quarantine",
    "monitoring",
    "maintenance",
    "profiling",
    "plans",
    "streaming",
)


def discover_snapshot_queries() -> dict[str, Query]:
    """Return the public functions of every `queries` module. Each takes a snapshot folder."""
    modules = [
        importlib.import_module(f"{__package__}.{name}.queries") for name in PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

"""Registry of all predefined queries."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "sources",
    "records",
    "register",
    "context",
    "quality",
    "dashboard",
    "learning",
    "health",
    "plans",
    "streaming",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of every package's `queries` module, keyed by name.

    Each takes a SparkSession and a data directory; some accept additional options.
    """
    modules = [import_module(f"skyledger.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

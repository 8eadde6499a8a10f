"""Registry of named queries. Each query takes a session and a location and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "sources",
    "layers",
    "plans",
    "indicators",
    "quality",
    "network",
    "learning",
    "streaming",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [import_module(f"tapstar.{package}.queries") for package in _PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

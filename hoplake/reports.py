"""Registry of built-in reports: the public functions of each package's `queries` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Report = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "plans",
    "quality",
    "marts",
    "geo",
    "changes",
    "monitoring",
    "matching",
    "models",
    "streaming",
)


def all_reports() -> dict[str, Report]:
    """Return all reports by name. Each takes a SparkSession and the input data directory."""
    modules = (import_module(f"hoplake.{package}.queries") for package in _PACKAGES)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

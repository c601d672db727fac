"""Query registry. Every public function in a package's `queries` module takes (spark, data_dir)."""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

PACKAGES = (
    "ingest",
    "warehouse",
    "dashboard",
    "quality",
    "maintenance",
    "activity",
    "spatial",
    "events",
    "streaming",
    "summaries",
    "models",
)


def get_public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return a module's public functions in definition order, excluding imported ones."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries keyed by name, in package order."""
    modules = (import_module(f"embergrid.{package}.queries") for package in PACKAGES)
    return {
        name: query
        for module in modules
        for name, query in get_public_functions(module).items()
    }

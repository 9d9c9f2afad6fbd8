"""Registry of built-in queries, discovered from each package's ``queries`` module."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "sources",
    "scoring",
    "detectors",
    "network",
    "documents",
    "reports",
    "learning",
    "plans",
    "streaming",
)


def get_builtin_queries() -> dict[str, Query]:
    """Return the built-in query functions, keyed by name.

    Each query takes a SparkSession and an input directory, and its docstring describes its purpose.
    """
    modules = (
        importlib.import_module(f"{__package__}.{name}.queries") for name in _PACKAGES
    )
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }

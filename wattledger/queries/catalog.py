"""Registry of the built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.util import find_spec

from pyspark.sql import DataFrame, SparkSession

from wattledger.queries import (
    changes,
    estimates,
    indicators,
    ingestion,
    models,
    peers,
    quality,
    runs,
    streams,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    runs,
    ingestion,
    quality,
    indicators,
    peers,
    changes,
    warehouse,
    streams,
    estimates,
    models,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def sql_of(query: Query) -> str | None:
    """Return the query's DuckDB SQL equivalent, or ``None`` if it has none."""
    module_name = f"{query.__module__}_sql"
    return (
        getattr(import_module(module_name), query.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )

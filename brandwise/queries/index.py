"""Discovery and lookup of the built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    "preparation",
    "training",
    "evaluation",
    "recommendations",
    "maintenance",
    "feeds",
    "affinity",
    "streams",
)


def discover_queries() -> dict[str, Query]:
    """Return every function in the query modules that has an ``sf_dir`` parameter, keyed by name."""
    return {
        name: member
        for module_name in QUERY_MODULES
        for name, member in vars(import_module(f"{__package__}.{module_name}")).items()
        if inspect.isfunction(member)
        and "sf_dir" in inspect.signature(member).parameters
    }


def get_query_summary(query: Query) -> str:
    """Return the first line of a query's docstring."""
    return inspect.getdoc(query).partition("\n")[0]


def get_query_columns(query: Query) -> list[str]:
    """Parse a query's output column names from the last line of its docstring."""
    return inspect.getdoc(query).rpartition("Columns: ")[2].split(", ")


def get_sql_equivalents() -> dict[str, str]:
    """Return each query's SQL, if any, from the matching uppercase constant in its sibling ``_sql`` module."""
    statements = {
        name: getattr(import_module(f"{query.__module__}_sql"), name.upper(), None)
        for name, query in discover_queries().items()
    }
    return {name: statement for name, statement in statements.items() if statement}

"""Look up queries and their reference SQL by name."""

import inspect
from collections.abc import Callable
from importlib import resources
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from aerogrid.queries import (
    archive,
    cities,
    gazetteer,
    grid,
    loading,
    outlook,
    search,
    serving,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_SQL_FOLDER = resources.files("aerogrid.queries") / "sql"


def get_named_queries() -> dict[str, Query]:
    """Return all queries, keyed by function name."""
    modules = (
        archive,
        cities,
        gazetteer,
        grid,
        loading,
        outlook,
        search,
        serving,
        streams,
    )
    return {
        name: query
        for module in modules
        for name, query in get_public_functions(module).items()
    }


def get_public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return the public functions of ``module`` in definition order, excluding imported ones."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    """Return whether a query has reference SQL; approximate and model-based queries do not."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def load_sql(name: str) -> str:
    """Load a query's reference implementation: brute-force DuckDB SQL over the input tables."""
    return with_shared_views((_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8"))


def with_shared_views(statement: str) -> str:
    """Wrap ``statement`` in a self-contained query with the views from ``shared_terms.sql``."""
    shared_sql = (_SQL_FOLDER / "shared_terms.sql").read_text(encoding="utf-8")
    return f"{shared_sql}SELECT * FROM (\n{statement})"

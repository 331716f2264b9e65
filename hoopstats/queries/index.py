"""Look up queries and their reference SQL by name."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from hoopstats.queries import (
    analysis,
    finals,
    leaders,
    learning,
    loading,
    planning,
    publishing,
    quality,
    records,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_TOPICS = (
    leaders,
    finals,
    records,
    analysis,
    learning,
    quality,
    planning,
    loading,
    publishing,
    streams,
)
_SQL = files(__package__) / "sql"


def all_queries() -> dict[str, Query]:
    """Return all predefined queries, keyed by name."""
    return {
        name: function
        for module in _TOPICS
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def expected_sql() -> dict[str, str]:
    """Return the reference DuckDB SQL for each query that has one. It reads views named after the dataset's tables."""
    sql_files = sorted(
        (file for file in _SQL.iterdir() if file.is_file()), key=lambda file: file.name
    )
    return {
        file.name.removesuffix(".sql"): _expand_shared_sql(file.read_text())
        for file in sql_files
    }


def _expand_shared_sql(sql: str) -> str:
    """Recursively replace each ``{{name}}`` placeholder with ``shared/<name>.sql`` as a parenthesized subquery."""
    return re.sub(
        r"\{\{(\w+)}}",
        lambda match: f"({_expand_shared_sql((_SQL / 'shared' / f'{match[1]}.sql').read_text())})",
        sql,
    )

"""SQL helpers: quoted identifiers, literals, and functions defined by a single SELECT statement."""

from __future__ import annotations

import functools
import uuid
from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame


def qualified_name(*parts: str) -> str:
    """Build a qualified identifier such as ``database.table``, quoting each part."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Select:
    """Decorator for a function that builds a SELECT statement over the relations named in its arguments.

    Calling the decorated function with DataFrames in place of those names returns a DataFrame, while ``sql`` returns
    the query text. Spark can only persist a view as SQL text, so this lets a model and its view share one definition.
    """

    def __init__(self, sql: Callable[..., str]):
        functools.update_wrapper(self, sql)
        self.sql = sql

    def __call__(self, *arguments: object, **kwargs: object) -> DataFrame:
        spark = next(
            arg.sparkSession
            for arg in (*arguments, *kwargs.values())
            if isinstance(arg, DataFrame)
        )

        def bind_arg(arg: object) -> object:
            if not isinstance(arg, DataFrame):
                return arg
            view_name = f"rows_{uuid.uuid4().hex}"
            # Register a projection, because dropping a view of the DataFrame itself would also uncache it.
            arg.select("*").createTempView(view_name)
            stack.callback(spark.catalog.dropTempView, view_name)
            return view_name

        with ExitStack() as stack:
            return spark.sql(
                self.sql(
                    *map(bind_arg, arguments),
                    **{key: bind_arg(arg) for key, arg in kwargs.items()},
                )
            )

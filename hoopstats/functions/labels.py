"""Column expressions that build arrays of labels."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, from_json, lit, when


def labels_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true. Null conditions are treated as false."""
    return array_compact(
        array(*(when(condition, label) for label, condition in conditions.items()))
    )


def string_array_literal(values: Iterable[str]) -> Column:
    """Return a constant string array, passed to Spark as a single literal regardless of its length."""
    return from_json(lit(json.dumps(list(values))), "array<string>")

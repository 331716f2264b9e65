"""Joins and unions."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: Literal["left", "inner", "left_semi", "left_anti"] = "left",
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per join key, using null-safe equality.

    Spark's skew join optimisation applies only if both sides come directly from a shuffle and no downstream
    operator relies on the join's partitioning. A plain equi-join to an aggregate on the same keys meets neither
    condition. A null-safe join is partitioned on derived expressions, so it meets both. Spark still broadcasts
    the lookup table if it is small enough.
    """
    key_aliases = {key: f"_summary_{key}" for key in join_keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def filter_by_game_dates(df: DataFrame, dates_df: DataFrame) -> DataFrame:
    """Return the rows whose ``game_date`` appears in ``dates_df``.

    Dates have low cardinality, so the distinct values are broadcast to avoid shuffling ``df``.
    """
    distinct_dates = broadcast(
        dates_df.select(col("game_date").alias("_date")).distinct()
    )
    return df.join(distinct_dates, expr("game_date = _date"), "left_semi")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return functools.reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )

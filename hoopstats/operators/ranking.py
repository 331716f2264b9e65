"""Ranking and top-k operators that avoid sorting an entire group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    rank,
    row_number,
    spark_partition_id,
)

from hoopstats.operators.joins import lookup_join


def with_rank(
    df: DataFrame,
    value_col: str,
    keys: Sequence[str] = (),
    *,
    descending: bool = True,
    name: str = "rank",
) -> DataFrame:
    """Add each row's rank by ``value_col`` within its group, like SQL ``RANK``. Ties share a rank; nulls rank last.

    Only the counts per distinct value are sorted, and the ranks are joined back. Non-negative integers that sum to n
    have at most about sqrt(2n) distinct values, so the sort stays small regardless of the row count.
    """
    order_by = desc_nulls_last(value_col) if descending else asc_nulls_last(value_col)
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    value_counts = df.groupBy(*keys, value_col).agg(count("*").alias("_tied"))
    ranks = value_counts.select(
        *keys, value_col, (F.sum("_tied").over(window) - col("_tied") + 1).alias(name)
    )
    return lookup_join(df, ranks, [*keys, value_col])


def top_ranks(df: DataFrame, value_col: str, keys: Sequence[str], k: int) -> DataFrame:
    """Return each group's rows with ``rank <= k`` by descending ``value_col``. Ties may yield more than ``k`` rows.

    Spark applies the window group limit in each task before the shuffle, so only candidate rows are shuffled.
    """
    ranked = df.withColumn(
        "rank",
        rank().over(Window.partitionBy(*keys).orderBy(desc_nulls_last(value_col))),
    )
    return ranked.filter(col("rank") <= k).withColumn(
        "rank", col("rank").cast("bigint")
    )


def top_k_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with the row number in ``place``.

    As in :func:`top_ranks`, the limit is applied before the shuffle.
    """
    ranked = df.withColumn(
        "place", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col("place") <= k).withColumn(
        "place", col("place").cast("bigint")
    )


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``order_by`` values. Nulls compare lowest."""
    return top_k_rows(df, keys, [desc_nulls_last(name) for name in order_by], 1).drop(
        "place"
    )


def sort_with_salt(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort a DataFrame whose sort keys may be heavily skewed.

    A sort sends equal keys to one task. Salting with the source partition ID spreads duplicates across tasks.
    """
    return df.orderBy(*order_by, spark_partition_id())

"""Running totals, consecutive runs and rolling windows over each key's rows in date order.

A standard window sends all rows for a key to one task. These operators split each key's history into date blocks
and process the blocks in parallel. Only a fixed-size summary of each block is sorted per key, and the number of
blocks is bounded by the date range.

In every function, ``order_by`` must start with a date column, contain no nulls and be unique within a key. Keys
must be non-null.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    desc,
    explode,
    flatten,
    floor,
    inline,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    sort_array,
    struct,
    unix_date,
)

from hoopstats.operators.ranking import top_k_rows

_BLOCK = "_block"
_MAX_BLOCK_DAYS = 64
# Approximate number of game days in eighty seasons.
_HISTORY_DAYS = 16_384


def _date_block(df: DataFrame, date_col: Column | str) -> Column:
    """Return a date's block ID. Blocks shrink as shuffle partitions increase, so a hot key can use every partition."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_days = max(1, min(_MAX_BLOCK_DAYS, _HISTORY_DAYS // n_partitions))
    # Keep the ID non-nullable, or Spark adds a null filter to only one plan branch and computes the input twice.
    return coalesce(floor(unix_date(date_col) / block_days), lit(0))


def _with_block_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each row to its block summary.

    An upstream window has partitioned and sorted ``df`` by key and block, so a sort-merge join avoids reshuffling it.
    """
    return df.join(summary.hint("merge"), [*keys, _BLOCK])


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_exprs: Mapping[str, Column],
) -> DataFrame:
    """Add a per-key cumulative sum, including the current row, for each named non-null value in ``value_exprs``."""
    block_window = Window.partitionBy(*keys, _BLOCK).orderBy(*order_by)
    key_window = _cumulative_frame(Window.partitionBy(*keys).orderBy(_BLOCK))

    local_sums = df.withColumn(_BLOCK, _date_block(df, order_by[0])).withColumns(
        {
            name: F.sum(expr).over(_cumulative_frame(block_window))
            for name, expr in value_exprs.items()
        }
    )
    totals = local_sums.withColumn(
        "_ends_block", lead(order_by[0]).over(block_window).isNull()
    ).filter("_ends_block")
    offsets = struct(
        *(
            (F.sum(name).over(key_window) - col(name)).alias(name)
            for name in value_exprs
        )
    )
    return (
        _with_block_summary(
            local_sums, totals.select(*keys, _BLOCK, offsets.alias("_earlier")), keys
        )
        .withColumns({name: col(name) + col("_earlier")[name] for name in value_exprs})
        .drop(_BLOCK, "_earlier")
    )


def runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    label_col: str,
    sums: Sequence[str] = (),
) -> DataFrame:
    """Return one row per maximal run of consecutive rows with the same non-null ``label_col`` (gaps and islands).

    The output has the keys, ``label_col``, ``run`` (1-based per key), ``is_last``, ``length``, the total of each column
    in ``sums``, and the ``order_by`` columns of the run's first and last rows as the structs ``first`` and ``last``.
    """
    block_window = Window.partitionBy(*keys, _BLOCK).orderBy(*order_by)
    key_window = Window.partitionBy(*keys).orderBy(_BLOCK)

    # A segment, numbered by `_piece`, is the part of a run that falls within one block.
    segments = (
        df.withColumn(_BLOCK, _date_block(df, order_by[0]))
        .withColumn(
            "_starts",
            (~col(label_col).eqNullSafe(lag(label_col).over(block_window))).cast("int"),
        )
        .withColumn("_piece", F.sum("_starts").over(_cumulative_frame(block_window)))
    )
    continues_previous_run = col("_opens").eqNullSafe(lag("_closes").over(key_window))
    run_offsets = (
        segments.groupBy(*keys, _BLOCK)
        .agg(
            F.max("_piece").alias("_pieces"),
            min_by(label_col, "_piece").alias("_opens"),
            max_by(label_col, "_piece").alias("_closes"),
        )
        .withColumn("_new_runs", col("_pieces") - continues_previous_run.cast("int"))
        .select(
            *keys,
            _BLOCK,
            (
                F.sum("_new_runs").over(_cumulative_frame(key_window)) - col("_pieces")
            ).alias("_offset"),
            F.sum("_new_runs").over(Window.partitionBy(*keys)).alias("_runs"),
        )
    )
    return (
        _with_block_summary(segments, run_offsets, keys)
        .withColumn("run", col("_offset") + col("_piece"))
        .groupBy(*keys, "run", label_col, (col("run") == col("_runs")).alias("is_last"))
        .agg(
            count("*").alias("length"),
            F.min(struct(*order_by)).alias("first"),
            F.max(struct(*order_by)).alias("last"),
            *(F.sum(name).alias(name) for name in sums),
        )
    )


def with_lookback(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    build_window_exprs: Callable[[WindowSpec], dict[str, Column]],
    *,
    max_rows: int,
    max_days: int,
) -> DataFrame:
    """Add window columns that look back at most ``max_rows`` rows or ``max_days`` days.

    ``build_window_exprs`` receives a partitioned window and sets its ordering and frame. Earlier rows that those
    frames can reach are replicated into each block regardless of age, so results match a window over the entire key.
    """
    source_block = _date_block(df, order_by[0])
    last_reachable_block = _date_block(df, date_add(order_by[0], max_days))
    replicated_rows = df.withColumn(
        _BLOCK, explode(sequence(source_block, last_reachable_block))
    )

    row_struct = struct(
        *order_by, *(name for name in df.columns if name not in (*keys, *order_by))
    )
    descending_order = [desc(name) for name in order_by]
    lookback_window = (
        Window.partitionBy(*keys).orderBy(_BLOCK).rowsBetween(-max_rows, -1)
    )
    preceding_rows = (
        top_k_rows(
            df.withColumn(_BLOCK, source_block),
            [*keys, _BLOCK],
            descending_order,
            max_rows,
        )
        .groupBy(*keys, _BLOCK)
        .agg(collect_list(row_struct).alias("_tail"))
        .withColumn("_tail", flatten(collect_list("_tail").over(lookback_window)))
        .select(
            *keys, _BLOCK, inline(F.slice(sort_array("_tail", asc=False), 1, max_rows))
        )
        .filter(last_reachable_block < col(_BLOCK))
    )
    return (
        replicated_rows.unionByName(preceding_rows)
        .withColumns(build_window_exprs(Window.partitionBy(*keys, _BLOCK)))
        .filter(source_block == col(_BLOCK))
        .drop(_BLOCK)
    )

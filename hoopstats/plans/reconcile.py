"""Row count reconciliation to determine which dates of a table need loading.

Counts are cheap to compare, but cannot detect corrections that leave a date's row count unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, zeroifnull

from hoopstats.operators.joins import union_all


def day_counts(dfs: Mapping[str, DataFrame], *group_cols: str) -> DataFrame:
    """Count rows by ``group_cols`` and ``game_date``, with one count column per name in ``dfs``.

    The result covers every date present in any input. An input with a ``records`` column is treated as
    pre-aggregated, and that column is summed instead.
    """
    counts = union_all(
        df.select(
            *group_cols,
            "game_date",
            (col("records") if "records" in df.columns else lit(1)).alias(name),
        )
        for name, df in dfs.items()
    )
    return counts.groupBy(*group_cols, "game_date").agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in dfs)
    )


def season_counts(player_detail: DataFrame) -> DataFrame:
    """Return the detail table's ``row_count`` per season label."""
    return (
        player_detail.groupBy("season_year")
        .agg(count("*").alias("row_count"))
        .orderBy("season_year")
    )


def _anchored_counts(
    reference: DataFrame, staged: DataFrame, loaded: DataFrame, *group_cols: str
) -> DataFrame:
    counts = day_counts(
        {"anchor": reference, "staged": staged, "loaded": loaded}, *group_cols
    )
    return counts.filter("anchor > 0").withColumn("loaded", expr("nullif(loaded, 0)"))


def reconcile_staged(
    team_games: DataFrame, staged: DataFrame, loaded: DataFrame, *group_cols: str
) -> DataFrame:
    """Determine the ``action`` for each game date: ``create`` or ``replace`` it from staged rows, or ``skip`` it.

    A date is skipped if its counts match or nothing is staged, so it is never overwritten with empty data. Multiple
    tables can be reconciled at once, identified by ``group_cols``.
    """
    return _anchored_counts(team_games, staged, loaded, *group_cols).selectExpr(
        *group_cols,
        "game_date",
        "staged",
        "loaded",
        """CASE WHEN staged = 0 OR staged = loaded THEN 'skip'
                WHEN loaded IS NULL THEN 'create'
                ELSE 'replace' END AS action""",
    )


def reconcile_anchored(
    reference: DataFrame, staged: DataFrame, loaded: DataFrame
) -> DataFrame:
    """Determine the ``action`` for each date in ``reference``, which provides the expected row counts.

    The action is ``skip`` if the loaded count is non-zero and matches the reference or staged count, else ``reload``.
    """
    action = expr("IF(loaded IN (anchor, staged), 'skip', 'reload')")
    return _anchored_counts(reference, staged, loaded).withColumn("action", action)

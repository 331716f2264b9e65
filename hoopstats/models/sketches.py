"""Approximate aggregations using fixed-size sketches, where exact results would require shuffling the whole log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    struct,
)

QUANTILE_STATS = ("pts", "reb", "ast", "min", "fantasy_pts")


def player_sketches(player_games: DataFrame, precision: int = 14) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of player ids for each team and season id.

    A sketch has at most ``2 ** precision`` registers; the default gives a standard error below 1 percent.
    """
    valid_df = player_games.filter(
        "player_id IS NOT NULL AND team_id IS NOT NULL AND season_id IS NOT NULL"
    )
    return valid_df.groupBy("team_id", "season_id").agg(
        hll_sketch_agg("player_id", precision).alias("sketch")
    )


def distinct_players(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct player counts per team and season, per team, per season and overall."""
    level_sql = "CASE grouping_id() WHEN 0 THEN 'team_season' WHEN 1 THEN 'team' WHEN 2 THEN 'season' ELSE 'all' END"
    return (
        sketches.cube("team_id", "season_id")
        .agg(
            expr(level_sql).alias("level"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("players"),
        )
        .select("level", "team_id", "season_id", "players")
    )


def stat_quantiles(
    player_games: DataFrame, stats: Sequence[str] = QUANTILE_STATS, accuracy: int = 2000
) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of each statistic over the games played in each season id.

    Each estimate is an observed value with a rank error of at most ``n / accuracy``, where ``n`` is the non-null count.
    """
    agg_exprs = [
        struct(
            count(stat).alias("n"),
            percentile_approx(
                col(stat).cast("double"), [0.5, 0.9, 0.99], accuracy
            ).alias("at"),
        ).alias(stat)
        for stat in stats
    ]
    return (
        player_games.filter("min > 0 AND season_id IS NOT NULL")
        .groupBy("season_id")
        .agg(*agg_exprs)
        .unpivot("season_id", list(stats), "stat", "summary")
        .filter("summary.n > 0")
        .selectExpr(
            "season_id",
            "stat",
            "summary.n",
            "summary.at[0] AS p50",
            "summary.at[1] AS p90",
            "summary.at[2] AS p99",
        )
    )

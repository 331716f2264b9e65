"""Detect stat lines that pass consistency checks but are statistical outliers for the player."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    greatest,
    least,
    lit,
    struct,
    try_divide,
)

from hoopstats.functions.seasons import season_start
from hoopstats.functions.stat_lines import consistency_violations
from hoopstats.operators.joins import lookup_join
from hoopstats.runtime import checkpointed

OUTLIER_STATS = tuple(
    "fgm fga fg3m fg3a ftm fta oreb dreb reb ast stl blk tov pf pts plus_minus".split()
)

# Weight of the prior, in minutes, that shrinks a player's rate towards the league rate for that season.
_PRIOR_MINUTES = 36
# Minutes assumed when they are null, and the longest playing time that can be logged as zero minutes.
_NOMINAL_MINUTES = 24.0
_UNLOGGED_MINUTES = 0.5
# Cap each player's dispersion so that outliers cannot mask themselves by inflating the estimate.
_MAX_DISPERSION = 15


def detect_stat_outliers(
    player_games: DataFrame,
    threshold: float = 4.0,
    stats: Sequence[str] = OUTLIER_STATS,
) -> DataFrame:
    """Return a row per stat line and ``stat`` whose ``value`` is at least ``threshold`` deviations from ``expected``.

    The expected value is the minutes played times the player's leave-one-out rate for that season, so an outlier
    cannot bias its own baseline. Zero minutes are treated as half a minute. Where minutes are null, as in the
    earliest seasons, the player's per-game averages are used instead. Rows with a null player id are compared as
    one group, and ``plus_minus`` is scored on its absolute value.

    ``score`` is the signed Poisson deviance residual, scaled by the statistic's dispersion in that season and by the
    uncertainty in the player's rate. Rows that violate a consistency rule are left to the data quality tests,
    and exact duplicates are scored once.
    """
    is_consistent = ~greatest(*consistency_violations().values()).eqNullSafe(True)
    base_cols = ["game_id", "player_id", "game_date", "min"]
    group_keys = ["player_id", "season_start", "per_minute"]
    stat_cols = (
        F.abs(stat).alias(stat) if stat == "plus_minus" else stat for stat in stats
    )
    valid_rows = player_games.filter(is_consistent).select(*base_cols, *stat_cols)
    stat_lines = checkpointed(
        valid_rows.distinct().withColumn("season_start", season_start("game_date"))
    )

    stack_expr = f"stack(2, true, double(min), false, {_NOMINAL_MINUTES}D) AS (per_minute, minutes)"
    observations = stat_lines.selectExpr("*", stack_expr).filter("minutes > 0")
    player_aggs = checkpointed(
        observations.groupBy(*group_keys).agg(*map(_player_sums, stats))
    )
    league_baselines = player_aggs.groupBy(*group_keys[1:]).agg(
        *map(_league_baseline, stats)
    )
    minutes_expr = f"nvl2(min, greatest(min, {_UNLOGGED_MINUTES}D), {_NOMINAL_MINUTES}D) AS minutes"
    with_minutes = stat_lines.selectExpr(
        "*", "min IS NOT NULL AS per_minute", minutes_expr
    )
    # The league baselines are small enough to broadcast: two rows per calendar year.
    enriched = lookup_join(with_minutes, player_aggs, group_keys).join(
        broadcast(league_baselines), group_keys[1:]
    )

    structs = (
        f"struct({stat} AS value, player_{stat} AS player, league_{stat} AS league) AS {stat}"
        for stat in stats
    )
    # Zero-minute rows are excluded from the player's sums, so there is nothing to subtract for them.
    leave_one_out_cols = {
        "other_minutes": expr("zeroifnull(player.minutes) - IF(min <=> 0, 0, minutes)"),
        "other_total": expr("zeroifnull(player.total) - IF(min <=> 0, 0, value)"),
    }
    deviance = "2 * (IF(value > 0, value * ln(try_divide(value, expected)), 0) - value + expected)"
    score = f"sign(value - expected) * sqrt(abs({deviance}) / league.scatter / (1 + minutes / evidence))"
    return (
        enriched.selectExpr(*base_cols, "minutes", *structs)
        .unpivot([*base_cols, "minutes"], list(stats), "stat", "figures")
        .select(*base_cols, "minutes", "stat", "figures.*")
        .filter("value >= 0 AND league.rate > 0")
        .withColumns(leave_one_out_cols)
        .withColumn("evidence", col("other_minutes") + _PRIOR_MINUTES)
        .withColumn(
            "expected",
            expr(
                f"minutes * (other_total + {_PRIOR_MINUTES} * league.rate) / evidence"
            ),
        )
        .selectExpr(*base_cols, "stat", "value", "expected", f"{score} AS score")
        .filter(F.abs("score") >= threshold)
    )


def _player_sums(stat: str) -> Column:
    agg_filter = f"FILTER (WHERE {stat} >= 0)"
    return expr(
        f"""struct(count(*) {agg_filter} AS games, sum(minutes) {agg_filter} AS minutes, sum({stat}) {agg_filter} AS total,
                   sum(pow({stat}, 2) / minutes) {agg_filter} AS squares) AS player_{stat}"""
    )


def _league_baseline(stat: str) -> Column:
    """Return the league's per-minute rate and the Pearson estimate of within-player dispersion relative to Poisson."""
    sums = col(f"player_{stat}")
    player_rate = sums.total / sums.minutes
    observed = sums.squares - sums.total * player_rate
    expected = (sums.games - 1) * player_rate
    dispersion = try_divide(
        F.sum(least(observed, _MAX_DISPERSION * expected)), F.sum(expected)
    )
    return struct(
        (F.sum(sums.total) / F.sum(sums.minutes)).alias("rate"),
        greatest(dispersion, lit(1.0)).alias("scatter"),
    ).alias(f"league_{stat}")

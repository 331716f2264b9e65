"""Streaks, stints and rolling statistics over each team's or player's games in date order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    datediff,
    desc,
    expr,
    lag,
    lit,
    struct,
    unix_date,
)

from hoopstats.functions.seasons import SEASON_ID_LABEL
from hoopstats.functions.sql import Select
from hoopstats.functions.stat_lines import IN_REGULAR_SEASON, in_regular_season
from hoopstats.models.base import played_lines
from hoopstats.operators.joins import lookup_join
from hoopstats.operators.ranking import top_k_rows
from hoopstats.operators.sequences import runs, with_lookback

GAME_ORDER = ("game_date", "game_id")
RESULT_ORDER = (*GAME_ORDER, "wl")
TEAM_SEASON = ("season_id", "team_id")


def regular_season_results(team_games: DataFrame) -> DataFrame:
    """Filter to regular-season rows with a non-null ``team_id`` and a ``W`` or ``L`` result."""
    return team_games.filter(
        in_regular_season() & col("team_id").isNotNull() & col("wl").isin("W", "L")
    )


@Select
def opening_win_streaks(team_games: str) -> str:
    """Count each team's rows before its first loss of each regular season.

    Only an ``L`` ends the streak, so an unknown result extends it. Teams that lost their first game are omitted.
    """
    games_sql = f"(SELECT *, struct({', '.join(GAME_ORDER)}) AS game FROM {team_games} WHERE {IN_REGULAR_SEASON})"
    return f"""
        SELECT {SEASON_ID_LABEL} AS season, team_id, team_name, count(*) AS opening_win_streak
        FROM {games_sql}
        LEFT JOIN (
            SELECT season_id AS loss_season, team_id AS loser, min(game) AS first_loss
            FROM {games_sql} WHERE wl = 'L' GROUP BY season_id, team_id
        ) ON season_id <=> loss_season AND team_id <=> loser
        WHERE wl IS DISTINCT FROM 'L' AND (first_loss IS NULL OR game < first_loss)
        GROUP BY season_id, team_id, team_name ORDER BY opening_win_streak DESC, season_id, team_id"""


def longest_win_streaks(team_games: DataFrame) -> DataFrame:
    """Return each team's longest regular-season win streak, which may span seasons. Ties go to the earliest."""
    results = (
        regular_season_results(team_games).select("team_id", *RESULT_ORDER).distinct()
    )
    streaks = runs(results, ["team_id"], RESULT_ORDER, "wl").filter("wl = 'W'")
    return top_k_rows(streaks, ["team_id"], [desc("length"), "run"], 1).selectExpr(
        "team_id",
        "length AS wins",
        "first.game_date AS first_date",
        "first.game_id AS first_game_id",
        "last.game_date AS last_date",
        "last.game_id AS last_game_id",
    )


def current_streaks(results: DataFrame) -> DataFrame:
    """Return each team's record and latest streak per season. Expects deduplicated ``W`` and ``L`` rows."""
    keyed_results = results.withColumn("result", struct(*RESULT_ORDER))
    latest_results = keyed_results.groupBy(*TEAM_SEASON).agg(
        expr("max(result) FILTER (WHERE wl = 'W') AS last_win"),
        expr("max(result) FILTER (WHERE wl = 'L') AS last_loss"),
    )
    return (
        lookup_join(keyed_results, latest_results, TEAM_SEASON)
        .groupBy(*TEAM_SEASON, expr("greatest(last_win, last_loss).wl AS streak_type"))
        .agg(
            expr("count_if(wl = 'W') AS wins"),
            expr("count_if(wl = 'L') AS losses"),
            expr(
                "count_if(coalesce(result > IF(wl = 'W', last_loss, last_win), true)) AS streak_length"
            ),
            F.max("game_date").alias("last_date"),
        )
        .select(
            *TEAM_SEASON, "wins", "losses", "streak_type", "streak_length", "last_date"
        )
    )


def scoring_streaks(
    player_games: DataFrame, pts: int = 20, min_games: int = 5
) -> DataFrame:
    """Return streaks of at least ``min_games`` games with ``pts`` or more points. Missed games do not end a streak."""
    stat_lines = played_lines(player_games, "game_date", "pts")
    flagged_lines = stat_lines.withColumn(
        "scored", coalesce(col("pts") >= pts, lit(False))
    )
    streaks = runs(flagged_lines, ["player_id"], GAME_ORDER, "scored", sums=["pts"])
    return streaks.filter(col("scored") & (col("length") >= min_games)).selectExpr(
        "player_id",
        "first.game_id AS first_game_id",
        "first.game_date AS first_date",
        "last.game_date AS last_date",
        "length AS games",
        "pts",
        "is_last AS ongoing",
    )


def player_stints(player_games: DataFrame) -> DataFrame:
    """Return each player's numbered team stints. Rejoining a team starts a new stint; a gap between games does not."""
    order_by = [*GAME_ORDER, "team_id"]
    df = (
        player_games.filter("player_id IS NOT NULL AND team_id IS NOT NULL")
        .select("player_id", *order_by)
        .distinct()
    )
    return runs(df, ["player_id"], order_by, "team_id").selectExpr(
        "player_id",
        "run AS stint",
        "team_id",
        "first.game_date AS first_date",
        "last.game_date AS last_date",
        "length AS games",
    )


def rolling_form(player_games: DataFrame, games: int = 10, days: int = 7) -> DataFrame:
    """Compute rolling statistics for each game played.

    Adds average points over the last ``games`` games, total minutes in the preceding ``days`` days, and rest days.
    """

    def build_window_exprs(player_window: WindowSpec) -> dict[str, Column]:
        by_game = player_window.orderBy("day", "game_id")
        by_day = player_window.orderBy("day")

        # Subtract two cumulative frames, which buffer no rows. A sliding frame would buffer its whole date range.
        def cumulative_minutes(offset: int) -> Column:
            return coalesce(
                F.sum("min").over(
                    by_day.rangeBetween(Window.unboundedPreceding, offset)
                ),
                lit(0),
            )

        return {
            f"pts_last{games}": avg("pts").over(
                by_game.rowsBetween(1 - games, Window.currentRow)
            ),
            f"min_last{days}": cumulative_minutes(-1) - cumulative_minutes(-1 - days),
            "rest_days": datediff("game_date", lag("game_date").over(by_game)).cast(
                "bigint"
            ),
        }

    df = played_lines(player_games, "game_date", "pts").withColumn(
        "day", unix_date("game_date")
    )
    stats = with_lookback(
        df,
        ["player_id"],
        GAME_ORDER,
        build_window_exprs,
        max_rows=max(games - 1, 1),
        max_days=days,
    )
    return stats.drop("min", "day")

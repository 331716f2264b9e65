"""Leaderboards over careers, seasons, franchises and date ranges.

These models do not deduplicate the log, and rows with a null player id form a single group unless noted otherwise.
Models that group by name combine players with the same name. Models published as views are defined as a ``Select``:
pass a DataFrame to get a DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from hoopstats.functions.sql import Select
from hoopstats.functions.stat_lines import (
    IN_PLAYOFFS,
    IN_REGULAR_SEASON,
    PLAYED,
    triple_double_sql,
)
from hoopstats.models.base import TOP_RANKS, player_totals, podiums
from hoopstats.operators.joins import lookup_join
from hoopstats.operators.ranking import top_ranks, with_rank
from hoopstats.runtime import checkpointed

LEADERBOARD_STATS = ("pts", "ast", "reb", "stl", "blk", "fg3m", "min")

# Label for each statistic's leader in the period_leaders column names.
_LEADER_TITLES = {
    "pts": "scorer",
    "ast": "assist",
    "reb": "rebound",
    "blk": "block",
    "stl": "steal",
}


def _leaderboard(totals: DataFrame, value_col: str) -> DataFrame:
    return with_rank(totals, value_col).select(
        "rank", col("player_id").alias("id"), "name", value_col
    )


def career_leaderboard(player_games: DataFrame, stat: Column | str) -> DataFrame:
    """Rank all players by their career regular-season total of a column or expression."""
    df = player_games.withColumn("figure", col(stat) if isinstance(stat, str) else stat)
    return _leaderboard(
        player_totals(df, where=IN_REGULAR_SEASON, total="sum(figure)"), "total"
    )


def career_leaderboards(
    player_games: DataFrame, stats: Sequence[str] = LEADERBOARD_STATS
) -> DataFrame:
    """Compute :func:`career_leaderboard` for several statistics in one scan, labeled by the ``stat`` column."""
    totals = player_totals(
        player_games,
        where=IN_REGULAR_SEASON,
        **{stat: f"sum({stat})" for stat in stats},
    )
    ranked_df = with_rank(
        totals.unpivot(["player_id", "name"], list(stats), "stat", "total"),
        "total",
        ["stat"],
    )
    return ranked_df.select(
        "stat", "rank", col("player_id").alias("id"), "name", "total"
    )


def one_leaderboard(leaderboards: DataFrame, stat: str) -> DataFrame:
    """Filter :func:`career_leaderboards` to one statistic, matching the schema of :func:`career_leaderboard`."""
    return leaderboards.filter(col("stat") == stat).drop("stat")


def total_triple_doubles(player_games: DataFrame) -> DataFrame:
    """Rank players by regular-season triple-double count, excluding players with none."""
    triple_doubles = player_games.filter(IN_REGULAR_SEASON).filter(triple_double_sql())
    return _leaderboard(
        player_totals(triple_doubles, triple_double_count="count(*)"),
        "triple_double_count",
    )


@Select
def career_threes(player_games: str, k: int = 20) -> str:
    """Return the top ``k`` players by regular-season threes. Any non-null, non-zero ``min`` counts as a game played."""
    agg_exprs = {
        "total_fg3m": "sum(fg3m)",
        "total_games_played": "count_if(min != 0)",
        "total_minutes_played": "sum(min)",
    }
    return f"""
        SELECT name AS player_name, {", ".join(agg_exprs)}
        FROM ({player_totals.sql(player_games, where=IN_REGULAR_SEASON, **agg_exprs)})
        ORDER BY total_fg3m DESC, player_id NULLS LAST LIMIT {k:d}"""


@Select
def big_three_games(player_games: str, made: int = 5) -> str:
    """Count each player's regular-season and playoff games with at least ``made`` three-pointers."""
    totals_sql = player_totals.sql(
        player_games,
        where=f"{IN_REGULAR_SEASON} OR {IN_PLAYOFFS}",
        total_fg3m_over_5_time_games=f"count_if(fg3m >= {made:d})",
    )
    return f"{totals_sql} ORDER BY total_fg3m_over_5_time_games DESC, player_id"


@Select
def efficient_playoff_games(
    player_games: str, pts: int = 25, pct: float = 0.5, k: int = 20
) -> str:
    """Return the top ``k`` player names by playoff games with at least ``pts`` points and ``fg_pct >= pct``."""
    return f"""
        SELECT player_name, count_if(pts >= {pts:d} AND fg_pct >= {float(pct)}D) AS games
        FROM {player_games} WHERE {IN_PLAYOFFS}
        GROUP BY player_name ORDER BY games DESC, player_name NULLS LAST LIMIT {k:d}"""


@Select
def playoff_triple_doubles(player_games: str, min_count: int = 10) -> str:
    """Return player names with at least ``min_count`` playoff triple-doubles, along with playoff games played."""
    return f"""
        SELECT player_name AS name, count_if({triple_double_sql()}) AS triple_double, count_if({PLAYED}) AS games
        FROM {player_games} WHERE {IN_PLAYOFFS}
        GROUP BY player_name HAVING triple_double >= {min_count:d} ORDER BY triple_double DESC, name"""


@Select
def period_leaders(
    player_games: str,
    first_day: date = date(2021, 1, 20),
    last_day: date = date(2025, 1, 20),
) -> str:
    """Return one row with the top three player names in five statistics for regular-season games in a date range.

    Both dates are inclusive. Unfilled ranks are null.
    """
    period_filter = f"{IN_REGULAR_SEASON} AND game_date BETWEEN DATE'{first_day:%F}' AND DATE'{last_day:%F}'"
    select_exprs = []
    for stat, title in _LEADER_TITLES.items():
        for rank in TOP_RANKS:
            filter_clause = f"FILTER (WHERE stat = '{stat}' AND place = {rank})"
            suffix = "" if rank == 1 else rank
            select_exprs.append(
                f"max(player_name) {filter_clause} AS top_{title}{suffix}"
            )
            select_exprs.append(f"max(total) {filter_clause} AS total_{stat}{suffix}")
    return f"SELECT {', '.join(select_exprs)} FROM ({podiums.sql(player_games, list(_LEADER_TITLES), period_filter)})"


@Select
def high_scoring_seasons(player_games: str, pts: int = 2000, k: int = 20) -> str:
    """Return the top ``k`` player names by number of regular seasons with at least ``pts`` points."""
    return f"""
        SELECT player_name, count_if(pts >= {pts:d}) AS total_2000_cnt
        FROM (
            SELECT player_name, sum(pts) AS pts
            FROM {player_games} WHERE {IN_REGULAR_SEASON} GROUP BY player_name, season_id
        )
        GROUP BY player_name ORDER BY total_2000_cnt DESC, player_name NULLS LAST LIMIT {k:d}"""


def season_leaders(
    player_games: DataFrame, stats: Sequence[str] = LEADERBOARD_STATS, k: int = 10
) -> DataFrame:
    """Return players ranked ``k`` or better per season id and statistic, excluding null ids and non-positive totals."""
    keys = ["player_id", "season_id"]
    valid_df = player_games.filter("player_id IS NOT NULL AND season_id IS NOT NULL")
    totals = player_totals(valid_df, keys, **{stat: f"sum({stat})" for stat in stats})
    positive_totals = totals.unpivot(
        [*keys, "name"], list(stats), "stat", "total"
    ).filter("total > 0")
    leaders = top_ranks(positive_totals, "total", ["season_id", "stat"], k)
    return leaders.select("season_id", "stat", "player_id", "name", "total", "rank")


def franchise_leaders(player_games: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` regular-season scorers per team id and their share of team points, ignoring null ids."""
    valid_df = player_games.filter(IN_REGULAR_SEASON).filter(
        "team_id IS NOT NULL AND player_id IS NOT NULL AND pts IS NOT NULL"
    )
    keys = ["player_id", "team_id"]
    totals = player_totals(valid_df, keys, total="sum(pts)")
    team_totals = totals.groupBy("team_id").agg(F.sum("total").alias("team_total"))
    leaders = checkpointed(
        lookup_join(
            top_ranks(totals, "total", ["team_id"], k), team_totals, ["team_id"]
        )
    )
    # Counting distinct games shuffles one row per game, so filter to the leaders first.
    appearances = lookup_join(valid_df.filter(PLAYED), leaders, keys, "left_semi")
    game_counts = appearances.groupBy(*keys).agg(
        count_distinct("game_id").alias("games")
    )
    return leaders.join(game_counts, keys, "left").selectExpr(
        "team_id",
        "player_id",
        "name",
        "total",
        "coalesce(games, 0) AS games",
        "rank",
        "try_divide(total, team_total) AS share",
    )

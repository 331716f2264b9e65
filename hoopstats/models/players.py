"""Player relationships: teammate pairs, degrees of separation and statistical similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hoopstats.models.base import PROFILE_STATS, played_lines, season_profiles
from hoopstats.operators.cooccurrence import frequent_pairs
from hoopstats.operators.graph import nearest_sources
from hoopstats.operators.neighbours import nearest_neighbours


def teammate_pairs(player_games: DataFrame, min_games: int = 20) -> DataFrame:
    """Return player pairs with at least ``min_games`` games as teammates, with their wins and combined points."""
    stat_lines = played_lines(player_games, "team_id", "game_date", "wl", "pts").filter(
        "team_id IS NOT NULL"
    )
    memberships = stat_lines.selectExpr(
        "concat_ws(' ', team_id, game_id) AS `group`",
        "player_id AS member",
        "struct(game_date, wl = 'W' AS won, coalesce(pts, 0) AS pts) AS detail",
    )
    pairs = frequent_pairs(
        memberships,
        min_games,
        wins=("sum", "IF(detail_a.won AND detail_b.won, 1L, 0L)"),
        combined_pts=("sum", "detail_a.pts + detail_b.pts"),
        first_date=("min", "detail_a.game_date"),
        last_date=("max", "detail_a.game_date"),
    )
    return pairs.withColumnsRenamed(
        {"member_a": "player_a", "member_b": "player_b", "shared": "games"}
    )


def teammate_separation(
    player_games: DataFrame, team: str = "BOS", season_id: str = "22024"
) -> DataFrame:
    """Find each player's degrees of separation from a team's season roster, and the nearest player on that roster.

    ``distance`` and ``nearest_id`` are null for players with no path to the roster in the teammate graph.
    """
    valid_df = player_games.filter(col("player_id").isNotNull())
    roster = valid_df.filter(
        (col("season_id") == season_id) & (col("team_abbreviation") == team)
    )
    distances = nearest_sources(
        valid_df.filter(col("team_id").isNotNull()),
        "player_id",
        ["game_id", "team_id"],
        roster,
    )
    return valid_df.select("player_id").distinct().join(distances, "player_id", "left")


def similar_player_seasons(player_games: DataFrame, k: int = 5) -> DataFrame:
    """For each player's regular season, find the ``k`` nearest seasons of other players by per-36-minute stats."""
    profiles = season_profiles(player_games).withColumnsRenamed(
        {"player_id": "owner", "season_id": "item"}
    )
    return nearest_neighbours(profiles, PROFILE_STATS, k).toDF(
        "player_id",
        "season_id",
        "place",
        "similar_player_id",
        "similar_season_id",
        "distance",
    )

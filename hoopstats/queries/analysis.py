"""Queries for standings, ratings, data marts and approximate aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopstats.models import marts, players, ratings, sketches, standings
from hoopstats.queries.inputs import (
    empty_warehouse,
    read_player_games,
    read_tables,
    read_team_games,
)
from hoopstats.schemas import (
    PLAYER_ADVANCED,
    PLAYER_DETAIL,
    PLAYER_GAMES,
    PLAYERS,
    TEAM_ADVANCED,
)
from hoopstats.sources.catalog import publish_table


def season_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the standings for every regular season."""
    return standings.season_standings(read_team_games(spark, folder))


def playoff_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return every playoff series with its bracket position and winner."""
    return standings.playoff_series(read_team_games(spark, folder))


def team_strength_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each team's opponent-adjusted point margin per season."""
    return ratings.team_strength_ratings(read_team_games(spark, folder))


def team_elo_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each team's Elo rating through every regular season."""
    return ratings.team_elo_ratings(read_team_games(spark, folder))


def player_impact_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each player's effect on the point margin per season."""
    return ratings.player_impact_ratings(
        read_player_games(spark, folder), read_team_games(spark, folder)
    )


def player_game_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Join all sources into one row per player and game, and publish the result as a table."""
    sources = read_tables(
        spark, folder, PLAYER_GAMES, PLAYER_DETAIL, PLAYER_ADVANCED, PLAYERS
    )
    return publish_table(
        empty_warehouse(spark), "player_game_mart", marts.player_game_mart(*sources)
    )


def player_season_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute averages and shooting efficiency per player and season."""
    return marts.player_season_stats(read_player_games(spark, folder))


def player_opponent_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each player's scoring by opponent and venue."""
    return marts.player_opponent_splits(read_player_games(spark, folder))


def on_off_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each team's net rating with each player on and off the floor."""
    return marts.on_off_ratings(
        *read_tables(spark, folder, PLAYER_ADVANCED, TEAM_ADVANCED)
    )


def teammate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of players with at least 20 games together."""
    return players.teammate_pairs(read_player_games(spark, folder))


def teammate_separation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each player's degrees of separation from the 2024-25 BOS roster in the teammate graph."""
    return players.teammate_separation(read_player_games(spark, folder))


def similar_player_seasons(spark: SparkSession, folder: str) -> DataFrame:
    """Find each player season's five nearest neighbors among other players' seasons."""
    return players.similar_player_seasons(read_player_games(spark, folder))


def approx_distinct_players(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct player counts from a published table of sketches."""
    sketches_df = sketches.player_sketches(read_player_games(spark, folder))
    return sketches.distinct_players(
        publish_table(empty_warehouse(spark), "player_sketches", sketches_df)
    )


def approx_stat_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of single-game statistics for each season."""
    return sketches.stat_quantiles(read_player_games(spark, folder))

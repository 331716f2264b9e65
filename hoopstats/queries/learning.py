"""Machine learning queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hoopstats.learning import archetypes, estimates, outliers, points, winners
from hoopstats.queries.inputs import empty_warehouse, read_player_games, read_team_games

HOLDOUT_START = date(2023, 10, 1)


def predict_game_winner(
    spark: SparkSession, folder: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Predict win probabilities for games on or after ``cutoff``, training on earlier games."""
    return winners.predict_game_winner(
        read_team_games(spark, folder), cutoff, empty_warehouse(spark)
    )


def forecast_player_points(
    spark: SparkSession, folder: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Forecast player points for games on or after ``cutoff``, training on earlier games."""
    return points.forecast_player_points(
        read_player_games(spark, folder), cutoff, empty_warehouse(spark)
    )


def player_archetypes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster player seasons into five playing styles."""
    return archetypes.player_archetypes(
        read_player_games(spark, folder), empty_warehouse(spark)
    )


def estimate_unrecorded_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return career steals and blocks, imputing values for games where they were not recorded."""
    return estimates.estimate_unrecorded_stats(read_player_games(spark, folder))


def unusual_stat_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return stat values that are valid but are outliers for the player and season."""
    return outliers.detect_stat_outliers(read_player_games(spark, folder))

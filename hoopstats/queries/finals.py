"""Queries for finals series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopstats.models import finals
from hoopstats.operators.joins import union_all
from hoopstats.queries.inputs import read_player_games, read_team_games


def final_game_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each season's last playoff date."""
    return finals.final_game_dates(read_team_games(spark, folder))


def final_matchups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each season's champion and runner-up."""
    return finals.final_matchups(
        read_team_games(spark, folder), final_game_dates(spark, folder)
    )


def final_player_games(spark: SparkSession, folder: str) -> DataFrame:
    """Return the player rows for all finals series."""
    return finals.final_games(
        read_player_games(spark, folder),
        final_matchups(spark, folder),
        newest_first=True,
    )


def final_team_games(spark: SparkSession, folder: str) -> DataFrame:
    """Return the team rows for all finals series."""
    return finals.final_games(
        read_team_games(spark, folder), final_matchups(spark, folder), newest_first=True
    )


def _player_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return finals player rows, omitting placeholders for unmatched series to avoid a second scan of the log."""
    return finals.series_rows(
        read_player_games(spark, folder), final_matchups(spark, folder)
    )


def active_finals_veterans(spark: SparkSession, folder: str) -> DataFrame:
    """Return players active in 2024-25 who have played at least ten finals games."""
    return finals.active_finals_veterans(
        _player_rows(spark, folder), read_player_games(spark, folder)
    )


def finals_shot_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Return players who took at least 150 shots in one finals series."""
    return finals.finals_shot_volume(_player_rows(spark, folder))


def finals_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the all-time finals top three in eight statistics."""
    # An all-null row per series does not affect sums, but distinguishes finals with no player rows from no finals.
    placeholders_df = final_matchups(spark, folder).select()
    return finals.finals_leaders(
        union_all([_player_rows(spark, folder), placeholders_df])
    )


def team_finals_ppg(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 15 BOS players by points per finals game."""
    return finals.team_finals_ppg(_player_rows(spark, folder))


def team_finals_threes(spark: SparkSession, folder: str) -> DataFrame:
    """Rank BOS players by finals three-pointers."""
    return finals.team_finals_threes(_player_rows(spark, folder))

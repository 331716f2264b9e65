"""Records, milestones and streaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopstats.models import records, streaks
from hoopstats.queries.inputs import empty_warehouse, read_player_games, read_team_games
from hoopstats.sources.catalog import publish_table


def teammate_triple_doubles(spark: SparkSession, folder: str) -> DataFrame:
    """Find games in which two teammates each had a 20-point triple-double."""
    return records.teammate_triple_doubles(read_player_games(spark, folder))


def rookie_playoff_points(spark: SparkSession, folder: str) -> DataFrame:
    """Find rookies since 2000 with at least 85 playoff points."""
    return records.rookie_playoff_points(read_player_games(spark, folder))


def dominant_playoff_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a table of playoff runs reaching 600 points, 200 rebounds, 175 assists and 40 steals."""
    runs_df = records.dominant_playoff_runs(read_player_games(spark, folder))
    return publish_table(empty_warehouse(spark), "dominant_playoff_runs", runs_df)


def career_milestones(spark: SparkSession, folder: str) -> DataFrame:
    """Return when and how quickly each player reached each multiple of 500 career points."""
    return records.career_milestones(read_player_games(spark, folder))


def record_progression(spark: SparkSession, folder: str) -> DataFrame:
    """Return the progression of single-game records over time."""
    return records.record_progression(read_player_games(spark, folder))


def opening_win_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's opening win streak for each season."""
    return streaks.opening_win_streaks(read_team_games(spark, folder))


def longest_win_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's longest regular-season win streak."""
    return streaks.longest_win_streaks(read_team_games(spark, folder))


def scoring_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find all streaks of five or more consecutive 20-point games."""
    return streaks.scoring_streaks(read_player_games(spark, folder))


def player_stints(spark: SparkSession, folder: str) -> DataFrame:
    """Return each player's team stints."""
    return streaks.player_stints(read_player_games(spark, folder))


def rolling_form(spark: SparkSession, folder: str) -> DataFrame:
    """Compute rolling scoring, workload and rest metrics for each player and game."""
    return streaks.rolling_form(read_player_games(spark, folder))

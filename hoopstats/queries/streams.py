"""Streaming queries, each run against a temporary warehouse until all available input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopstats.queries.inputs import empty_warehouse, union_by_entity
from hoopstats.schemas import PLAYER_GAMES, TEAM_GAMES
from hoopstats.sources.datasets import Dataset
from hoopstats.sources.feeds import BOX_SCORE_FEED, FEEDS, GAME_LOG_FEED
from hoopstats.streaming import live, loads


def stream_game_days(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all landed game-log files and return the union of both game-log tables."""
    warehouse = empty_warehouse(spark)
    loads.stream_game_days(
        Dataset(spark, folder).stream_landings(GAME_LOG_FEED), warehouse
    )
    return union_by_entity(GAME_LOG_FEED, lambda target: warehouse.read(target.table))


def stream_box_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all landed box-score files and return the union of both box-score tables."""
    dataset = Dataset(spark, folder)
    warehouse = empty_warehouse(spark)
    loads.stream_box_scores(dataset.stream_landings(BOX_SCORE_FEED), warehouse, dataset)
    box_scores_df = union_by_entity(
        BOX_SCORE_FEED, lambda target: warehouse.read(target.table)
    )
    return box_scores_df.select(
        "entity",
        "game_date",
        "game_id",
        "team_id",
        "player_id",
        "min",
        "poss",
        "net_rating",
    )


def stream_career_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all player rows and return the career totals."""
    return live.stream_career_totals(
        Dataset(spark, folder).stream(PLAYER_GAMES), empty_warehouse(spark)
    )


def stream_game_results(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all team rows and pair them into game results."""
    return live.stream_game_results(
        Dataset(spark, folder).stream(TEAM_GAMES), empty_warehouse(spark)
    )


def stream_current_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all team rows and return the win-loss records and current streaks."""
    return live.stream_current_streaks(
        Dataset(spark, folder).stream(TEAM_GAMES), empty_warehouse(spark)
    )


def stream_triple_double_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all player rows and return the alerts for teammates' 20-point triple-doubles."""
    return live.stream_triple_double_alerts(
        Dataset(spark, folder).stream(PLAYER_GAMES), empty_warehouse(spark)
    )


def stream_landing_health(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all landed files and return volume and failure metrics per feed and hour."""
    streams_by_feed = {
        feed: Dataset(spark, folder).stream_landings(feed) for feed in FEEDS
    }
    return live.stream_landing_health(streams_by_feed, empty_warehouse(spark))

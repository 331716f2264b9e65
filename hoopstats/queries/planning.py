"""Ingestion worklists and load dry runs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from hoopstats.functions.seasons import season_of
from hoopstats.plans import reconcile, worklists
from hoopstats.queries.inputs import (
    AS_OF,
    read_landings,
    union_by_entity,
    source,
    read_team_games,
)
from hoopstats.schemas import FACTS, PLAYER_DETAIL, PLAYER_GAMES, PLAYERS, TEAM_GAMES
from hoopstats.sources.conform import checked, conform, is_valid
from hoopstats.sources.datasets import Dataset
from hoopstats.sources.feeds import BOX_SCORE_FEED, DETAIL, DETAIL_FEED, GAME_LOG_FEED
from hoopstats.sources.game_dates import game_calendar, with_game_dates
from hoopstats.sources.landings import current_files, file_records, read_responses


def pending_inputs(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """List the season inputs to fetch. The current season's detail is always refetched; its game logs arrive daily."""
    game_logs_df = worklists.pending_inputs(
        read_landings(spark, folder, GAME_LOG_FEED), GAME_LOG_FEED, as_of
    )
    detail_df = worklists.pending_inputs(
        read_landings(spark, folder, DETAIL_FEED),
        DETAIL_FEED,
        as_of,
        refetch_current=True,
    )
    return game_logs_df.unionByName(detail_df)


def game_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """List every game with its date and season."""
    return worklists.game_worklist(read_team_games(spark, folder))


def player_ids(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """List the IDs of all players and of those active in the current season."""
    return worklists.player_ids(source(spark, folder).read(PLAYERS), season_of(as_of))


def day_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows per day in each fact table."""
    return reconcile.day_counts(
        {f"{table.name}_rows": source(spark, folder).read(table) for table in FACTS}
    )


def season_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows per season in the player detail table."""
    return reconcile.season_counts(source(spark, folder).read(PLAYER_DETAIL))


def reconcile_staged(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run a box-score sync and return the planned action for each day."""
    dataset = Dataset(spark, folder)
    feed = BOX_SCORE_FEED
    games_df = dataset.read(TEAM_GAMES)
    files_df = with_game_dates(
        current_files(dataset.landings(feed), feed), game_calendar(games_df)
    )
    staged_df = checked(file_records(files_df, feed), *feed.targets).filter(is_valid())
    days_df = games_df.select(
        "game_date",
        explode(lit([target.entity for target in feed.targets])).alias("entity"),
    )
    loaded_df = union_by_entity(
        feed, lambda target: dataset.read(target.table).select("game_date")
    )
    return reconcile.reconcile_staged(days_df, staged_df, loaded_df, "entity")


def reconcile_anchored(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run a detail sync and return the planned action for each day."""
    dataset = Dataset(spark, folder)
    staged_df = conform(
        read_responses(dataset.landings(DETAIL_FEED), DETAIL_FEED), DETAIL
    )
    return reconcile.reconcile_anchored(
        dataset.read(PLAYER_GAMES), staged_df, dataset.read(PLAYER_DETAIL)
    )

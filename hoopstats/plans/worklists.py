"""Worklists of inputs for the fetchers to request."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, desc, explode, isnull, lit, when

from hoopstats.functions.seasons import (
    FIRST_SEASON,
    SEASON_TYPES,
    label_of,
    season_label,
    season_of,
    season_start,
)
from hoopstats.operators.joins import lookup_join
from hoopstats.operators.ranking import sort_with_salt
from hoopstats.sources.feeds import ENTITY_KEY, Feed
from hoopstats.sources.landings import path_key


def season_grid(
    spark: SparkSession, feed: Feed, last_year: int, first_year: int = FIRST_SEASON
) -> DataFrame:
    """Return a season feed's expected partitions: every combination of ``season``, ``entity`` and ``season_type``.

    ``entity`` is the code used in the path, or null if the feed is not partitioned by entity.
    """
    entity_codes = array(
        *(lit(target.path_code).cast("string") for target in feed.targets)
    )
    return spark.range(first_year, last_year + 1, numPartitions=1).select(
        season_label(col("id")).alias("season"),
        explode(entity_codes).alias("entity"),
        explode(lit(list(SEASON_TYPES))).alias("season_type"),
    )


def pending_inputs(
    landings: DataFrame, feed: Feed, as_of: date, refetch_current: bool = False
) -> DataFrame:
    """Return the partitions of a season feed to fetch as of a date, each with a ``reason``.

    A partition is ``missing`` if it has no landed files. With ``refetch_current``, landed partitions of the current
    season are also listed, as ``current``, because they are still receiving new data.
    """
    current_season = season_of(as_of)
    landed_df = landings.select(
        path_key("season").alias("season"),
        path_key(ENTITY_KEY).alias("entity"),
        path_key("season_type").alias("season_type"),
        lit(True).alias("landed"),
    ).distinct()
    reason = when(isnull("landed"), "missing")
    if refetch_current:
        reason = reason.when(col("season") == label_of(current_season), "current")
    expected_df = season_grid(landings.sparkSession, feed, current_season)
    return (
        lookup_join(expected_df, landed_df, expected_df.columns)
        .select(
            lit(feed.folder).alias("feed"), *expected_df.columns, reason.alias("reason")
        )
        .filter("reason IS NOT NULL")
    )


def game_worklist(team_games: DataFrame) -> DataFrame:
    """Return the distinct pairs of game id and date with their season label, ordered by date."""
    games_df = team_games.select("game_id", "game_date").distinct()
    return games_df.withColumn(
        "season", season_label(season_start("game_date"))
    ).orderBy("game_date", "game_id")


def player_ids(players: DataFrame, active_year: int) -> DataFrame:
    """List player ids by scope, latest ``to_year`` first: ``all``, and ``active`` where it equals ``active_year``."""
    scopes = when(col("to_year") == str(active_year), lit(["all", "active"])).otherwise(
        lit(["all"])
    )
    scoped_df = players.select(explode(scopes).alias("scope"), "person_id", "to_year")
    return sort_with_salt(scoped_df, "scope", desc("to_year"), "person_id")

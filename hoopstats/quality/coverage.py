"""Coverage and reconciliation reports that compare sources with the player game log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from hoopstats.models.marts import with_season
from hoopstats.operators.joins import filter_by_game_dates, union_all
from hoopstats.schemas import Table


def season_agreement(game_log: DataFrame) -> DataFrame:
    """Add the calendar season and an ``agrees`` flag for whether ``season_id`` matches it (null if the id is null)."""
    return with_season(game_log).withColumn(
        "agrees", expr("substr(season_id, 2) = string(season_start)")
    )


def feed_coverage(
    player_games: DataFrame,
    player_detail: DataFrame,
    player_advanced: DataFrame,
    players: DataFrame,
) -> DataFrame:
    """Count the log's appearances with a non-null player id per season id, and how many each other source covers."""
    key_columns = ["player_id", "game_id"]
    combined_df = union_all(
        [
            player_games.filter("player_id IS NOT NULL").selectExpr(
                *key_columns, "season_id", "true AS logged"
            ),
            player_detail.selectExpr(*key_columns, "true AS in_detail"),
            player_advanced.selectExpr(*key_columns, "true AS in_advanced"),
        ]
    )
    player_seasons_df = (
        combined_df.groupBy(*key_columns)
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("season_id", "logged", "in_detail", "in_advanced")
            )
        )
        .filter("logged")
        .groupBy("player_id", "season_id")
        .agg(
            count("*").alias("appearances"),
            count("in_detail").alias("with_detail"),
            count("in_advanced").alias("with_advanced"),
        )
    )
    registered_df = players.selectExpr(
        "person_id AS player_id", "true AS registered"
    ).distinct()
    return (
        player_seasons_df.join(registered_df, "player_id", "left")
        .groupBy("season_id")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("appearances", "with_detail", "with_advanced")
            ),
            expr("sum(IF(registered, appearances, 0)) AS with_register"),
        )
    )


def correction_diff(
    landed_df: DataFrame, loaded_df: DataFrame, table: Table
) -> DataFrame:
    """Return the keys ``added``, ``removed`` or ``changed`` in the landed rows, limited to the dates they cover.

    This detects corrections that do not change a day's row count. Exact duplicates do not count as changes.
    """
    combined_df = union_all(
        [
            landed_df.selectExpr(*table.columns, "true AS is_landed"),
            filter_by_game_dates(loaded_df, landed_df).selectExpr(
                *table.columns, "false AS is_landed"
            ),
        ]
    )
    return (
        combined_df.dropna(subset=list(table.key))
        .groupBy(*table.columns)
        .agg(
            expr("count_if(is_landed) AS landed"),
            expr("count_if(NOT is_landed) AS loaded"),
        )
        .groupBy(*table.key)
        .agg(
            F.sum("landed").alias("landed_rows"),
            F.sum("loaded").alias("loaded_rows"),
            expr("bool_or(landed = 0 OR loaded = 0) AS differs"),
        )
        .filter("differs")
        .selectExpr(
            *table.key,
            "CASE WHEN loaded_rows = 0 THEN 'added' WHEN landed_rows = 0 THEN 'removed' ELSE 'changed' END AS change",
            "landed_rows",
            "loaded_rows",
        )
    )

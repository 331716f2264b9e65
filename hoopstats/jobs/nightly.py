"""Nightly job that loads landed files and refreshes the career points table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from hoopstats.functions.seasons import days_between
from hoopstats.jobs.game_logs import FIRST_SCHEDULED_DAY, load_game_days
from hoopstats.jobs.intake import LoadRules
from hoopstats.models.leaders import career_leaderboard
from hoopstats.operators.joins import lookup_join
from hoopstats.schemas import PLAYER_GAMES
from hoopstats.sources import storage
from hoopstats.sources.catalog import publish_table
from hoopstats.sources.feeds import GAME_LOG_FEED, PLAYER_LOG
from hoopstats.sources.warehouse import Warehouse


def nightly_refresh(
    landings: DataFrame,
    warehouse: Warehouse,
    as_of: date,
    start_date: date = FIRST_SCHEDULED_DAY,
    rules: LoadRules = LoadRules(),
    database: str | None = None,
) -> DataFrame:
    """Reload the player log from ``start_date`` through ``as_of``, then publish and return ``career_points``.

    The table is the career points leaderboard, with each player's ``previous_total`` and ``previous_rank`` from
    before the load. This baseline is saved once per ``as_of``, so a retry reports the same changes as an
    uninterrupted run. If the load fails, the published table is left unchanged.
    """
    spark = warehouse.spark
    baseline_path = warehouse.folder("progress", "career_points", as_of.isoformat())
    if not storage.is_complete(spark, baseline_path):
        career_leaderboard(warehouse.read(PLAYER_GAMES), "pts").drop(
            "name"
        ).write.parquet(baseline_path, "overwrite")

    load_game_days(
        landings,
        warehouse,
        days_between(start_date, as_of),
        rules,
        GAME_LOG_FEED.only(PLAYER_LOG),
    )

    previous = storage.read_folder(
        spark, baseline_path, "id bigint, total bigint, rank bigint"
    )
    current = career_leaderboard(warehouse.read(PLAYER_GAMES), "pts").select(
        "id", "name", "total", "rank"
    )
    leaderboard = lookup_join(
        current, previous.toDF("id", "previous_total", "previous_rank"), ["id"]
    )
    return publish_table(warehouse, "career_points", leaderboard, database)

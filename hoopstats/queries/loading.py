"""Queries that run each load job on a temporary warehouse."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    from_json,
    lit,
    sequence,
)

from hoopstats.jobs import game_logs, nightly, register, snapshots, staging, sync
from hoopstats.jobs.game_logs import FIRST_SCHEDULED_DAY
from hoopstats.operators.joins import union_all
from hoopstats.queries.inputs import (
    AS_OF,
    LENIENT_RULES,
    read_all_landings,
    empty_warehouse,
    read_landings,
    union_by_entity,
    create_seeded_warehouse,
    read_team_games,
)
from hoopstats.runtime import (
    cached,
    run_in_parallel,
    scratch_folder,
    create_small_dataframe,
)
from hoopstats.schemas import PLAYER_DETAIL, PLAYER_GAMES, PLAYERS
from hoopstats.sources.datasets import Dataset
from hoopstats.sources.feeds import (
    BOX_SCORE_FEED,
    DETAIL,
    DETAIL_FEED,
    ENTITY_KEY,
    FEEDS,
    GAME_LOG_FEED,
    REGISTER_FEED,
    Feed,
    Target,
)
from hoopstats.sources.game_dates import game_calendar, with_game_dates
from hoopstats.sources.landings import path_key
from hoopstats.sources.staging import Staging

# Exclusive landing-time cutoff for each of four staging runs. None includes all landings.
STAGING_RUNS = (
    datetime(2024, 10, 18, tzinfo=UTC),
    datetime(2025, 1, 1, tzinfo=UTC),
    None,
    None,
)
_RUN_DDL = (
    "run bigint, feed string, new_files bigint, replaced_files bigint, kept_files bigint, "
    "records_written bigint, records_staged bigint"
)


def stage_game_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the game logs and count records, games and null fields per season, entity and season type."""
    staged_df = staging.flatten_seasons(
        read_landings(spark, folder, GAME_LOG_FEED),
        GAME_LOG_FEED,
        scratch_folder(spark, "flat"),
    )
    return (
        staged_df.withColumn("fields", from_json("record", "map<string, string>"))
        .groupBy("season", path_key(ENTITY_KEY).alias("entity"), "season_type")
        .agg(
            count("*").alias("records"),
            expr("count(DISTINCT fields['GAME_ID']) AS games"),
            expr(
                "sum(size(filter(map_values(fields), value -> value IS NULL))) AS null_fields"
            ),
        )
    )


def stage_box_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the box scores and return the valid records with their game dates."""
    staging_area = Staging(empty_warehouse(spark), BOX_SCORE_FEED)
    staging_area.update(read_landings(spark, folder, BOX_SCORE_FEED))
    entries_df = with_game_dates(
        staging_area.current(), game_calendar(read_team_games(spark, folder))
    )
    staged_df = union_by_entity(
        BOX_SCORE_FEED, lambda target: staging_area.rows(entries_df, target)
    )
    return staged_df.select(
        "entity",
        "game_date",
        "game_id",
        "team_id",
        "player_id",
        "min",
        "comment",
        "poss",
    )


def stage_player_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the player detail feed and return the valid records with their season type and date."""
    staging_area = Staging(empty_warehouse(spark), DETAIL_FEED)
    staging_area.update(read_landings(spark, folder, DETAIL_FEED))
    return staging_area.rows(staging_area.current(), DETAIL).selectExpr(
        *PLAYER_DETAIL.columns
    )


def stage_new_landings(
    spark: SparkSession, folder: str, runs: Sequence[datetime | None] = STAGING_RUNS
) -> DataFrame:
    """Run incremental staging for each cutoff in ``runs`` and return file and record counts per run and feed."""
    warehouse = empty_warehouse(spark)

    def stage_feed(feed: Feed) -> list[tuple]:
        staging_area = Staging(warehouse, feed)
        run_metrics = []
        for run_number, cutoff in enumerate(runs, 1):
            report = staging.stage_new_landings(
                read_all_landings(spark, folder, [feed]), warehouse, cutoff
            )[feed]
            with cached(staging_area.current()) as entries_df:
                staged_df = union_all(
                    staging_area.rows(entries_df, target, columns=()).select()
                    for target in feed.targets
                )
                run_metrics.append(
                    (run_number, feed.name, *astuple(report), staged_df.count())
                )
        return run_metrics

    return create_small_dataframe(
        spark,
        _RUN_DDL,
        sorted(
            row for rows in run_in_parallel(spark, stage_feed, FEEDS) for row in rows
        ),
    )


def load_checked_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Return each landed snapshot's validation result and the stored row counts it covers before and after the load."""
    landings = read_all_landings(spark, folder, snapshots.SNAPSHOT_FEEDS)
    return snapshots.load_validated_snapshots(
        landings, create_seeded_warehouse(spark, folder), go_on=True
    )


def refresh_players(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the player register with the landed snapshot and return the result."""
    warehouse = create_seeded_warehouse(spark, folder)
    register.refresh_players(
        read_landings(spark, folder, REGISTER_FEED), warehouse, LENIENT_RULES
    )
    return warehouse.read(PLAYERS)


def player_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the version history of each player's name, team and roster status."""
    return register.publish_player_history(
        read_landings(spark, folder, REGISTER_FEED), empty_warehouse(spark)
    )


def backfill_game_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill all landed seasons into empty tables and return both game logs."""
    warehouse = empty_warehouse(spark)
    game_logs.backfill_game_logs(
        read_landings(spark, folder, GAME_LOG_FEED), warehouse, rules=LENIENT_RULES
    )
    loaded_df = union_by_entity(
        GAME_LOG_FEED, lambda target: warehouse.read_with_era(target.table)
    )
    return loaded_df.selectExpr("entity", "era", *PLAYER_GAMES.columns)


def append_game_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Append all landed seasons to the stored logs and return row counts and points per season."""
    warehouse = create_seeded_warehouse(spark, folder)
    game_logs.append_game_logs(
        read_landings(spark, folder, GAME_LOG_FEED), warehouse, rules=LENIENT_RULES
    )
    return (
        union_by_entity(GAME_LOG_FEED, lambda target: warehouse.read(target.table))
        .groupBy("entity", "season_id", "season_type")
        .agg(count("*").alias("row_count"), F.sum("pts").alias("pts"))
    )


def load_game_day(
    spark: SparkSession, folder: str, day: date = FIRST_SCHEDULED_DAY
) -> DataFrame:
    """Overwrite one day in both game logs and return daily totals for all dates."""
    warehouse = create_seeded_warehouse(spark, folder)
    game_logs.load_game_day(
        read_landings(spark, folder, GAME_LOG_FEED), warehouse, day, LENIENT_RULES
    )
    return (
        union_by_entity(GAME_LOG_FEED, lambda target: warehouse.read(target.table))
        .groupBy("entity", "game_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("game_id").alias("games"),
            *(F.sum(stat).alias(stat) for stat in ("pts", "reb", "ast")),
        )
    )


def catch_up_game_days(
    spark: SparkSession,
    folder: str,
    first_day: date = FIRST_SCHEDULED_DAY,
    last_day: date = AS_OF,
) -> DataFrame:
    """Run the daily loads for a date range and return each day's row counts and points before and after."""
    dataset = Dataset(spark, folder)
    warehouse = create_seeded_warehouse(spark, folder)
    game_logs.catch_up_game_days(
        dataset.landings(GAME_LOG_FEED), warehouse, first_day, last_day, LENIENT_RULES
    )
    date_spine_df = spark.range(1, numPartitions=1).select(
        explode(sequence(lit(first_day), lit(last_day))).alias("game_date")
    )

    def read_before_and_after(target: Target) -> DataFrame:
        before_df = dataset.read(target.table).selectExpr(
            "game_date", "pts", "false AS loaded"
        )
        after_df = warehouse.read(target.table).selectExpr(
            "game_date", "pts", "true AS loaded"
        )
        return union_all([before_df, after_df, date_spine_df])

    return (
        union_by_entity(GAME_LOG_FEED, read_before_and_after)
        .filter(col("game_date").between(first_day, last_day))
        .groupBy("entity", "game_date")
        .agg(
            expr("count_if(NOT loaded) AS rows_before"),
            expr("count_if(loaded) AS rows_after"),
            expr("sum(pts) FILTER (WHERE NOT loaded) AS pts_before"),
            expr("sum(pts) FILTER (WHERE loaded) AS pts_after"),
        )
    )


def upsert_player_games(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the landed records into the player game log and return the result."""
    warehouse = create_seeded_warehouse(spark, folder)
    game_logs.upsert_player_games(
        read_landings(spark, folder, GAME_LOG_FEED), warehouse, rules=LENIENT_RULES
    )
    return warehouse.read(PLAYER_GAMES)


def nightly_refresh(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Run the nightly refresh and return the career points table with each player's previous standing."""
    warehouse = create_seeded_warehouse(spark, folder)
    return nightly.nightly_refresh(
        read_landings(spark, folder, GAME_LOG_FEED),
        warehouse,
        as_of,
        rules=LENIENT_RULES,
    )


def sync_box_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Sync and return both box-score tables, allowing games with no landed file."""
    warehouse = create_seeded_warehouse(spark, folder)
    sync.sync_box_scores(
        read_landings(spark, folder, BOX_SCORE_FEED),
        warehouse,
        rules=LENIENT_RULES,
        allow_gaps=True,
    )
    columns = "entity era game_date game_id team_id player_id min poss off_rating def_rating usg_pct pie".split()
    return union_by_entity(
        BOX_SCORE_FEED, lambda target: warehouse.read_with_era(target.table)
    ).select(*columns)


def sync_player_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Reload the dates that are out of sync with the player game log and return the detail table."""
    warehouse = create_seeded_warehouse(spark, folder)
    sync.sync_player_detail(
        read_landings(spark, folder, DETAIL_FEED), warehouse, rules=LENIENT_RULES
    )
    return warehouse.read_with_era(PLAYER_DETAIL)

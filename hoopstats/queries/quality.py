"""Data quality checks, repairs and reports on the landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopstats.jobs import maintenance
from hoopstats.quality import checks, coverage, identity, suite
from hoopstats.quality import landed as landed_reports
from hoopstats.queries.inputs import (
    read_all_landings,
    empty_warehouse,
    read_landings,
    read_player_games,
    source,
    read_tables,
    read_team_games,
)
from hoopstats.runtime import checkpointed, create_small_dataframe
from hoopstats.schemas import PLAYER_ADVANCED, PLAYER_DETAIL, PLAYER_GAMES, PLAYERS
from hoopstats.sources.conform import conform
from hoopstats.sources.feeds import (
    BOX_SCORE_FEED,
    DETAIL_FEED,
    GAME_LOG_FEED,
    PLAYER_LOG,
)
from hoopstats.sources.landings import read_responses


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate keys in all six tables."""
    return suite.check_duplicate_keys(source(spark, folder)).offenders


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Find game-log rows with nulls in columns that the models depend on."""
    return suite.check_missing_values(source(spark, folder)).offenders


def data_test_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pass/fail result of every uniqueness and not-null test."""
    results = suite.run_table_checks(source(spark, folder))
    rows = (
        (
            result.test,
            result.table_name,
            result.column_name,
            result.failures,
            result.passed,
        )
        for result in results
    )
    ddl = "test string, table_name string, column_name string, failures bigint, passed boolean"
    return create_small_dataframe(spark, ddl, rows)


def check_complete(spark: SparkSession, folder: str) -> DataFrame:
    """Find games without a landed box-score file, earliest first."""
    return suite.check_missing_box_scores(
        read_team_games(spark, folder), read_landings(spark, folder, BOX_SCORE_FEED)
    ).offenders


def check_game_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find games whose two team rows are missing or inconsistent."""
    return checks.check_game_pairs(read_team_games(spark, folder))


def check_stat_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Find player rows with internally inconsistent stats."""
    return checks.check_stat_lines(read_player_games(spark, folder))


def check_team_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Find team scores that differ from the sum of the players' points."""
    return checks.check_team_totals(
        read_player_games(spark, folder), read_team_games(spark, folder)
    )


def namesake_report(spark: SparkSession, folder: str) -> DataFrame:
    """Find names shared by multiple players, and players with multiple names."""
    return identity.find_name_conflicts(read_player_games(spark, folder))


def recover_player_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest IDs for rows with a missing player ID."""
    return identity.recover_player_ids(read_player_games(spark, folder))


def with_season(spark: SparkSession, folder: str) -> DataFrame:
    """Derive each player row's season from its game date and flag whether ``season_id`` matches."""
    return coverage.season_agreement(
        read_player_games(spark, folder).select(
            "game_id", "player_id", "game_date", "season_id"
        )
    )


def feed_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each season's player game log the other sources cover."""
    return coverage.feed_coverage(
        *read_tables(
            spark, folder, PLAYER_GAMES, PLAYER_DETAIL, PLAYER_ADVANCED, PLAYERS
        )
    )


def correction_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the player rows that the landed snapshots insert, delete or update."""
    records_df = read_responses(
        read_landings(spark, folder, GAME_LOG_FEED), GAME_LOG_FEED.only(PLAYER_LOG)
    )
    snapshot_df = checkpointed(
        conform(records_df, PLAYER_LOG).selectExpr(*PLAYER_GAMES.columns)
    )
    return coverage.correction_diff(
        snapshot_df, read_player_games(spark, folder), PLAYER_GAMES
    )


def dedupe_player_games(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the player game log by player and game, reporting each key's original row count."""
    deduplicated_df = maintenance.dedupe_player_games(
        read_player_games(spark, folder), empty_warehouse(spark)
    )
    return deduplicated_df.select(
        "game_id", "player_id", "game_date", "pts", "min", "copies", "versions"
    )


def landed_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the partition keys from every landed game-log, detail and box-score path."""
    return landed_reports.landed_keys(
        read_all_landings(spark, folder, (GAME_LOG_FEED, DETAIL_FEED, BOX_SCORE_FEED))
    )


def audit_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each landed file as usable, empty, malformed or superseded."""
    return landed_reports.audit_landed_files(read_all_landings(spark, folder))


def feed_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the fields present in each feed by season."""
    return landed_reports.feed_field_profile(read_all_landings(spark, folder))


def quarantine_records(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the invalid records from all feeds and return them with their validation errors."""
    return maintenance.quarantine_records(
        read_all_landings(spark, folder), empty_warehouse(spark)
    ).drop("landed_at")

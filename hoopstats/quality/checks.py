"""Data quality checks on the loaded tables. Each returns its violations, so an empty result is a pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    struct,
    when,
)

from hoopstats.functions.labels import labels_where
from hoopstats.functions.matchups import AWAY, HOME, matchup_text
from hoopstats.functions.stat_lines import consistency_violations
from hoopstats.sources.landings import path_key


def check_unique(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``row_count``. Rows with a null key column are ignored."""
    non_null_df = df.filter(
        " AND ".join(f"`{name}` IS NOT NULL" for name in key_columns)
    )
    return (
        non_null_df.groupBy(*key_columns)
        .agg(count("*").alias("row_count"))
        .filter("row_count > 1")
    )


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null value in ``columns``, with the null column in ``column_name``."""
    null_rows_df = df.filter(" OR ".join(f"`{name}` IS NULL" for name in columns))
    return null_rows_df.withColumn(
        "column_name", explode(labels_where({name: isnull(name) for name in columns}))
    )


def check_complete(team_games: DataFrame, box_score_landings: DataFrame) -> DataFrame:
    """Return the distinct games and dates with no landed box score. Any landed file counts, regardless of content."""
    landed_df = box_score_landings.select(
        path_key("game_id").alias("game_id")
    ).distinct()
    games_df = team_games.select("game_id", "game_date").distinct()
    return games_df.join(landed_df, "game_id", "left_anti")


def check_game_pairs(team_games: DataFrame) -> DataFrame:
    """Validate each game's two team rows, returning one row per game and ``problem``. Exact duplicates are ignored.

    A game without exactly two rows with distinct, non-null team ids is reported only as ``not_two_teams``. Other games
    are checked for inconsistent ``dates``, ``result``, ``score`` (the winner must have more points) and ``matchup``.
    """
    team_row = struct(
        "team_id", "game_date", "wl", "pts", "team_abbreviation", "matchup"
    )
    games_df = (
        team_games.distinct()
        .groupBy("game_id")
        .agg(
            count("*").alias("sides"),
            F.min("game_date").alias("game_date"),
            F.min(team_row).alias("a"),
            F.max(team_row).alias("b"),
        )
    )

    def is_valid_matchup(home: Column, away: Column) -> Column:
        return (
            home.matchup
            == matchup_text(home.team_abbreviation, HOME, away.team_abbreviation)
        ) & (
            away.matchup
            == matchup_text(away.team_abbreviation, AWAY, home.team_abbreviation)
        )

    a, b = col("a"), col("b")
    a_won = expr("a.wl = 'W' AND b.wl = 'L'")
    b_won = expr("b.wl = 'W' AND a.wl = 'L'")
    inconsistencies = labels_where(
        {
            "dates": a.game_date != b.game_date,
            "result": ~(a_won | b_won).eqNullSafe(True),
            "score": (a_won & (a.pts <= b.pts)) | (b_won & (b.pts <= a.pts)),
            "matchup": ~(is_valid_matchup(a, b) | is_valid_matchup(b, a)).eqNullSafe(
                True
            ),
        }
    )
    has_two_teams = expr("sides = 2 AND a.team_id != b.team_id")
    problems = when(has_two_teams, inconsistencies).otherwise(
        array(lit("not_two_teams"))
    )
    return games_df.select("game_id", explode(problems).alias("problem"), "game_date")


def check_stat_lines(player_games: DataFrame) -> DataFrame:
    """Return one row for each arithmetic consistency ``rule`` that a player's stat line violates."""
    rules = consistency_violations()
    invalid_df = player_games.filter(greatest(*rules.values()))
    return invalid_df.select(
        "game_id", "player_id", "game_date", explode(labels_where(rules)).alias("rule")
    )


def check_team_totals(player_games: DataFrame, team_games: DataFrame) -> DataFrame:
    """Return team games whose score differs from the sum of player points, or that appear in only one log."""
    join_keys = ["game_id", "team_id"]
    team_groups = team_games.filter("team_id IS NOT NULL").groupBy(*join_keys)
    player_groups = player_games.filter("team_id IS NOT NULL").groupBy(*join_keys)
    return (
        team_groups.agg(F.max("pts").alias("team_pts"), count("*").alias("team_rows"))
        .join(
            player_groups.agg(
                F.sum("pts").alias("player_pts"), count("*").alias("player_rows")
            ),
            join_keys,
            "full",
        )
        .selectExpr(
            *join_keys,
            """CASE WHEN player_rows IS NULL THEN 'no_players'
                    WHEN team_rows IS NULL THEN 'no_team'
                    WHEN team_pts IS DISTINCT FROM player_pts THEN 'differs' END AS problem""",
            "team_pts",
            "player_pts",
            "coalesce(player_rows, 0) AS player_rows",
        )
        .filter("problem IS NOT NULL")
    )

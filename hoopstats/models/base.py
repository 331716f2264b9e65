"""Aggregations of the raw game logs shared across models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    monotonically_increasing_id,
    struct,
)

from hoopstats.functions.sql import Select
from hoopstats.functions.stat_lines import in_regular_season, played
from hoopstats.operators.joins import lookup_join
from hoopstats.runtime import checkpointed

PROFILE_STATS = ("pts", "reb", "ast", "stl", "blk")
TOP_RANKS = (1, 2, 3)


@Select
def player_totals(
    rows: str, keys: Sequence[str] = ("player_id",), where: str = "true", **sums: str
) -> str:
    """Compute the given SQL sums and counts per key, with the maximum ``player_name`` as ``name``.

    Taking the maximum of a string forces a sort aggregate. Pre-aggregating by key and name lets the full log use a
    hash aggregate, so only a few rows per player need sorting.
    """
    keys_sql = ", ".join(keys)
    return f"""
        SELECT {keys_sql}, max(player_name) AS name, {", ".join(f"sum({alias}) AS {alias}" for alias in sums)}
        FROM (
            SELECT {keys_sql}, player_name, {", ".join(f"{expr} AS {alias}" for alias, expr in sums.items())}
            FROM {rows} WHERE {where} GROUP BY {keys_sql}, player_name
        )
        GROUP BY {keys_sql}"""


@Select
def podiums(rows: str, stats: Sequence[str], where: str = "true") -> str:
    """Return the top three player names by total for each statistic, as ``player_name, stat, total, place``.

    Players with the same name are grouped together, and ties are broken by ascending name. Each task keeps only its
    local top three before the shuffle.
    """
    return f"""
        SELECT * FROM (
            SELECT *, row_number() OVER (PARTITION BY stat ORDER BY total DESC, player_name NULLS LAST) AS place
            FROM (
                SELECT player_name, {", ".join(f"sum({stat}) AS {stat}" for stat in stats)}
                FROM {rows} WHERE {where} GROUP BY player_name
            )
            UNPIVOT INCLUDE NULLS (total FOR stat IN ({", ".join(stats)}))
        )
        WHERE place <= {len(TOP_RANKS)}"""


def player_lines(player_games: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by player and game, taking the maximum of each column. Rows with a null player id are dropped."""
    valid_df = player_games.filter(col("player_id").isNotNull())
    return valid_df.groupBy("player_id", "game_id").agg(
        *(F.max(name).alias(name) for name in columns)
    )


def played_lines(player_games: DataFrame, *columns: str) -> DataFrame:
    """Return the :func:`player_lines` rows with playing time, including ``min`` and the given columns."""
    return player_lines(player_games, "min", *columns).filter(played())


def dict_encoded_played_lines(
    player_games: DataFrame, string_cols: Sequence[str], *numeric_cols: str
) -> DataFrame:
    """Compute :func:`played_lines` without sorting the log by dictionary-encoding low-cardinality string columns.

    Taking the maximum of a string forces a sort aggregate, so strings are encoded as order-preserving integers and
    decoded after aggregation. The dictionary is checkpointed, and Spark broadcasts it if it is small enough.
    """
    distinct_values = (
        player_games.select(explode(array(*string_cols)).alias("text"))
        .dropna()
        .distinct()
    )
    codes = checkpointed(
        distinct_values.orderBy("text").withColumn(
            "code", monotonically_increasing_id()
        )
    )

    def map_values(df: DataFrame, from_col: str, to_col: str) -> DataFrame:
        for name in string_cols:
            df = (
                lookup_join(df, codes.withColumnRenamed(from_col, name), [name])
                .drop(name)
                .withColumnRenamed(to_col, name)
            )
        return df

    return map_values(
        played_lines(
            map_values(player_games, "text", "code"), *string_cols, *numeric_cols
        ),
        "code",
        "text",
    )


def season_profiles(player_games: DataFrame, min_minutes: int = 100) -> DataFrame:
    """Compute ``total_min`` and per-36-minute ``PROFILE_STATS`` for each player and regular season.

    Games with a null in any of the five statistics are excluded.
    """
    stat_lines = played_lines(player_games, "season_id", "season_type", *PROFILE_STATS)
    return (
        stat_lines.filter(in_regular_season())
        .dropna(subset=["season_id", *PROFILE_STATS])
        .groupBy("player_id", "season_id")
        .agg(
            F.sum("min").alias("total_min"),
            *((F.sum(stat) * 36 / F.sum("min")).alias(stat) for stat in PROFILE_STATS),
        )
        .filter(col("total_min") >= min_minutes)
    )


def decided_games(team_games: DataFrame) -> DataFrame:
    """Return one row per game that has exactly two teams, different scores, and a consistent date and season.

    Columns: ``game_id, game_date, season_id, season_type, team_a, team_b, pts_a, pts_b``; ``team_a`` is the lower id.
    """
    team_cols = ["team_id", "pts", "game_date", "season_id", "season_type"]
    return (
        team_games.select("game_id", *team_cols)
        .dropna()
        .distinct()
        .groupBy("game_id")
        .agg(
            count("*").alias("sides"),
            F.min(struct(*team_cols)).alias("a"),
            F.max(struct(*team_cols)).alias("b"),
        )
        .filter("sides = 2 AND a.team_id != b.team_id AND a.pts != b.pts")
        .filter(
            "a.game_date = b.game_date AND a.season_id = b.season_id AND a.season_type = b.season_type"
        )
        .selectExpr(
            "game_id",
            "a.game_date",
            "a.season_id",
            "a.season_type",
            "a.team_id AS team_a",
            "b.team_id AS team_b",
            "a.pts AS pts_a",
            "b.pts AS pts_b",
        )
    )


def unplayed_games(team_games: DataFrame) -> DataFrame:
    """Return games with exactly two teams and only null scores, as ``game_id, game_date, team_a, team_b``."""
    by_team_game = team_games.filter("team_id IS NOT NULL").groupBy(
        "game_id", "team_id"
    )
    return (
        by_team_game.agg(
            F.max("game_date").alias("game_date"), F.max("pts").alias("pts")
        )
        .groupBy("game_id")
        .agg(
            F.expr("count(*) = 2 AND count(pts) = 0 AS is_fixture"),
            F.max("game_date").alias("game_date"),
            F.min("team_id").alias("team_a"),
            F.max("team_id").alias("team_b"),
        )
        .filter("is_fixture")
        .drop("is_fixture")
    )


def game_sides(games: DataFrame) -> DataFrame:
    """Unpivot :func:`decided_games` to one row per game and team, with ``team_id, opponent_id, pts, opponent_pts``."""
    return games.selectExpr(
        "game_id",
        "game_date",
        "season_id",
        "season_type",
        """stack(2, team_a, team_b, pts_a, pts_b,
                    team_b, team_a, pts_b, pts_a) AS (team_id, opponent_id, pts, opponent_pts)""",
    )

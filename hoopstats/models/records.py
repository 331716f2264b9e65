"""Notable games, playoff runs and career milestones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    explode,
    expr,
    lead,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from hoopstats.functions.seasons import SEASON_ID_LABEL
from hoopstats.functions.sql import Select, literal
from hoopstats.functions.stat_lines import (
    IN_PLAYOFFS,
    IN_REGULAR_SEASON,
    PLAYED,
    triple_double_sql,
)
from hoopstats.models.base import player_lines, player_totals
from hoopstats.operators.joins import lookup_join, filter_by_game_dates
from hoopstats.operators.ranking import with_rank
from hoopstats.operators.sequences import with_running_totals
from hoopstats.runtime import checkpointed

RECORD_STATS = ("pts", "reb", "ast", "fg3m")

# Hash (game_id, team_id) into about four million buckets, so any set of bucket ids is small enough to broadcast.
_SIDE_HASH = f"xxhash64(game_id, team_id) & {2**22 - 1}"


@Select
def teammate_triple_doubles(player_games: str, pts: int = 20, min_rows: int = 2) -> str:
    """Return triple-doubles with at least ``pts`` points where a team had at least ``min_rows`` of them in one game.

    The threshold counts rows, not distinct players. If a team's rows for a game have conflicting dates, only those
    with the latest date are returned. Candidate (game, team) keys are found from the triple-doubles alone, and only
    rows in a matching hash bucket are aggregated to find the latest date.
    """
    triple_doubles = (
        f"{player_games} WHERE team_id IS NOT NULL AND {triple_double_sql(pts)}"
    )
    return f"""
        SELECT game_date, season_type, matchup, team_abbreviation, player_name, pts, ast, reb, blk, stl, min
        FROM (SELECT * FROM {triple_doubles})
        LEFT SEMI JOIN (
            SELECT /*+ BROADCAST(wanted) */ game_id, team_id, max(game_date) AS game_date
            FROM {player_games}
            LEFT SEMI JOIN (
                SELECT DISTINCT {_SIDE_HASH} AS side
                FROM {triple_doubles} GROUP BY game_id, team_id HAVING count(*) >= {min_rows:d}
            ) wanted ON side = {_SIDE_HASH}
            GROUP BY game_id, team_id HAVING count_if({triple_double_sql(pts)}) >= {min_rows:d}
        ) USING (game_id, team_id, game_date)
        ORDER BY game_date, game_id, player_name, spark_partition_id()"""


@Select
def rookie_playoff_points(
    player_games: str, min_pts: int = 85, since: str = "42000"
) -> str:
    """Return players who scored at least ``min_pts`` playoff points in their rookie season.

    ``since`` is the earliest playoff season id to report. The rookie season is the player's first regular season
    across the full history.
    """
    playoff_totals_sql = player_totals.sql(
        player_games,
        ["player_id", "season_id"],
        where=f"{IN_PLAYOFFS} AND season_id >= {literal(since)}",
        total="sum(pts)",
        game=f"count_if({PLAYED})",
    )
    return f"""
        SELECT {SEASON_ID_LABEL} AS season, name AS player_name, total, game
        FROM ({playoff_totals_sql})
        LEFT SEMI JOIN (
            SELECT player_id, '4' || substr(min(season_id), 2) AS season_id
            FROM (SELECT DISTINCT player_id, season_id FROM {player_games} WHERE {IN_REGULAR_SEASON})
            GROUP BY player_id
        ) USING (player_id, season_id)
        WHERE total >= {min_pts:d} ORDER BY season, player_id"""


def dominant_playoff_runs(
    player_games: DataFrame,
    pts: int = 600,
    reb: int = 200,
    ast: int = 175,
    stl: int = 40,
) -> DataFrame:
    """Return single-season playoff runs in which a player's totals met all four thresholds."""
    totals = player_totals(
        player_games.filter(IN_PLAYOFFS),
        ["season_id", "player_id"],
        total_points="sum(pts)",
        total_rebounds="sum(reb)",
        total_assists="sum(ast)",
        total_steals="sum(stl)",
    )
    return totals.withColumnRenamed("name", "player_name").filter(
        (col("total_points") >= pts)
        & (col("total_rebounds") >= reb)
        & (col("total_assists") >= ast)
        & (col("total_steals") >= stl)
    )


def career_milestones(player_games: DataFrame, step: int = 500) -> DataFrame:
    """Find the game in which each player first reached each multiple of ``step`` career points.

    ``speed_rank`` ranks players within each milestone by the number of games needed to reach it.
    """
    stat_lines = player_lines(player_games, "game_date", "pts").fillna(0, ["pts"])
    running_totals = with_running_totals(
        stat_lines,
        ["player_id"],
        ["game_date", "game_id"],
        {"game_number": lit(1), "career_pts": col("pts")},
    )
    next_milestone = expr(
        f"(greatest(career_pts - pts, 0) DIV {step:d} + 1) * {step:d}"
    )
    crossed_milestones = when(
        next_milestone <= col("career_pts"),
        sequence(next_milestone, "career_pts", lit(step)),
    )
    # A negative correction can make a player cross the same milestone twice, so keep the earliest game.
    milestone_games = (
        running_totals.withColumn("milestone", explode(crossed_milestones))
        .groupBy("player_id", "milestone")
        .agg(
            min_by(
                struct("game_id", "game_date", "game_number", "career_pts"),
                "game_number",
            ).alias("game")
        )
        .select("player_id", "milestone", "game.*")
    )
    return with_rank(
        milestone_games,
        "game_number",
        ["milestone"],
        descending=False,
        name="speed_rank",
    )


def record_progression(
    player_games: DataFrame, stats: Sequence[str] = RECORD_STATS
) -> DataFrame:
    """Return the history of single-game records per season type, with each record's date, holder and days held.

    Records are derived from daily maxima, so each window partition has at most one row per calendar day. Only the
    dates on which a record was broken are rescanned to identify the holder.
    """
    valid_df = player_games.filter(col("player_id").isNotNull())
    day_keys = ["season_type", "game_date"]
    date_window = Window.partitionBy("season_type", "stat").orderBy("game_date")
    records = checkpointed(
        valid_df.groupBy(*day_keys)
        .agg(*(F.max(stat).alias(stat) for stat in stats))
        .unpivot(day_keys, list(stats), "stat", "record")
        .filter("record IS NOT NULL")
        .withColumn(
            "previous_record",
            F.max("record").over(
                date_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .filter("previous_record IS NULL OR record > previous_record")
        .withColumn(
            "days_held",
            datediff(lead("game_date").over(date_window), "game_date").cast("bigint"),
        )
    )
    candidates = filter_by_game_dates(valid_df, records).unpivot(
        [*day_keys, "player_id", "game_id"], list(stats), "stat", "record"
    )
    return (
        lookup_join(candidates, records, [*day_keys, "stat", "record"], "inner")
        .groupBy(*records.columns)
        .agg(F.min(struct("player_id", "game_id")).alias("holder"))
        .select(
            "season_type",
            "stat",
            "game_date",
            "record",
            "holder.*",
            "previous_record",
            "days_held",
        )
    )

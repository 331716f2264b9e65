"""Season standings and playoff series, computed from games with an unambiguous result."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, expr

from hoopstats.functions.stat_lines import in_playoffs, in_regular_season
from hoopstats.models.base import decided_games, game_sides
from hoopstats.operators.ranking import with_rank


def season_standings(team_games: DataFrame) -> DataFrame:
    """Return the standings for each regular season, ranked by win percentage."""
    team_records = (
        game_sides(decided_games(team_games).filter(in_regular_season()))
        .groupBy("season_id", "team_id")
        .agg(
            expr("count_if(pts > opponent_pts) AS wins"),
            expr("count_if(pts < opponent_pts) AS losses"),
            expr("count_if(pts > opponent_pts) / count(*) AS win_pct"),
            F.sum("pts").alias("points_for"),
            F.sum("opponent_pts").alias("points_against"),
        )
    )
    return with_rank(team_records, "win_pct", ["season_id"])


def playoff_series(team_games: DataFrame) -> DataFrame:
    """Return one row per playoff series with its winner, which is null if the series is tied.

    ``playoff_round`` is 1 plus the number of earlier series that season, taking the minimum over the two teams.
    """
    series = (
        decided_games(team_games)
        .filter(in_playoffs())
        .groupBy("season_id", "team_a", "team_b")
        .agg(
            expr("count_if(pts_a > pts_b) AS wins_a"),
            expr("count_if(pts_b > pts_a) AS wins_b"),
            F.min("game_date").alias("first_date"),
            F.max("game_date").alias("last_date"),
        )
        .withColumn(
            "winner_id",
            expr(
                "CASE WHEN wins_a > wins_b THEN team_a WHEN wins_b > wins_a THEN team_b END"
            ),
        )
    )
    team_series = series.withColumn("team_id", explode(array("team_a", "team_b")))
    ranked_series = with_rank(
        team_series, "first_date", ["season_id", "team_id"], descending=False
    )
    return ranked_series.groupBy(*series.columns).agg(
        F.min("rank").alias("playoff_round")
    )

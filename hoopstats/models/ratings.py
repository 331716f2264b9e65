"""Opponent-adjusted ratings, fitted independently for each regular season."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    lit,
    row_number,
    zeroifnull,
)

from hoopstats.functions.stat_lines import in_regular_season, played
from hoopstats.models.base import decided_games, game_sides
from hoopstats.operators.joins import lookup_join
from hoopstats.operators.ridge import ridge_by_group
from hoopstats.runtime import checkpointed, scratch_folder
from hoopstats.sources.storage import rebalance_by, materialize

AVERAGE_STRENGTH = 100
GAME_MINUTES = 48

ELO_START = 1500.0
# The rating difference at which the stronger team has 10:1 odds of winning.
ELO_SCALE = 400.0

_ELO_DDL = "season_id string, team_id bigint, game_date date, games bigint, rating_before double, rating_after double"


def team_strength_ratings(
    team_games: DataFrame, penalty: float = 10.0, tolerance: float = 0.01
) -> DataFrame:
    """Fit team ratings by ridge regression so that rating differences predict score margins.

    Ratings average 100 in each season. ``penalty`` is equivalent to that many tied games against an average team,
    which shrinks teams with few games toward the mean. Each rating is within ``tolerance`` of the exact solution.
    """
    matchups = checkpointed(
        decided_games(team_games)
        .filter(in_regular_season())
        .groupBy("season_id", "team_a", "team_b")
        .agg(count("*").alias("games"), expr("sum(pts_a - pts_b) AS margin"))
    )
    team_matchups = matchups.selectExpr(
        "*", "stack(2, team_a, 1, team_b, -1) AS (team_id, sign)"
    )
    # Each pair of teams contributes one equation, weighted by the number of games between them.
    terms = team_matchups.selectExpr(
        "season_id AS `group`",
        "concat_ws(' ', team_a, team_b) AS equation",
        "team_id AS `unknown`",
        "sign * sqrt(games) AS weight",
        "margin / sqrt(games) AS target",
    )
    ratings = ridge_by_group(terms, penalty, tolerance).toDF(
        "season_id", "team_id", "rating"
    )
    return (
        team_matchups.groupBy("season_id", "team_id")
        .agg(F.sum("games").alias("games"), expr("sum(sign * margin) AS margin"))
        .join(ratings, ["season_id", "team_id"])
        .withColumn("rating", AVERAGE_STRENGTH + col("rating"))
    )


def player_impact_ratings(
    player_games: DataFrame,
    team_games: DataFrame,
    penalty: float = 10.0,
    tolerance: float = 0.05,
) -> DataFrame:
    """Estimate each player's impact on the score margin per 48 minutes, controlling for teammates and opponents.

    This is regularized adjusted plus-minus (RAPM) with one equation per game and players weighted by minutes. Each
    impact is within ``tolerance`` of the exact solution.
    """
    join_keys = ["game_id", "team_id"]
    minutes = (
        player_games.filter(
            played() & col("player_id").isNotNull() & col("team_id").isNotNull()
        )
        .groupBy("player_id", *join_keys)
        .agg(F.max("min").alias("min"))
    )
    game_margins = game_sides(
        decided_games(team_games).filter(in_regular_season())
    ).selectExpr(
        *join_keys,
        "season_id",
        "IF(team_id < opponent_id, 1, -1) AS sign",
        "pts - opponent_pts AS margin",
    )
    appearances = checkpointed(
        lookup_join(minutes, game_margins.hint("merge"), join_keys, "inner")
    )
    terms = appearances.selectExpr(
        "season_id AS `group`",
        "game_id AS equation",
        "player_id AS `unknown`",
        f"sign * min / {GAME_MINUTES} AS weight",
        "sign * margin AS target",
    )
    impacts = ridge_by_group(terms, penalty, tolerance).toDF(
        "season_id", "player_id", "impact"
    )
    return (
        appearances.groupBy("season_id", "player_id")
        .agg(count_distinct("game_id").alias("games"), F.sum("min").alias("total_min"))
        .join(impacts, ["season_id", "player_id"])
    )


def team_elo_ratings(team_games: DataFrame, k_factor: float = 20.0) -> DataFrame:
    """Compute each team's Elo rating before and after each of its game days. Ratings reset every season.

    All games on a day use the start-of-day ratings, and the update is ``k_factor`` times the team's mean residual
    (actual minus expected result). Days are sequential but seasons are independent, so all seasons are processed in
    parallel, one game day per step. Each step reads only its own matchup partition and writes a snapshot of every
    team's updated rating.
    """
    spark = team_games.sparkSession
    team_keys = ["season_id", "team_id"]
    scratch_dir = scratch_folder(spark, "elo")
    matchups = checkpointed(
        game_sides(decided_games(team_games).filter(in_regular_season()))
        .groupBy(*team_keys, "game_date", "opponent_id")
        .agg(count("*").alias("games"), expr("count_if(pts > opponent_pts) AS wins"))
    )
    game_days = matchups.select("season_id", "game_date").distinct()
    steps = game_days.withColumn(
        "step", row_number().over(Window.partitionBy("season_id").orderBy("game_date"))
    )
    rebalance_by(
        lookup_join(matchups, steps, game_days.columns), "step"
    ).write.partitionBy("step").parquet(f"{scratch_dir}/pairings")

    win_probability = 1 / (
        1 + F.pow(10.0, (col("opponent_rating") - col("rating_before")) / ELO_SCALE)
    )
    mean_residual = zeroifnull(
        F.sum(col("wins") - col("games") * win_probability) / F.sum("games")
    )
    initial_ratings = (
        matchups.select(*team_keys)
        .distinct()
        .withColumn("rating_after", lit(ELO_START))
    )
    snapshot = materialize(initial_ratings, f"{scratch_dir}/ratings/step=0")
    for step in range(1, (steps.agg(F.max("step")).first()[0] or 0) + 1):
        ratings = snapshot.select(
            *team_keys, col("rating_after").alias("rating_before")
        )
        daily_matchups = spark.read.schema(matchups.schema).parquet(
            f"{scratch_dir}/pairings/step={step}"
        )
        opponent_ratings = ratings.toDF("season_id", "opponent_id", "opponent_rating")
        snapshot = materialize(
            lookup_join(
                daily_matchups.join(opponent_ratings, ["season_id", "opponent_id"]),
                ratings,
                team_keys,
                "inner",
            )
            .unionByName(ratings, allowMissingColumns=True)
            .groupBy(*team_keys)
            .agg(
                F.max("game_date").alias("game_date"),
                F.sum("games").alias("games"),
                F.max("rating_before").alias("rating_before"),
                (F.max("rating_before") + k_factor * mean_residual).alias(
                    "rating_after"
                ),
            ),
            f"{scratch_dir}/ratings/step={step}",
        )
    return (
        spark.read.schema(_ELO_DDL)
        .parquet(f"{scratch_dir}/ratings")
        .filter("games > 0")
        .drop("step")
    )

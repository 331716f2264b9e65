"""Predict game win probabilities from each team's historical point margins and home advantage."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    expr,
    greatest,
    least,
    lit,
    unix_date,
    when,
)

from hoopstats.functions.matchups import is_home, is_away
from hoopstats.functions.seasons import season_start
from hoopstats.learning.linear import LinearModel
from hoopstats.models.base import decided_games, game_sides, unplayed_games
from hoopstats.operators.joins import lookup_join
from hoopstats.runtime import checkpointed
from hoopstats.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MODEL_NAME = "game_winner"
FEATURES = ("season_edge", "long_edge", "venue")

# Number of zero-margin pseudo-games added to each team's mean margin, to shrink small samples towards zero.
_PRIOR_GAMES = 8
_LONG_DAYS = 730
_MIN_PROBABILITY = 1e-6


def games_with_venue(team_games: DataFrame, with_fixtures: bool = False) -> DataFrame:
    """Return decided games with a ``venue`` column: 1 if ``team_a`` is at home, -1 if away, 0 if unknown.

    Set ``with_fixtures`` to also include games that have no score yet.
    """
    games = decided_games(team_games)
    if with_fixtures:
        games = games.unionByName(unplayed_games(team_games), allowMissingColumns=True)
    venues = team_games.groupBy("game_id", col("team_id").alias("team_a")).agg(
        F.max(when(is_home(), 1).when(is_away(), -1)).alias("venue")
    )
    return games.join(venues, ["game_id", "team_a"]).fillna(0, ["venue"])


def game_features(games: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` for rows with the schema of :func:`games_with_venue`. Unplayed games have null points.

    An edge is ``team_a``'s mean margin minus ``team_b``'s, over the current season or the last two years, up to the
    previous day. Results are pre-aggregated by team and date, so each window has at most one row per calendar day.
    """

    def smoothed_margin(window: WindowSpec) -> Column:
        return coalesce(
            F.sum("margin").over(window) / (F.sum("games").over(window) + _PRIOR_GAMES),
            lit(0.0),
        )

    day = unix_date("game_date")
    season_window = Window.partitionBy("team_id", season_start("game_date")).orderBy(
        day
    )
    team_margins = checkpointed(
        game_sides(games)
        .groupBy("team_id", "game_date")
        .agg(count("pts").alias("games"), expr("sum(pts - opponent_pts) AS margin"))
        .withColumn(
            "long",
            smoothed_margin(
                Window.partitionBy("team_id").orderBy(day).rangeBetween(-_LONG_DAYS, -1)
            ),
        )
        .withColumn(
            "season",
            smoothed_margin(season_window.rangeBetween(Window.unboundedPreceding, -1)),
        )
        .select("team_id", "game_date", "season", "long")
    )
    for side in "ab":
        side_margins = team_margins.toDF(
            f"team_{side}", "game_date", f"season_{side}", f"long_{side}"
        )
        games = lookup_join(games, side_margins, [f"team_{side}", "game_date"])
    return games.selectExpr(
        "game_id",
        "game_date",
        "team_a",
        "team_b",
        "pts_a > pts_b AS a_won",
        "season_a - season_b AS season_edge",
        "long_a - long_b AS long_edge",
        "venue",
    )


def score_games(features: DataFrame, model: LinearModel) -> DataFrame:
    """Score the output of :func:`game_features`, adding the probability ``p_a_wins``, strictly between 0 and 1."""
    probability = 1 / (1 + exp(-model.prediction()))
    clipped = least(
        greatest(probability, lit(_MIN_PROBABILITY)), lit(1 - _MIN_PROBABILITY)
    )
    return features.withColumn("p_a_wins", clipped).drop(*FEATURES)


def predict_with_saved_model(
    team_games: DataFrame, since: date, warehouse: Warehouse
) -> DataFrame:
    """Score played and unplayed games on or after ``since`` with the model saved by :func:`predict_game_winner`."""
    features = game_features(games_with_venue(team_games, with_fixtures=True)).filter(
        col("game_date") >= since
    )
    return score_games(features, LinearModel.load(warehouse, MODEL_NAME))


def predict_game_winner(
    team_games: DataFrame, cutoff: date, warehouse: Warehouse
) -> DataFrame:
    """Fit a logistic regression on games before ``cutoff`` and score the games on or after it.

    The model is saved as ``MODEL_NAME``, along with its log loss and accuracy on the held-out games. It has no
    intercept, so predictions do not depend on which team has the lower id.
    """
    features = checkpointed(game_features(games_with_venue(team_games)))
    model = LinearModel.log_odds(
        features.filter(col("game_date") < cutoff), FEATURES, "a_won"
    )

    scored = score_games(features.filter(col("game_date") >= cutoff), model)
    metrics = scored.selectExpr(
        "count(*) AS games",
        "-avg(ln(IF(a_won, p_a_wins, 1 - p_a_wins))) AS log_loss",
        "avg(int(a_won = (p_a_wins > 0.5))) AS accuracy",
    ).first()
    log.info("win probabilities on held-out games: %s", metrics.asDict())
    replace(model, metrics=metrics.asDict()).save(warehouse, MODEL_NAME)
    return scored

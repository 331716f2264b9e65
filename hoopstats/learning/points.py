"""Forecast a player's points in a game from their scoring history."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    greatest,
    lag,
    lit,
    sqrt,
    try_divide,
    zeroifnull,
)

from hoopstats.learning.linear import LinearModel
from hoopstats.models.base import player_lines
from hoopstats.runtime import checkpointed
from hoopstats.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MODEL_NAME = "player_points"
# Window size of each rolling mean, in the player's game days.
_WINDOW_SIZES = {"recent_mean": 5, "medium_mean": 20, "long_mean": 80}
FEATURES = (*_WINDOW_SIZES, "doubt", "doubted_mean")


def line_features(stat_lines: DataFrame) -> DataFrame:
    """Add the ``FEATURES`` columns to rows of ``game_id, player_id, game_date, pts``. Unplayed games have null points.

    Features use only earlier days. ``doubt`` starts at 1 and decays with games played, which lets the model fall
    back on a typical score for players with little history. Rows are pre-aggregated by player and day, so each
    window partition has at most one row per calendar day.
    """
    player_window = Window.partitionBy("player_id").orderBy("game_date")
    prior_days_window = player_window.rowsBetween(Window.unboundedPreceding, -1)

    def rolling_sum(cumulative_col: str, window_size: int) -> Column:
        return col(cumulative_col) - lag(cumulative_col, window_size, 0).over(
            player_window
        )

    history = (
        stat_lines.groupBy("player_id", "game_date")
        .agg(count("pts").alias("games"), F.sum("pts").alias("pts"))
        .withColumns(
            {
                name: zeroifnull(F.sum(name).over(prior_days_window))
                for name in ("games", "pts")
            }
        )
        .withColumns(
            {
                name: zeroifnull(
                    try_divide(rolling_sum("pts", n), rolling_sum("games", n))
                )
                for name, n in _WINDOW_SIZES.items()
            }
        )
        .withColumn("doubt", expr("1 / (1 + games)"))
        .withColumn("doubted_mean", expr("doubt * long_mean"))
    )
    return stat_lines.join(
        history.select("player_id", "game_date", *FEATURES).hint("merge"),
        ["player_id", "game_date"],
    )


def score_lines(features: DataFrame, model: LinearModel) -> DataFrame:
    """Compute ``predicted_pts`` from the output of :func:`line_features`, clipping negative predictions to zero."""
    forecast = greatest(model.prediction(), lit(0.0))
    return features.select(
        "game_id", "player_id", "game_date", "pts", forecast.alias("predicted_pts")
    )


def forecast_with_saved_model(
    player_games: DataFrame, start_date: date, warehouse: Warehouse
) -> DataFrame:
    """Forecast played and unplayed games from ``start_date`` with the model saved by :func:`forecast_player_points`."""
    in_forecast_period = col("game_date") >= start_date
    stat_lines = player_lines(player_games, "game_date", "pts").filter(
        in_forecast_period | col("pts").isNotNull()
    )
    features = line_features(stat_lines).filter(in_forecast_period)
    return score_lines(features, LinearModel.load(warehouse, MODEL_NAME))


def forecast_player_points(
    player_games: DataFrame, cutoff: date, warehouse: Warehouse
) -> DataFrame:
    """Train a linear regression on the stat lines before ``cutoff`` and forecast the rest, excluding null points.

    The model is saved as ``MODEL_NAME`` with its RMSE on the holdout set and the RMSE of a baseline that always
    predicts the training mean.
    """
    features = checkpointed(
        line_features(
            player_lines(player_games, "game_date", "pts").filter("pts IS NOT NULL")
        )
    )
    training = features.filter(col("game_date") < cutoff)
    model = LinearModel.least_squares(training, FEATURES, "pts")

    predictions = score_lines(features.filter(col("game_date") >= cutoff), model)
    training_mean = training.select(zeroifnull(avg("pts"))).first()[0]
    metrics = predictions.select(
        count("*").alias("lines"),
        sqrt(avg((col("pts") - col("predicted_pts")) ** 2)).alias("rmse"),
        sqrt(avg((col("pts") - training_mean) ** 2)).alias("training_mean_rmse"),
    ).first()
    log.info("points forecasts on held-out lines: %s", metrics.asDict())
    replace(model, metrics=metrics.asDict()).save(warehouse, MODEL_NAME)
    return predictions

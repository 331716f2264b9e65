"""Impute statistics that were not recorded in early seasons, so that careers can be compared across eras."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, isnull, lit, min_by, struct, when

from hoopstats.functions.labels import labels_where
from hoopstats.functions.stat_lines import in_regular_season, played
from hoopstats.learning.linear import LinearModel
from hoopstats.models.base import player_lines, player_totals
from hoopstats.operators.ranking import with_rank
from hoopstats.runtime import checkpointed, run_in_parallel

# Per-game statistics used as regression features. Some of these are also missing in the earliest seasons.
PREDICTORS = ("pts", "ast", "pf", "fta", "reb", "min")
LEAGUE_AVERAGE = "league average"


def estimate_unrecorded_stats(
    player_games: DataFrame, stats: Sequence[str] = ("stl", "blk")
) -> DataFrame:
    """Build a regular-season career leaderboard per statistic, imputing values for games where it is missing.

    The per-game rate is estimated from the ``PREDICTORS`` available for the player's season, using a regression over
    all seasons that have those predictors and the target. With no predictors, it falls back to the league average. The
    regression is on square roots, so estimates cannot be negative. Games with null minutes count as played.

    Returns:
        One row per ``stat`` and player: the ``recorded`` sum (null if never recorded), the ``estimated`` sum over the
        ``unrecorded_games``, the weakest predictor set used (``estimated_from``), the combined integer ``total``,
        its ``rank``, and the ``recorded_rank`` for comparison. If no season records the statistic,
        ``estimated`` and ``total`` are null.
    """
    stat_cols = list(dict.fromkeys([*stats, *PREDICTORS]))
    stat_lines = player_lines(
        player_games.filter(in_regular_season()), "season_id", "player_name", *stat_cols
    )
    seasons = checkpointed(
        player_totals(
            stat_lines.filter(played() | isnull("min")),
            ["player_id", "season_id"],
            games="count(*)",
            **{f"{name}_sum": f"sum({name})" for name in stat_cols},
            **{f"{name}_games": f"count({name})" for name in stat_cols},
        ).selectExpr(
            "*",
            *(
                f"IF({name}_sum >= 0, sqrt({name}_sum / {name}_games), NULL) {name}"
                for name in stat_cols
            ),
        )
    )

    def build_career_agg(stat: str) -> Column:
        unrecorded = col("games") - col(f"{stat}_games")
        estimate = when(
            unrecorded > 0, _estimate(seasons, seasons.filter(unrecorded > 0), stat)
        )
        return struct(
            F.sum(f"{stat}_sum").alias("recorded"),
            F.sum(unrecorded).alias("unrecorded_games"),
            when(F.sum(unrecorded) > 0, F.sum(unrecorded * estimate["rate"]))
            .otherwise(0.0)
            .alias("estimated"),
            min_by(estimate["basis"], estimate["strength"]).alias("estimated_from"),
        ).alias(stat)

    careers = checkpointed(
        seasons.groupBy("player_id")
        .agg(
            F.max("name").alias("name"),
            *run_in_parallel(seasons.sparkSession, build_career_agg, stats),
        )
        .unpivot(["player_id", "name"], list(stats), "stat", "career")
        .select("stat", "player_id", "name", "career.*")
        .withColumn("total", expr("coalesce(recorded, 0) + bigint(rint(estimated))"))
    )
    return with_rank(
        with_rank(careers, "total", ["stat"]),
        "recorded",
        ["stat"],
        name="recorded_rank",
    )


def _estimate(seasons: DataFrame, incomplete_seasons: DataFrame, stat: str) -> Column:
    """Return a struct of the imputed per-game ``rate``, the predictor set (``basis``) and its rank (``strength``).

    Fits one model per combination of predictors available in ``incomplete_seasons``, at most 64 in total.
    """
    available = labels_where(
        {name: col(name).isNotNull() for name in PREDICTORS if name != stat}
    )
    predictor_sets = {
        (),
        *(
            tuple(cols)
            for (cols,) in incomplete_seasons.select(available).distinct().collect()
        ),
    }

    def fit_model(cols: Sequence[str]) -> LinearModel:
        return LinearModel.least_squares(
            seasons.dropna(subset=[stat, *cols]), cols, stat, f"{stat}_games"
        )

    sorted_predictor_sets = sorted(predictor_sets, key=lambda cols: (len(cols), cols))
    estimate = lit(None).cast("struct<rate: double, basis: string, strength: int>")
    for strength, model in enumerate(
        run_in_parallel(seasons.sparkSession, fit_model, sorted_predictor_sets)
    ):
        if model.variance is not None:
            # Correct the bias from inverting the square-root transform: E[X^2] = E[X]^2 + Var(X).
            rate = greatest(model.prediction(), lit(0.0)) ** 2 + model.variance
            basis = lit(", ".join(model.weights) or LEAGUE_AVERAGE)
            model_estimate = struct(
                rate.alias("rate"),
                basis.alias("basis"),
                lit(strength).alias("strength"),
            )
            estimate = when(model.prediction().isNotNull(), model_estimate).otherwise(
                estimate
            )
    return estimate

"""Tests for fitted models: holdout accuracy, data leakage and scoring with saved models."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, concat_ws, expr, when, xxhash64

from hoopstats.functions.seasons import in_seasons
from hoopstats.learning import points, winners
from hoopstats.learning.archetypes import player_archetypes
from hoopstats.learning.estimates import PREDICTORS, estimate_unrecorded_stats
from hoopstats.learning.linear import LinearModel
from hoopstats.learning.outliers import detect_stat_outliers
from hoopstats.models.base import PROFILE_STATS, player_lines
from hoopstats.models.players import similar_player_seasons
from hoopstats.runtime import checkpointed
from hoopstats.schemas import PLAYER_GAMES, TEAM_GAMES
from hoopstats.sources.datasets import Dataset
from support.compare import assert_same_rows, connect_duckdb
from support.rows import assert_rows, day, player_rows, team_rows

CUTOFF = date(2023, 10, 1)
PROFILE_STAT_COLUMNS = list(PROFILE_STATS)


@pytest.fixture(scope="module")
def player_games(spark, samples):
    return Dataset(spark, str(samples / "sf0.01")).read(PLAYER_GAMES)


@pytest.fixture(scope="module")
def profiles(samples):
    sql = f"""
        SELECT player_id, season_id, sum(min)::BIGINT AS minutes, sum(COLUMNS({PROFILE_STAT_COLUMNS})) * 36 / sum(min)
        FROM (SELECT game_id, player_id, max(COLUMNS(* EXCLUDE (game_id, player_id))) FROM player_games GROUP BY 1, 2)
        WHERE season_type = 'Regular Season' AND min > 0 AND COLUMNS({["player_id", "season_id", *PROFILE_STAT_COLUMNS]}) IS NOT NULL
        GROUP BY 1, 2 HAVING sum(min) >= 100"""
    return (
        connect_duckdb(samples / "sf0.01")
        .sql(sql)
        .df()
        .set_index(["player_id", "season_id"])
    )


def test_win_probabilities_beat_random_baseline_without_leakage(
    spark, samples, warehouse
):
    team_games = Dataset(spark, str(samples / "sf0.1")).read(TEAM_GAMES)
    predictions_df = winners.predict_game_winner(team_games, CUTOFF, warehouse)
    result_pdf = predictions_df.toArrow().to_pandas()
    log_loss = -np.log(
        np.where(result_pdf.a_won, result_pdf.p_a_wins, 1 - result_pdf.p_a_wins)
    ).mean()
    model = LinearModel.load(warehouse, winners.MODEL_NAME)
    assert log_loss < 0.675
    assert (
        model.metrics["log_loss"] == pytest.approx(log_loss)
        and model.metrics["accuracy"] > 0.55
    )

    as_of_date = sorted(result_pdf.game_date)[len(result_pdf) // 2]
    is_past = col("game_date") < as_of_date
    history_df = winners.games_with_venue(team_games).where(
        col("game_date") <= as_of_date
    )
    masked_df = history_df.withColumns(
        {name: when(is_past, col(name)) for name in ("pts_a", "pts_b")}
    )
    pregame_df = winners.score_games(winners.game_features(masked_df), model).where(
        ~is_past
    )
    expected_df = predictions_df.where(col("game_date") == as_of_date)
    assert_same_rows(
        pregame_df.drop("a_won").toArrow(), expected_df.drop("a_won").toArrow()
    )


def test_points_forecasts_beat_mean_baseline_without_leakage(player_games, warehouse):
    forecast_df = points.forecast_player_points(player_games, CUTOFF, warehouse)
    result_pdf = forecast_df.toArrow().to_pandas()
    model = LinearModel.load(warehouse, points.MODEL_NAME)
    assert (result_pdf.predicted_pts >= 0).all()
    assert model.metrics["rmse"] == pytest.approx(
        np.sqrt(((result_pdf.pts - result_pdf.predicted_pts) ** 2).mean())
    )
    assert model.metrics["rmse"] < 0.65 * model.metrics["training_mean_rmse"]

    as_of_date = sorted(result_pdf.game_date)[len(result_pdf) // 2]
    is_past = col("game_date") < as_of_date
    history_df = (
        player_lines(player_games, "game_date", "pts")
        .dropna()
        .where(col("game_date") <= as_of_date)
    )
    masked_df = history_df.withColumn("pts", when(is_past, col("pts")))
    pregame_df = points.score_lines(points.line_features(masked_df), model).where(
        ~is_past
    )
    assert_same_rows(
        pregame_df.drop("pts").toArrow(),
        forecast_df.where(col("game_date") == as_of_date).drop("pts").toArrow(),
    )


def test_predictions_without_training_rows_are_neutral(spark, warehouse):
    team_df = team_rows(
        spark,
        [{"team_id": 1, "pts": 9}, {"team_id": 2, "pts": 8}],
        game_id="1",
        game_date=day(1),
    )
    assert_rows(
        winners.predict_game_winner(team_df, CUTOFF, warehouse),
        "a_won p_a_wins",
        (True, 0.5),
    )
    player_df = player_rows(spark, [{"pts": 30}, {"pts": 30}])
    assert_rows(
        points.forecast_player_points(player_df, CUTOFF, warehouse),
        "predicted_pts",
        (0.0,),
        (0.0,),
    )


def test_predicts_with_single_training_row(spark, warehouse):
    rows = [
        {"game_id": str(n), "game_date": day(n), "team_id": team, "pts": team}
        for n in (1, 2)
        for team in (1, 2)
    ]
    assert (
        0
        < winners.predict_game_winner(team_rows(spark, rows), day(2), warehouse)
        .first()
        .p_a_wins
        < 1
    )
    player_df = player_rows(spark, [{"pts": 12}, {"pts": 30}])
    assert_rows(
        points.forecast_player_points(player_df, day(2), warehouse),
        "predicted_pts",
        (12.0,),
    )


def test_archetype_clusters_are_compact_and_independent_of_partitioning(
    spark, player_games, profiles, warehouse
):
    result = player_archetypes(player_games, warehouse).toArrow()
    result_pdf = (
        result.to_pandas().set_index(["player_id", "season_id"]).loc[profiles.index]
    )
    scaled = (
        profiles[PROFILE_STAT_COLUMNS] - profiles[PROFILE_STAT_COLUMNS].mean()
    ) / profiles[PROFILE_STAT_COLUMNS].std(ddof=0)
    assert (
        result.num_rows == len(profiles)
        and (result_pdf.total_min == profiles.minutes).all()
    )
    centroids = scaled.groupby(result_pdf.archetype).transform("mean")
    assert np.allclose(result_pdf.distance, np.linalg.norm(scaled - centroids, axis=1))
    assert (result_pdf.distance**2).mean() < 2.2
    assert_rows(
        spark.read.parquet(warehouse.folder("models", "archetype_centres")),
        "archetype",
        *zip(range(5)),
    )
    assert_same_rows(
        player_archetypes(player_games.repartition(7), warehouse).toArrow(), result
    )


def test_identical_profiles_share_one_archetype(spark, warehouse):
    df = player_rows(
        spark,
        [{"player_id": n} for n in range(3)],
        min=110,
        **dict.fromkeys(PROFILE_STAT_COLUMNS, 7),
    )
    assert_rows(player_archetypes(df, warehouse), "archetype distance", *[(0, 0.0)] * 3)


def test_similar_seasons_match_brute_force_nearest_neighbours(player_games, profiles):
    result_pdf = (
        similar_player_seasons(player_games).toArrow().to_pandas().sort_values("place")
    )
    distances = result_pdf.groupby(["player_id", "season_id"]).distance.apply(list)
    for key, vector in profiles[PROFILE_STAT_COLUMNS].iterrows():
        candidates = (
            profiles[PROFILE_STAT_COLUMNS].drop(key[0], level="player_id").to_numpy()
        )
        assert distances[key] == pytest.approx(
            sorted(np.linalg.norm(candidates - vector.to_numpy(), axis=1))[:5]
        )


@pytest.mark.parametrize(
    ("also_hidden", "error_share"),
    [((), 0.8), *(((name,), 1.0) for name in PREDICTORS), (PREDICTORS, 1.001)],
    ids=lambda value: " ".join(value) if isinstance(value, tuple) else "",
)
def test_estimates_for_masked_seasons_are_no_worse_than_league_average(
    player_games, also_hidden, error_share
):
    is_holdout = col("season_id") < "22020"
    complete_df = player_games.where("season_type = 'Regular Season' AND min > 0")
    complete_df = checkpointed(
        complete_df.dropna(
            subset=["player_id", "season_id", *PROFILE_STAT_COLUMNS]
        ).dropDuplicates(PLAYER_GAMES.key)
    )
    masked_df = complete_df.withColumns(
        {name: when(~is_holdout, col(name)) for name in ("stl", "blk", *also_hidden)}
    )
    result_pdf = estimate_unrecorded_stats(masked_df).toArrow().to_pandas()
    holdout_pdf, train_pdf = (
        complete_df.where(condition).toArrow().to_pandas()
        for condition in (is_holdout, ~is_holdout)
    )

    for stat, leaderboard in result_pdf.set_index("player_id").groupby("stat"):
        actuals = holdout_pdf.groupby("player_id")[stat].agg(["sum", "size"])
        assert (leaderboard.unrecorded_games[actuals.index] == actuals["size"]).all()
        assert (leaderboard.estimated[actuals.index] > 0).all() and (
            leaderboard.estimated.drop(actuals.index) == 0
        ).all()
        assert not any(
            set(also_hidden) & set(predictors.split(", "))
            for predictors in leaderboard.estimated_from[actuals.index]
        )
        assert (
            leaderboard["rank"] == leaderboard.total.rank(method="min", ascending=False)
        ).all()
        mae = (leaderboard.estimated[actuals.index] - actuals["sum"]).abs().mean()
        assert (
            mae
            < error_share
            * (actuals["size"] * train_pdf[stat].mean() - actuals["sum"]).abs().mean()
        )


def test_stat_missing_from_all_seasons_is_null_not_zero(spark):
    estimates_df = estimate_unrecorded_stats(
        player_rows(spark, [{"stl": 4}, {"player_id": 2, "min": None}])
    )
    expected = [("stl", 4, "league average"), ("blk", None, None)]
    assert_rows(
        estimates_df.where("player_id = 2"), "stat total estimated_from", *expected
    )


def test_estimates_stats_for_players_missing_minutes_and_rebounds(player_games):
    earliest_players_df = estimate_unrecorded_stats(player_games).join(
        player_games.where("season_id = '21946'"), "player_id", "left_semi"
    )
    assert_rows(
        earliest_players_df.where("estimated > 0").select("stat").distinct(),
        "stat",
        ("stl",),
        ("blk",),
    )


@pytest.mark.parametrize(
    ("seasons", "lines", "stat", "garbled"),
    [
        (range(2022, 2025), "min > 0 AND ast BETWEEN 3 AND 4", "ast", "ast * 10"),
        (range(1946, 1951), "min IS NULL AND fta >= 0", "fta", "fta + 40"),
    ],
    ids=["a slipped digit", "seasons without minutes"],
)
def test_flags_injected_errors_with_few_false_positives(
    spark, samples, seasons, lines, stat, garbled
):
    player_games = (
        Dataset(spark, str(samples / "sf0.1"))
        .read(PLAYER_GAMES)
        .where(in_seasons(seasons))
    )
    # Inject synthetic errors into a deterministic sample of rows.
    sampled_df = (
        player_games.where(lines).orderBy(xxhash64(*PLAYER_GAMES.key)).limit(30)
    )
    injected = {(row.game_id, row.player_id, stat) for row in sampled_df.collect()}
    is_injected = concat_ws(" ", *PLAYER_GAMES.key).isin(
        [f"{game} {player}" for game, player, _ in injected]
    )
    corrupted_col = when(is_injected, expr(garbled)).otherwise(col(stat))
    outliers_df = detect_stat_outliers(player_games.withColumn(stat, corrupted_col))
    # Exclude real errors already in the sample data: full-game stats on rows with zero minutes.
    flagged = {
        (row.game_id, row.player_id, row.stat)
        for row in outliers_df.where("min IS DISTINCT FROM 0").collect()
    }
    assert len(injected) > 20
    assert len(flagged & injected) >= 0.9 * len(injected)
    assert len(flagged - injected) < 0.001 * player_games.count()


def test_flags_rows_corrupted_on_redelivery(spark, samples):
    join_keys = list(PLAYER_GAMES.key)
    existing_df = Dataset(spark, str(samples / "sf0.01")).read(PLAYER_GAMES)
    resent_df = spark.read.parquet(str(samples / "sf0.01" / "resent_lines.parquet"))
    max_increase = expr(
        "greatest(new.pts - old.pts, new.reb - old.reb, new.ast - old.ast)"
    )
    corrupted = set(
        resent_df.alias("new")
        .join(existing_df.alias("old"), join_keys)
        .where(max_increase >= 20)
        .select(*join_keys)
        .collect()
    )
    flagged = set(
        detect_stat_outliers(
            existing_df.join(resent_df, join_keys, "left_anti").unionByName(resent_df)
        )
        .select(*join_keys)
        .collect()
    )
    assert len(corrupted) > 10 and len(corrupted & flagged) >= 0.7 * len(corrupted)


def test_flags_extreme_values_regardless_of_minutes(spark):
    baseline_games = [(2, 12), (4, 12)] * 40
    candidate_games = [
        (90, 12),
        (90, None),
        (90, 0),
        (8, 0),
        (8, None),
        (8, 12),
        (0, 0),
    ]
    careers = [[*baseline_games, game] for game in candidate_games] + [
        baseline_games
    ] * 60
    rows = [
        {"player_id": n, "pts": pts, "min": minutes}
        for n, games in enumerate(careers)
        for pts, minutes in games
    ]
    assert_rows(
        detect_stat_outliers(player_rows(spark, rows, game_date=day(1))),
        "value min",
        *candidate_games[:4],
    )


def test_outlier_detection_uses_player_baseline_and_excludes_inconsistent_rows(spark):
    star_rows = [{"player_id": 1, "pts": pts} for pts in [38, 42] * 40]
    reserve_rows = [{"player_id": 2, "pts": pts} for pts in [2, 4] * 40 + [40]]
    inconsistent_rows = [{"player_id": 2, "pts": 90, "fgm": 1, "ftm": 0}]
    outliers_df = detect_stat_outliers(
        player_rows(spark, star_rows + reserve_rows + inconsistent_rows)
    )
    assert_rows(outliers_df, "player_id stat value", (2, "pts", 40))

"""Test ratings, teammate separation and sketches against reference implementations on the sample data."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from hoopstats.models import ratings, sketches
from hoopstats.queries import analysis
from support.compare import connect_duckdb
from support.rows import assert_rows, day, collect_tuples, team_rows


@pytest.fixture(scope="module")
def folder(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="module")
def games(folder) -> pd.DataFrame:
    sql = """
        WITH sides AS (
            SELECT * FROM (SELECT DISTINCT game_id, game_date, season_id, season_type, team_id, pts FROM team_games)
            WHERE COLUMNS(*) IS NOT NULL QUALIFY count(*) OVER (PARTITION BY game_id) = 2
        )
        SELECT game_id, game_date, season_id, w.team_id AS winner, l.team_id AS loser, w.pts - l.pts AS margin
        FROM sides w JOIN sides l USING (game_id, game_date, season_id, season_type)
        WHERE w.pts > l.pts AND w.team_id <> l.team_id AND season_type = 'Regular Season'"""
    return connect_duckdb(folder).sql(sql).to_arrow_table().to_pandas()


def fit_reference_ridge(design: pd.DataFrame, margins: pd.Series) -> pd.Series:
    matrix = design.to_numpy(float)
    coefficients = np.linalg.solve(
        matrix.T @ matrix + 10 * np.eye(matrix.shape[1]),
        matrix.T @ margins[design.index],
    )
    return pd.Series(coefficients, design.columns)


def compute_reference_elo(games: pd.DataFrame) -> dict:
    elo, expected = defaultdict(lambda: 1500.0), {}
    for (season, game_date), daily_games in games.groupby(["season_id", "game_date"]):
        residuals_by_team = defaultdict(list)
        for game in daily_games.itertuples():
            residual = 1 / (
                1 + 10 ** ((elo[season, game.winner] - elo[season, game.loser]) / 400)
            )
            residuals_by_team[game.winner].append(residual)
            residuals_by_team[game.loser].append(-residual)
        for team, residuals in residuals_by_team.items():
            elo_before = elo[season, team]
            elo[season, team] += 20 * np.mean(residuals)
            expected[season, team, game_date] = pytest.approx(
                (len(residuals), elo_before, elo[season, team]), abs=1e-9
            )
    return expected


def test_team_strength_matches_reference_ridge_per_season(spark, folder, games):
    expected = {}
    for season, season_games in games.groupby("season_id"):
        design = pd.get_dummies(season_games.winner, dtype=int).sub(
            pd.get_dummies(season_games.loser, dtype=int), fill_value=0
        )
        for team, coefficient in fit_reference_ridge(
            design, season_games.margin
        ).items():
            metrics = (
                design[team].abs().sum(),
                design[team] @ season_games.margin,
                100 + coefficient,
            )
            expected[season, team] = pytest.approx(metrics, abs=0.01)
    assert {
        row[:2]: row[2:]
        for row in collect_tuples(analysis.team_strength_ratings(spark, folder))
    } == expected


def test_player_impact_matches_reference_ridge_per_season(spark, folder, games):
    sql = """SELECT game_id, team_id, player_id, max(min) AS minutes
             FROM player_games WHERE min > 0 AND player_id IS NOT NULL GROUP BY ALL"""
    appearances = (
        connect_duckdb(folder)
        .sql(sql)
        .df()
        .merge(games)
        .query("team_id == winner or team_id == loser")
    )
    appearances = appearances.assign(
        weight=np.where(appearances.team_id == appearances.winner, 1, -1)
        * appearances.minutes
        / 48
    )
    expected = {}
    for season, season_rows in appearances.groupby("season_id"):
        design = season_rows.pivot_table(
            "weight", "game_id", "player_id", "sum", fill_value=0
        )
        impact = fit_reference_ridge(design, games.set_index("game_id").margin)
        for player, player_rows in season_rows.groupby("player_id"):
            metrics = (
                player_rows.game_id.nunique(),
                player_rows.minutes.sum(),
                impact[player],
            )
            expected[season, player] = pytest.approx(metrics, abs=0.05)
    assert {
        row[:2]: row[2:]
        for row in collect_tuples(analysis.player_impact_ratings(spark, folder))
    } == expected


def test_elo_matches_daily_reference_implementation(spark, folder, games):
    assert {
        row[:3]: row[3:]
        for row in collect_tuples(analysis.team_elo_ratings(spark, folder))
    } == compute_reference_elo(games)


def test_elo_handles_uneven_season_lengths_and_idle_teams(spark):
    schedule = {
        "22022": [(1, 1, 2)],
        "22023": [(2, 1, 2), (2, 3, 1), (5, 2, 3)],
        "22024": [
            (1, 1, 2),
            (1, 1, 2),
            (1, 2, 1),
            (1, 1, 3),
            (2, 4, 1),
            (3, 2, 4),
            (3, 3, 1),
        ],
    }
    games = pd.DataFrame(
        [
            (season, day(day_number), *teams)
            for season, season_games in schedule.items()
            for day_number, *teams in season_games
        ],
        columns=["season_id", "game_date", "winner", "loser"],
    )
    rows = [
        {**game._asdict(), "game_id": str(game.Index), "team_id": team, "pts": pts}
        for game in games.itertuples()
        for team, pts in ((game.winner, 90), (game.loser, 80))
    ]
    actual_df = ratings.team_elo_ratings(team_rows(spark, rows))
    assert {
        row[:3]: row[3:] for row in collect_tuples(actual_df)
    } == compute_reference_elo(games)


def test_teammate_separation_matches_reference_shortest_paths(spark, folder):
    connection = connect_duckdb(folder)
    connection.sql("CREATE VIEW known AS FROM player_games WHERE player_id IS NOT NULL")
    lineups = connection.sql(
        "SELECT list(player_id) FROM known WHERE team_id NOTNULL GROUP BY game_id, team_id"
    ).fetchall()
    players = connection.sql(
        "SELECT player_id, bool_or(season_id = '22024' AND team_abbreviation = 'BOS') FROM known GROUP BY 1"
    )
    shortest_paths = {
        player: (0, player) if on_roster else (np.inf, 0)
        for player, on_roster in players.fetchall()
    }
    previous_paths = None
    while shortest_paths != previous_paths:
        previous_paths = dict(shortest_paths)
        for (lineup,) in lineups:
            distance, source = min(shortest_paths[player] for player in lineup)
            shortest_paths |= {
                player: min(shortest_paths[player], (distance + 1, source))
                for player in lineup
            }
    expected = [
        (player, *path) if path[0] < np.inf else (player, None, None)
        for player, path in shortest_paths.items()
    ]
    assert_rows(
        analysis.teammate_separation(spark, folder),
        "player_id distance nearest_id",
        *expected,
    )


def test_approx_distinct_players_is_within_tolerance_at_every_cube_level(spark, folder):
    sql = """SELECT team_id, season_id, count(DISTINCT player_id) FROM player_games
             WHERE COLUMNS(['player_id', 'team_id', 'season_id']) IS NOT NULL GROUP BY CUBE (team_id, season_id)"""
    levels = {
        (True, True): "team_season",
        (True, False): "team",
        (False, True): "season",
        (False, False): "all",
    }
    expected = {
        (levels[team is not None, season is not None], team, season): pytest.approx(
            count, rel=0.03, abs=1
        )
        for team, season, count in connect_duckdb(folder).sql(sql).fetchall()
    }
    assert {
        row[:3]: row[3]
        for row in collect_tuples(analysis.approx_distinct_players(spark, folder))
    } == expected


def test_sketch_size_is_bounded_at_high_cardinality(spark):
    large_team_df = spark.range(500_000).selectExpr(
        "id AS player_id", "1 AS team_id", "'2' AS season_id"
    )
    sketches_df = sketches.player_sketches(large_team_df)
    assert len(sketches_df.first().sketch) < 20_000
    assert sketches.distinct_players(sketches_df).first().players == pytest.approx(
        500_000, rel=0.03
    )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    appearances = connect_duckdb(folder).sql("FROM player_games WHERE min > 0").df()
    groups = (
        appearances.melt("season_id", sketches.QUANTILE_STATS)
        .dropna()
        .groupby(["season_id", "variable"])
        .value
    )
    actual_rows = analysis.approx_stat_quantiles(spark, folder).collect()
    assert len(actual_rows) == groups.ngroups
    for season, stat, n, *estimates in actual_rows:
        values = groups.get_group((season, stat)).to_numpy(float)
        assert n == len(values)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in values
            assert (values < estimate).sum() <= (quantile + 0.001) * n + 1
            assert (values <= estimate).sum() >= (quantile - 0.001) * n - 1

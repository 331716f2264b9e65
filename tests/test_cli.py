"""End-to-end CLI tests, from landed files to published models."""

from __future__ import annotations

import pytest

from hoopstats.cli import main
from hoopstats.queries.inputs import new_database_name
from hoopstats.schemas import PLAYER_GAMES, TEAM_GAMES
from hoopstats.sources.feeds import (
    BOX_SCORE_FEED,
    DETAIL_FEED,
    GAME_LOG_FEED,
    REGISTER_FEED,
)
from support.compare import assert_same_rows
from support.rows import (
    assert_rows,
    box_file,
    day,
    append_parquet_file,
    log_file,
    log_record,
)


@pytest.fixture
def folders(tmp_path, warehouse):
    records = [
        log_record(day(1), 7, "01", PLAYER_ID=1),
        log_record(day(2), 8, "02", PLAYER_ID=1, SEASON_ID="2"),
        {},
    ]
    append_parquet_file(
        tmp_path,
        GAME_LOG_FEED,
        [log_file(records), log_file([log_record(day(2), 8, "02")], entity="T")],
    )
    append_parquet_file(tmp_path, BOX_SCORE_FEED, [box_file("01", [1])])
    append_parquet_file(tmp_path, DETAIL_FEED, [])
    append_parquet_file(tmp_path, REGISTER_FEED, [])
    append_parquet_file(
        tmp_path,
        PLAYER_GAMES,
        [{"player_id": 1, "pts": 100}, {"player_id": 1, "pts": 200}],
    )
    return ["--source", str(tmp_path), "--warehouse", warehouse.root]


def test_backfill_and_build_models_produce_leaderboard(
    spark, tmp_path, folders, warehouse, capsys
):
    assert main(["stage", *folders, "--before", "2025-02-01"]) == 0
    assert main(["backfill", *folders, "--seasons", "2023:2024"]) == 0
    database_args = ["--database", new_database_name()]
    assert (
        main(
            [
                "build-models",
                "--warehouse",
                warehouse.root,
                "--models",
                "total_pts",
                *database_args,
            ]
        )
        == 0
    )
    assert_rows(
        spark.read.parquet(warehouse.folder("models", "total_pts")),
        "rank id total",
        (1, 1, 15),
    )
    assert main(["describe-models", *database_args]) == 0
    assert "total points" in capsys.readouterr().out

    assert (
        main(
            [
                "query",
                "season_leaders",
                "--warehouse",
                warehouse.root,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert_rows(spark.read.parquet(str(tmp_path / "out")), "stat total", ("pts", 8))


def test_nightly_bootstraps_from_history_export(spark, tmp_path, folders, warehouse):
    assert (
        main(["nightly", *folders, "--history", str(tmp_path), "--day", str(day(1))])
        == 0
    )
    assert_rows(
        spark.read.parquet(warehouse.folder("models", "career_points")),
        "total previous_total",
        (207, 300),
    )


def test_failures_return_exit_code_one_and_print_reason(folders, warehouse, capsys):
    assert main(["test", "--warehouse", warehouse.root]) == 1
    assert "there is no warehouse" in capsys.readouterr().err
    assert main(["load-day", *folders, "--day", str(day(2)), "--strict"]) == 1
    assert "missing:GAME_ID" in capsys.readouterr().err
    assert main(["test", "--warehouse", warehouse.root]) == 0

    assert main(["load-day", *folders, "--day", str(day(2))]) == 0
    assert main(["check-complete", *folders]) == 1
    assert "the earliest being 02 on 2024-11-02" in capsys.readouterr().err
    assert main(["test", "--warehouse", warehouse.root]) == 1
    assert "not_null team_games(team_id)" in capsys.readouterr().err


@pytest.mark.parametrize(
    "mistake",
    [["backfill", "--seasons", "2024:2020"], ["load-day", "--day", "2024-02-30"]],
)
def test_invalid_arguments_are_rejected(folders, mistake):
    with pytest.raises(SystemExit, match="2"):
        main([*mistake, *folders])


def test_saved_models_reproduce_predictions_and_score_unplayed_games(
    spark, tmp_path, samples, warehouse
):
    def read_predictions() -> list:
        names = ("game_predictions", "points_forecasts")
        return [
            spark.read.parquet(warehouse.folder("models", name)).toArrow()
            for name in names
        ]

    args = [
        "--warehouse",
        warehouse.root,
        "--history",
        str(samples / "sf0.001"),
        "--day",
        "2023-10-01",
    ]
    assert main(["train", *args]) == 0
    initial_predictions = read_predictions()
    assert main(["predict", *args]) == 0
    for actual, expected in zip(read_predictions(), initial_predictions):
        assert actual.num_rows
        assert_same_rows(actual, expected)

    next_game = {"game_id": "next", "game_date": day(400)}
    append_parquet_file(
        tmp_path,
        TEAM_GAMES,
        [
            {**next_game, "team_id": 1, "matchup": "A vs. B"},
            {**next_game, "team_id": 2},
        ],
    )
    append_parquet_file(tmp_path, PLAYER_GAMES, [{**next_game, "player_id": 1}])
    assert (
        main(
            [
                "predict",
                "--warehouse",
                warehouse.root,
                "--day",
                str(day(400)),
                "--fixtures",
                str(tmp_path),
            ]
        )
        == 0
    )
    (game,), (forecast,) = (table.to_pylist() for table in read_predictions())
    assert (
        (game["a_won"], forecast["pts"]) == (None, None)
        and 0 < game["p_a_wins"] < 1
        and forecast["predicted_pts"] > 0
    )


def test_query_can_be_listed_and_saved(spark, tmp_path, folders, capsys):
    assert main(["queries"]) == 0
    assert "total_pts" in capsys.readouterr().out
    assert (
        main(
            [
                "query",
                "total_pts",
                "--source",
                str(tmp_path),
                "--output",
                str(tmp_path / "result"),
            ]
        )
        == 0
    )
    assert_rows(spark.read.parquet(str(tmp_path / "result")), "total", (300,))

"""Test publishing models to a catalog database and full warehouse rebuilds. Malformed payloads are synthetic."""

from __future__ import annotations

from dataclasses import replace

import pytest

from hoopstats.functions.sql import Select
from hoopstats.jobs.build import build_models, model_catalog
from hoopstats.jobs.rebuild import rebuild_warehouse
from hoopstats.jobs.steps import StepsFailed
from hoopstats.models import finals
from hoopstats.plans.model_graph import MODELS, resolve_model_dependencies
from hoopstats.queries.index import expected_sql
from hoopstats.queries.inputs import new_database_name, create_seeded_warehouse
from hoopstats.schemas import PLAYER_GAMES
from hoopstats.sources.feeds import FEEDS, GAME_LOG_FEED
from support.rows import (
    assert_rows,
    day,
    make_dataframe,
    log_file,
    log_record,
    player_rows,
)

EXPECTED_SQL = expected_sql()
PUBLISHED_MODEL_KINDS = {
    name: model.kind for name, model in MODELS.items() if model.kind != "intermediate"
}


@pytest.fixture(scope="module")
def folder(samples):
    return str(samples / "sf0.001")


def test_selected_model_includes_upstream_dependencies():
    lineage = [
        "finals_leaders",
        "final_player_games",
        "final_matchups",
        "final_game_dates",
    ]
    assert resolve_model_dependencies(lineage[:1]) == {
        name: lineage[i : i + 1] for i, name in enumerate(lineage, 1)
    }
    with pytest.raises(ValueError, match="no model named typo"):
        resolve_model_dependencies(["typo"])


@pytest.mark.parametrize(
    "fault", ["typo", "raise_error(winner)"], ids=["when planned", "when run"]
)
def test_failed_view_skips_only_downstream_models_and_rerun_replaces_results(
    spark, folder, fault
):
    warehouse = create_seeded_warehouse(spark, folder)
    database = new_database_name()
    selected = ["final_team_games", "total_pts"]
    failing_query = Select(
        lambda *inputs: f"SELECT *, string({fault}) AS fault FROM ({finals.final_matchups.sql(*inputs)})"
    )
    patched_models = {
        **MODELS,
        "final_matchups": replace(MODELS["final_matchups"], build=failing_query),
    }

    report = build_models(warehouse, database, selected, patched_models)
    assert (list(report.failed), report.skipped) == (
        ["final_matchups"],
        ["final_team_games"],
    )
    assert set(report.done) == {"final_game_dates", "total_pts"}
    with pytest.raises(
        StepsFailed, match="failed: final_matchups; skipped: final_team_games"
    ):
        report.require_success()

    row_counts = build_models(warehouse, database, selected).require_success()
    assert (
        row_counts["total_pts"] == report.done["total_pts"]
        and row_counts["final_team_games"] > 0
    )


def test_views_reflect_later_load_and_tables_become_stale(spark, warehouse):
    database = new_database_name()
    warehouse.append(PLAYER_GAMES, player_rows(spark, [{"player_id": 1, "pts": 1}]))
    build_models(
        warehouse, database, ["total_pts", "total_triple_doubles", "career_threes"]
    ).require_success()
    warehouse.replace_days(
        PLAYER_GAMES, player_rows(spark, [{"player_id": 2}, {"player_id": 3}])
    )

    expected = [
        ("total_pts", 1, True),
        ("total_triple_doubles", 0, False),
        ("career_threes", 2, False),
    ]
    assert_rows(model_catalog(spark, database), "model row_count is_stale", *expected)


@pytest.mark.parametrize(
    ("body", "failed", "listed"),
    [
        ('{"error": 1}', "staging", "lost_files"),
        ([log_record(day(1))], "completeness", "games_without_file"),
    ],
)
def test_missing_data_is_reported_and_stops_rebuild(
    spark, warehouse, body, failed, listed
):
    landings = {
        feed: make_dataframe(
            spark, feed, [log_file(body, entity="T")] * (feed is GAME_LOG_FEED)
        )
        for feed in FEEDS
    }
    report = rebuild_warehouse(landings, warehouse, new_database_name())
    assert list(report.failed) == [failed] and {
        "box_scores",
        "player_detail",
        "models",
    } <= set(report.skipped)
    assert spark.read.parquet(warehouse.folder("reports", listed)).count() == 1

"""Tests for batch job output, idempotency and failure recovery. Malformed bodies are synthetic."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import array_join, raise_error

from hoopstats.jobs import game_logs, maintenance, nightly, register, sync
from hoopstats.jobs.intake import LoadRules
from hoopstats.jobs.snapshots import load_validated_snapshots
from hoopstats.quality.suite import CheckFailed
from hoopstats.schemas import (
    PLAYER_ADVANCED,
    PLAYER_DETAIL,
    PLAYER_GAMES,
    PLAYERS,
    TEAM_GAMES,
)
from hoopstats.sources import storage
from hoopstats.sources.datasets import Dataset
from hoopstats.sources.feeds import (
    BOX_SCORE_FEED,
    DETAIL_FEED,
    GAME_LOG_FEED,
    REGISTER_FEED,
)
from hoopstats.sources.quarantine import LoadRejected
from hoopstats.sources.staging import Staging
from hoopstats.sources.warehouse import Warehouse
from support.rows import (
    assert_rows,
    box_file,
    data_files,
    day,
    append_parquet_file,
    make_dataframe,
    landing,
    log_file,
    log_record,
    player_rows,
    team_rows,
)
from support.stops import stopped_at

STRICT = LoadRules(strict=True)
LENIENT = LoadRules(allow_lost_files=True)


def game_log_landings(spark, *files):
    return make_dataframe(spark, GAME_LOG_FEED, files)


def quarantine_reasons(warehouse, feed=GAME_LOG_FEED):
    return (
        Staging(warehouse, feed)
        .quarantine()
        .withColumn("reason", array_join("errors", " "))
    )


def test_interrupted_backfill_can_be_rerun(spark, warehouse):
    late_game = log_record(date(2000, 10, 5), 1)
    landings = game_log_landings(
        spark,
        log_file([late_game] * 2, "1999-00", kind="playoffs"),
        log_file([late_game], entity="T"),
    )
    with stopped_at(
        Warehouse, "replace_days", lambda _, table, *args: table is TEAM_GAMES
    ):
        game_logs.backfill_game_logs(landings, warehouse)
    game_logs.backfill_game_logs(landings, warehouse)
    assert_rows(
        warehouse.read_with_era(PLAYER_GAMES),
        "era season_type",
        *[("B2000", "Playoffs")] * 2,
    )
    assert_rows(
        warehouse.read_with_era(TEAM_GAMES),
        "era season_type",
        ("A2000", "Regular Season"),
    )


def test_per_season_backfill_preserves_date_shared_by_two_seasons(spark, warehouse):
    landings = game_log_landings(
        spark,
        log_file([log_record(day(1), 1)], "2023-24"),
        log_file([log_record(day(1), 2)], "2024-25"),
        log_file([log_record(date(2020, 1, 1), 3)], "2019-20"),
    )
    for year in (2023, 2024):
        game_logs.backfill_game_logs(landings, warehouse, [year])
    assert_rows(warehouse.read(PLAYER_GAMES), "pts", (1,), (2,))


def test_quarantine_records_each_rejection_once(spark, warehouse):
    files = [
        log_file([log_record(day(1), 1), log_record(day(1), "n/a")]),
        *[log_file("<html>", hour=1)] * 2,
    ]
    files.append(log_file('{"error": 1}', entity="T"))
    game_logs.load_game_day(
        game_log_landings(spark, *files), warehouse, day(1), LENIENT
    )
    assert_rows(warehouse.read(PLAYER_GAMES), "pts", (1,))
    assert_rows(
        quarantine_reasons(warehouse),
        "position reason",
        (1, "bad:PTS"),
        (None, "malformed"),
        (None, "no_array"),
    )

    corrected_file = log_file(
        [log_record(day(1), 2, PLAYER_ID=1), log_record(day(1), 3)], hour=2
    )
    report = game_logs.upsert_player_games(
        game_log_landings(spark, *files, corrected_file), warehouse
    )
    assert (report.inserted, report.replaced) == (1, 0)
    assert_rows(
        quarantine_reasons(warehouse),
        "reason",
        ("bad:PTS",),
        ("malformed",),
        ("no_array",),
    )
    (rejected_row,) = spark.read.parquet(
        warehouse.folder("quarantine", "player_games_upsert")
    ).collect()
    assert (rejected_row.position, rejected_row.errors) == (1, ["missing:PLAYER_ID"])


def test_strict_load_rejects_invalid_records_without_writing_table(spark, warehouse):
    warehouse.replace(PLAYERS, make_dataframe(spark, PLAYERS, [{"person_id": 1}]))
    body = {"CommonAllPlayers": [{"PERSON_ID": 2}, {}]}
    snapshot_df = make_dataframe(
        spark, REGISTER_FEED, [landing("players/init-0.json", body)]
    )
    with pytest.raises(
        LoadRejected,
        match="record 1 of players/init-0.json is invalid: missing:PERSON_ID",
    ):
        register.refresh_players(snapshot_df, warehouse, STRICT)
    with pytest.raises(LoadRejected):
        maintenance.quarantine_records(
            {REGISTER_FEED: snapshot_df}, warehouse, strict=True
        )
    assert_rows(warehouse.read(PLAYERS), "person_id", (1,))
    register.refresh_players(snapshot_df, warehouse)
    assert_rows(warehouse.read(PLAYERS), "person_id", (2,))


def test_error_response_is_not_treated_as_empty_day(spark, warehouse):
    valid_file = log_file([log_record(day(1), 1)])
    error_file = log_file('{"error": 1}', hour=1)
    game_logs.load_game_day(
        game_log_landings(spark, valid_file, error_file), warehouse, day(1), STRICT
    )
    with pytest.raises(LoadRejected, match="data-0.json has no readable version"):
        game_logs.load_game_day(game_log_landings(spark, error_file), warehouse, day(1))
    game_logs.load_game_day(
        game_log_landings(spark, error_file), warehouse, day(1), LENIENT
    )
    assert_rows(warehouse.read(PLAYER_GAMES), "pts", (1,))


@pytest.mark.parametrize(
    ("body", "reason"), [('{"error": "busy"}', "no_array"), ("", "malformed")]
)
def test_invalid_raw_file_leaves_tables_unchanged_by_default(
    spark, tmp_path, warehouse, body, reason
):
    warehouse.append(PLAYER_GAMES, player_rows(spark, [{"pts": 1}]))
    warehouse.replace(PLAYERS, make_dataframe(spark, PLAYERS, [{"person_id": 1}]))
    for path in (log_file([])["path"], "players/init-0.json"):
        storage.write_text(spark, str(tmp_path / path), body)
    dataset = Dataset(spark, str(tmp_path))

    with pytest.raises(LoadRejected, match="data-0.json has no readable version"):
        nightly.nightly_refresh(dataset.landings(GAME_LOG_FEED), warehouse, day(1))
    with pytest.raises(LoadRejected, match="init-0.json has no readable version"):
        register.refresh_players(dataset.landings(REGISTER_FEED), warehouse)
    assert_rows(warehouse.read(PLAYER_GAMES), "pts", (1,))
    assert_rows(warehouse.read(PLAYERS), "person_id", (1,))
    assert_rows(quarantine_reasons(warehouse), "reason", (reason,))


def test_missing_snapshot_does_not_delete_rows_by_default(spark, warehouse):
    warehouse.append(TEAM_GAMES, team_rows(spark, [{"pts": 1}]))
    player_landings = game_log_landings(spark, log_file([log_record(day(1))]))
    with pytest.raises(LoadRejected, match="no file has landed for team_games 2024-25"):
        game_logs.load_game_day(player_landings, warehouse, day(1))
    assert_rows(warehouse.read(TEAM_GAMES), "pts", (1,))


def test_backfill_preserves_imported_games_from_other_season_on_same_date(
    spark, warehouse
):
    existing_rows = [
        {"season_id": "42023", "pts": 1},
        {"season_id": "22024", "pts": 2},
        {"season_id": None, "pts": 3},
    ]
    warehouse.replace(PLAYER_GAMES, player_rows(spark, existing_rows, game_date=day(1)))
    landings = game_log_landings(
        spark,
        log_file([log_record(day(1), 4), log_record(day(1), 5, SEASON_ID="21990")]),
    )
    for _ in range(2):
        game_logs.backfill_game_logs(landings, warehouse, [2024])
        assert_rows(warehouse.read(PLAYER_GAMES), "pts", (1,), (4,), (5,))


def test_only_valid_snapshots_overwrite_existing_rows(spark, warehouse):
    existing_rows = [
        {"season_id": "42023", "game_date": day(1), "pts": 1},
        {"season_id": "42024", "game_date": day(2), "pts": 2},
        {"season_id": None, "game_date": day(3), "pts": 3, "game_id": "001"},
    ]
    warehouse.replace(PLAYER_GAMES, player_rows(spark, existing_rows))
    files = [
        log_file([log_record(day(1), 9)] * 3),
        log_file("", "2023-24"),
        log_file([{}], entity="T"),
    ]
    landings = {
        GAME_LOG_FEED: game_log_landings(spark, *files),
        REGISTER_FEED: make_dataframe(spark, REGISTER_FEED, []),
    }

    with pytest.raises(
        LoadRejected,
        match="player_games 2023-24 is broken .*data-0.json; team_games 2024-25 is empty",
    ):
        load_validated_snapshots(landings, warehouse)
    assert_rows(warehouse.read(PLAYER_GAMES), "pts", (1,), (2,), (3,))

    assert_rows(
        load_validated_snapshots(landings, warehouse, go_on=True),
        "table_name season verdict broken_paths rows_before rows_after",
        ("player_games", "2024-25", "loaded", 0, 2, 3),
        ("player_games", "2023-24", "broken", 1, 1, 1),
        ("team_games", "2024-25", "empty", 0, 0, 0),
    )
    load_validated_snapshots(landings, warehouse, go_on=True)
    assert_rows(warehouse.read(PLAYER_GAMES), "pts", (1,), (9,), (9,), (9,))


def test_newer_empty_snapshot_clears_loaded_day(spark, warehouse):
    files = [log_file([log_record(day(1), 1), log_record(day(2), 2)])]
    game_logs.backfill_game_logs(game_log_landings(spark, *files), warehouse)
    game_logs.load_game_day(
        game_log_landings(spark, *files, log_file([], hour=1)), warehouse, day(1)
    )
    assert_rows(warehouse.read(PLAYER_GAMES), "pts", (2,))


def test_catch_up_resumes_from_incomplete_days(spark, warehouse):
    start, end = date(2024, 9, 30), date(2024, 10, 1)
    landings = game_log_landings(
        spark,
        log_file([log_record(start, 1)], "2023-24"),
        log_file([log_record(end, 2)], "2024-25"),
    )
    with stopped_at(
        Warehouse, "replace_days", lambda *args: end in args[-1], after=True
    ):
        game_logs.catch_up_game_days(landings, warehouse, start, end)
    assert game_logs.catch_up_game_days(landings, warehouse, start, end) == [end]
    assert game_logs.catch_up_game_days(landings, warehouse, start, end) == []
    assert_rows(warehouse.read(PLAYER_GAMES), "pts", (1,), (2,))


def test_restarted_nightly_run_preserves_previous_ranks(spark, warehouse):
    warehouse.append(
        PLAYER_GAMES, player_rows(spark, [{"game_date": date(2020, 1, 1), "pts": 10}])
    )
    landings = game_log_landings(spark, log_file([log_record(day(1), 50, PLAYER_ID=2)]))
    with stopped_at(Warehouse, "replace_days", after=True):
        nightly.nightly_refresh(landings, warehouse, day(1))
    assert not Path(warehouse.folder("models")).exists()
    leaderboard_df = nightly.nightly_refresh(landings, warehouse, day(1))
    assert_rows(
        leaderboard_df,
        "id total rank previous_total previous_rank",
        (2, 50, 1, None, None),
        (1, 10, 2, 10, 1),
    )


def test_box_score_sync_fails_on_missing_games_before_writing(spark, warehouse):
    warehouse.append(TEAM_GAMES, team_rows(spark, [{}, {}, {}]))
    files_before = data_files(warehouse.root)
    with pytest.raises(
        CheckFailed, match="2 found, the earliest being 0002 on 2024-11-02"
    ):
        sync.sync_box_scores(
            make_dataframe(spark, BOX_SCORE_FEED, [box_file("0001", [1])]), warehouse
        )
    assert data_files(warehouse.root) == files_before


def test_box_score_sync_writes_only_days_with_changed_row_counts(spark, warehouse):
    warehouse.append(TEAM_GAMES, team_rows(spark, [{}] * 5))
    warehouse.append(
        PLAYER_ADVANCED, make_dataframe(spark, PLAYER_ADVANCED, [{"player_id": 9}] * 3)
    )
    files = [
        box_file("0001", [1]),
        box_file("0002", [2, 2]),
        box_file("0003", []),
        box_file("0004", [4]),
    ]
    landings = make_dataframe(spark, BOX_SCORE_FEED, files)

    report = sync.sync_box_scores(landings, warehouse, allow_gaps=True)
    expected_actions = zip(
        map(day, range(1, 6)), ["skip", "replace", "skip", "create", "skip"]
    )
    assert_rows(
        report.actions.filter("entity = 'player'"),
        "game_date action",
        *expected_actions,
    )
    assert_rows(report.gaps, "game_id", ("0005",))
    expected_rows = [(day(1), 9), (day(2), 2), (day(2), 2), (day(3), 9), (day(4), 4)]
    assert_rows(warehouse.read(PLAYER_ADVANCED), "game_date player_id", *expected_rows)


def test_sync_rerun_skips_parsing_and_writing_until_new_file_lands(
    spark, tmp_path, warehouse
):
    def list_non_report_files() -> set[Path]:
        return data_files(warehouse.root) - data_files(warehouse.folder("reports"))

    warehouse.append(TEAM_GAMES, team_rows(spark, [{}, {}]))
    append_parquet_file(
        tmp_path, BOX_SCORE_FEED, [box_file("0001", [1]), box_file("0002", [2])]
    )
    dataset = Dataset(spark, str(tmp_path))
    sync.sync_box_scores(dataset.landings(BOX_SCORE_FEED), warehouse)

    files_before = list_non_report_files()
    # Deliberately corrupt the inputs so that reading a staged record or a landed body would fail.
    for staged_file in data_files(warehouse.folder("staging", "box_scores", "records")):
        staged_file.write_text("damaged")
    unreadable_landings = dataset.landings(BOX_SCORE_FEED).withColumn(
        "body", raise_error("body").cast("string")
    )
    assert (
        sync.sync_box_scores(unreadable_landings, warehouse)
        .actions.filter("action != 'skip'")
        .isEmpty()
    )
    assert list_non_report_files() == files_before

    append_parquet_file(tmp_path, BOX_SCORE_FEED, [box_file("0002", [2, 3], hour=1)])
    sync.sync_box_scores(dataset.landings(BOX_SCORE_FEED), warehouse)
    assert_rows(warehouse.read(PLAYER_ADVANCED), "player_id", (1,), (2,), (3,))


def test_box_score_sync_processes_only_requested_season(spark, warehouse):
    prior_season_game = {"game_date": date(2024, 1, 1)}
    warehouse.append(
        TEAM_GAMES, team_rows(spark, [prior_season_game, prior_season_game, {}])
    )
    files = [box_file("0001", [1]), box_file("0003", [3])]
    landings = make_dataframe(
        spark,
        BOX_SCORE_FEED,
        files + [landing(file["path"], "", hour=1) for file in files],
    )

    sync.sync_box_scores(landings, warehouse, [2024])
    assert_rows(warehouse.read(PLAYER_ADVANCED), "player_id", (3,))
    assert_rows(
        quarantine_reasons(warehouse, BOX_SCORE_FEED), "path", (files[1]["path"],)
    )
    sync.sync_box_scores(landings, warehouse, [2023], allow_gaps=True)
    assert_rows(warehouse.read(PLAYER_ADVANCED), "player_id", (1,), (3,))
    assert_rows(
        quarantine_reasons(warehouse, BOX_SCORE_FEED),
        "reason",
        ("malformed",),
        ("malformed",),
    )


def test_detail_sync_clears_day_only_with_allow_empty(spark, warehouse):
    warehouse.append(
        PLAYER_GAMES,
        player_rows(spark, [{"game_date": day(n)} for n in (1, 1, 2, 2, 3)]),
    )
    warehouse.append(
        PLAYER_DETAIL,
        make_dataframe(spark, PLAYER_DETAIL, [{"pts": 1}, {"pts": 2}, {"pts": 3}]),
    )
    player_fields = {
        "PLAYER_ID": 1,
        "PLAYER_NAME": "A",
        "TEAM_ID": 1,
        "TEAM_ABBREVIATION": "A",
    }
    body = {
        "PlayerGameLogs": [
            log_record(day(n), 10 * n, **player_fields) for n in (1, 1, 3, 3)
        ]
    }
    landings = make_dataframe(
        spark,
        DETAIL_FEED,
        [landing("detail/season=2024-25/season_type=regular/data-0.json", body)],
    )

    plan_df = sync.sync_player_detail(landings, warehouse)
    assert_rows(
        plan_df,
        "anchor staged loaded action",
        (2, 2, 1, "reload"),
        (2, 0, 1, "reload"),
        (1, 2, 1, "skip"),
    )
    assert_rows(warehouse.read(PLAYER_DETAIL), "pts", (10,), (10,), (2,), (3,))
    assert sync.sync_player_detail(
        landings, warehouse, [2023], allow_empty=True
    ).isEmpty()
    sync.sync_player_detail(landings, warehouse, [2024], allow_empty=True)
    assert_rows(warehouse.read(PLAYER_DETAIL), "pts", (10,), (10,), (3,))


def test_dedupe_keeps_whole_rows_and_quarantines_removed_rows(spark, warehouse):
    rows = (
        [{"pts": 9, "ast": 1}] * 2
        + [{"pts": None, "ast": 7}] * 3
        + [{"player_id": None}, {"player_id": 2}]
    )
    deduped_df = maintenance.dedupe_player_games(
        player_rows(spark, rows, game_id="1", game_date=day(1)), warehouse
    )
    assert_rows(
        deduped_df,
        "player_id pts ast copies versions",
        (1, 9, 1, 5, 2),
        (2, None, None, 1, 1),
    )
    removed_df = spark.read.parquet(
        warehouse.folder("quarantine", "player_games_repair")
    )
    assert_rows(
        removed_df, "player_id ast removed", (1, 1, 1), (1, 7, 3), (None, None, 1)
    )

    rerun_df = maintenance.dedupe_player_games(
        deduped_df, Warehouse(spark, warehouse.folder("again"))
    )
    assert_rows(rerun_df, "player_id pts copies", (1, 9, 1), (2, None, 1))


def test_dedupe_handles_duplicate_keys_above_broadcast_limit(spark, warehouse):
    rows = [
        {"player_id": player, "pts": pts}
        for player in range(1500)
        for pts in range(1 + player % 4)
    ]
    deduped_df = maintenance.dedupe_player_games(
        player_rows(spark, rows, game_id="1", game_date=day(1)), warehouse
    )
    assert_rows(
        deduped_df,
        "player_id pts copies",
        *((player, player % 4, 1 + player % 4) for player in range(1500)),
    )

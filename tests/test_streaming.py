"""Test that streaming results match batch results regardless of arrival order, restarts and replayed batches."""

from __future__ import annotations

import random
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import explode

from hoopstats.queries import streams
from hoopstats.queries.index import expected_sql
from hoopstats.schemas import PLAYER_ADVANCED, PLAYER_GAMES, TEAM_GAMES
from hoopstats.sources import storage
from hoopstats.sources.datasets import Dataset
from hoopstats.sources.feeds import BOX_SCORE_FEED, FEEDS, GAME_LOG_FEED
from hoopstats.streaming import loads
from support.compare import assert_same_rows, connect_duckdb
from support.messy import messy_rows
from support.rows import (
    assert_rows,
    box_file,
    data_files,
    day,
    append_parquet_file,
    log_file,
    log_record,
)
from support.stops import stopped_at

STREAM_INPUTS = {
    "stream_game_days": [GAME_LOG_FEED],
    "stream_box_scores": [BOX_SCORE_FEED],
    "stream_career_totals": [PLAYER_GAMES],
    "stream_current_streaks": [TEAM_GAMES],
    "stream_landing_health": FEEDS,
    "stream_game_results": [TEAM_GAMES],
    "stream_triple_double_alerts": [PLAYER_GAMES],
}
APPEND_ONLY_STREAMS = ("stream_game_results", "stream_triple_double_alerts")


def commits_a_batch(spark, location, _) -> bool:
    """Return whether ``location`` is a commit marker, which a micro-batch writes last, after its tables."""
    return "/live/" in location or "/loaded/" in location


def delete_last_checkpoint_commit(warehouse) -> None:
    """Simulate a stream failing after writing its last micro-batch but before committing it to the checkpoint."""
    last_commit = max(
        Path(warehouse.folder("streams")).glob("*/checkpoint/commits/[0-9]*"),
        key=lambda file: int(file.name),
    )
    last_commit.unlink()
    for checksum in last_commit.parent.glob(f"*{last_commit.name}*.crc"):
        checksum.unlink()


@pytest.mark.parametrize("name", STREAM_INPUTS)
def test_stream_matches_batch_after_out_of_order_input_and_restart(
    spark, tmp_path, warehouse, monkeypatch, name
):
    monkeypatch.setattr(streams, "empty_warehouse", lambda _: warehouse)
    query = getattr(streams, name)
    input_dir = tmp_path / "inputs"
    rows_by_source = messy_rows(seed=2, games=90)
    for source, rows in rows_by_source.items():
        random.Random(0).shuffle(rows)
        append_parquet_file(
            input_dir, source, rows[::2] if source in STREAM_INPUTS[name] else rows
        )
    query(spark, str(input_dir))

    for source in STREAM_INPUTS[name]:
        append_parquet_file(
            input_dir,
            source,
            rows_by_source[source][1::2] + rows_by_source[source][:20],
        )
    if name in APPEND_ONLY_STREAMS:
        query(spark, str(input_dir))
        delete_last_checkpoint_commit(warehouse)
    else:
        with stopped_at(storage, "write_text", commits_a_batch):
            query(spark, str(input_dir))

    actual = query(spark, str(input_dir)).toArrow()
    assert actual.num_rows
    assert_same_rows(
        actual, connect_duckdb(input_dir).sql(expected_sql()[name]).to_arrow_table()
    )


def test_new_snapshot_overwrites_only_affected_partitions_and_clears_dropped_dates(
    spark, tmp_path, warehouse
):
    dataset = Dataset(spark, str(tmp_path), files_per_batch=1)
    first_records = [log_record(day(1), 1), log_record(day(2), 2)]
    second_records = [log_record(day(2), 3), log_record(day(3), 4)]
    append_parquet_file(
        tmp_path,
        GAME_LOG_FEED,
        [log_file(first_records, hour=1), log_file(second_records, part=1)],
    )
    loads.stream_game_days(dataset.stream_landings(GAME_LOG_FEED), warehouse)
    unaffected_partition = (
        f"{warehouse.table_folder(PLAYER_GAMES)}/era=A2000/game_date={day(3)}"
    )
    files_before = data_files(unaffected_partition)

    append_parquet_file(
        tmp_path,
        GAME_LOG_FEED,
        [log_file([log_record(day(2), 5), log_record(day(2), "n/a")], hour=2)],
    )
    # The truncated response body is synthetic.
    append_parquet_file(
        tmp_path,
        GAME_LOG_FEED,
        [log_file([log_record(day(3), 6)], hour=0), log_file('{"League', hour=3)],
    )
    loads.stream_game_days(dataset.stream_landings(GAME_LOG_FEED), warehouse)

    assert_rows(
        warehouse.read(PLAYER_GAMES),
        "game_date pts",
        (day(2), 5),
        (day(2), 3),
        (day(3), 4),
    )
    assert data_files(unaffected_partition) == files_before
    errors_df = loads.read_stream_quarantine(warehouse, GAME_LOG_FEED).select(
        explode("errors").alias("reason")
    )
    assert_rows(errors_df, "reason", ("bad:PTS",), ("malformed",))


def test_micro_batch_skips_unaffected_dates_and_superseded_snapshots(
    spark, tmp_path, warehouse
):
    dataset = Dataset(spark, str(tmp_path))
    unrelated_files = [
        log_file([log_record(date(2020, 1, 1), 10)], "2019-20"),
        log_file([log_record(day(2), 20)], part=1),
    ]
    append_parquet_file(tmp_path, GAME_LOG_FEED, unrelated_files)
    for hour in range(5):
        append_parquet_file(
            tmp_path, GAME_LOG_FEED, [log_file([log_record(day(1), hour)], hour=hour)]
        )
        loads.stream_game_days(dataset.stream_landings(GAME_LOG_FEED), warehouse)
        # Deliberately corrupt the staged files so that reading any previously staged record fails.
        for staged_file in data_files(
            warehouse.folder("staging", "game_logs", "records")
        ):
            staged_file.write_text("damaged")
    assert_rows(warehouse.read(PLAYER_GAMES), "pts", (4,), (10,), (20,))


def test_box_score_for_unknown_game_is_quarantined_until_redelivered(
    spark, tmp_path, warehouse
):
    dataset = Dataset(spark, str(tmp_path))
    append_parquet_file(tmp_path, TEAM_GAMES, [{"game_id": "01"}])
    append_parquet_file(
        tmp_path, BOX_SCORE_FEED, [box_file("01", [1]), box_file("02", [2])]
    )
    loads.stream_box_scores(dataset.stream_landings(BOX_SCORE_FEED), warehouse, dataset)
    assert_rows(warehouse.read(PLAYER_ADVANCED), "player_id", (1,))
    assert loads.read_stream_quarantine(warehouse, BOX_SCORE_FEED).first().errors == [
        "unknown_game"
    ]

    append_parquet_file(tmp_path, TEAM_GAMES, [{"game_id": "02"}])
    append_parquet_file(
        tmp_path, BOX_SCORE_FEED, [box_file("01", [], hour=1), box_file("02", [2])]
    )
    loads.stream_box_scores(dataset.stream_landings(BOX_SCORE_FEED), warehouse, dataset)
    assert_rows(warehouse.read(PLAYER_ADVANCED), "player_id", (2,))


def test_raw_json_files_can_be_streamed(spark, tmp_path, warehouse):
    file = log_file([log_record(day(1), 7)])
    (tmp_path / file["path"]).parent.mkdir(parents=True)
    (tmp_path / file["path"]).write_text(file["body"])
    loads.stream_game_days(
        Dataset(spark, str(tmp_path)).stream_landings(GAME_LOG_FEED), warehouse
    )
    assert_rows(warehouse.read(PLAYER_GAMES), "game_id pts", ("001", 7))

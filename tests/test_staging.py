"""Test incremental staging and its batch log. Malformed response bodies are synthetic."""

from __future__ import annotations

import math
import shutil
from dataclasses import astuple

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from hoopstats.jobs.staging import stage_new_landings
from hoopstats.sources import batch_log, storage
from hoopstats.sources.batch_log import BatchLog
from hoopstats.sources.feeds import GAME_LOG_FEED, PLAYER_LOG
from hoopstats.sources.staging import Staging
from hoopstats.sources.warehouse import Warehouse
from support.rows import (
    assert_rows,
    data_files,
    day,
    make_dataframe,
    log_file,
    log_record,
    timestamp_at,
)
from support.stops import stopped_at


def make_log_file_with_points(*points: object, **file_options) -> dict:
    return log_file([log_record(day(1), pts) for pts in points], **file_options)


def run_staging(warehouse, *files, before=None) -> tuple:
    """Stage the files and return the counts of new, replaced and unchanged files and of records written."""
    landings = {GAME_LOG_FEED: make_dataframe(warehouse.spark, GAME_LOG_FEED, files)}
    return astuple(stage_new_landings(landings, warehouse, before)[GAME_LOG_FEED])


@pytest.fixture
def staging(warehouse):
    return Staging(warehouse, GAME_LOG_FEED)


def assert_staged(staging, *expected_points: int) -> None:
    assert_rows(
        staging.rows(staging.current(), PLAYER_LOG), "pts", *zip(expected_points)
    )


def test_landings_are_processed_exactly_once_including_late_arrivals(
    warehouse, staging
):
    files = [
        make_log_file_with_points(1, 1, "n/a", hour=5),
        make_log_file_with_points(2, part=1, hour=5),
        log_file("", hour=6),
        make_log_file_with_points(3, hour=9),
    ]
    assert run_staging(warehouse, *files * 2, before=timestamp_at(9)) == (2, 0, 0, 3)
    assert_staged(staging, 1, 1, 2)

    late_files = [
        make_log_file_with_points(4, part=2, hour=0),
        make_log_file_with_points(5, part=1, hour=1),
    ]
    assert run_staging(warehouse, *files, *late_files) == (1, 1, 1, 2)
    assert_staged(staging, 2, 3, 4)
    assert_rows(
        staging.quarantine().selectExpr("errors[0] AS reason"),
        "reason",
        ("bad:PTS",),
        ("malformed",),
    )

    files_before_rerun = data_files(warehouse.root)
    assert run_staging(warehouse, *files, *late_files) == (0, 0, 3, 0)
    assert data_files(warehouse.root) == files_before_rerun


def test_failed_run_commits_nothing_and_does_not_affect_next_run(warehouse, staging):
    run_staging(warehouse, make_log_file_with_points(1))
    with stopped_at(storage, "write_text"):
        run_staging(
            warehouse,
            make_log_file_with_points(2, "n/a", hour=1),
            make_log_file_with_points(7, season="2019-20"),
        )
    assert_staged(staging, 1)
    assert staging.quarantine().isEmpty()

    assert run_staging(warehouse, make_log_file_with_points(2, "n/a", hour=1)) == (
        0,
        1,
        0,
        1,
    )
    assert_staged(staging, 2)
    assert staging.quarantine().count() == 1


def test_missing_staged_records_raise_instead_of_reading_as_empty(
    spark, tmp_path, warehouse
):
    run_staging(warehouse, make_log_file_with_points(1))
    shutil.copytree(
        warehouse.root, tmp_path / "copy", ignore=shutil.ignore_patterns("records")
    )
    with pytest.raises(
        FileNotFoundError, match="lacks records that its manifest lists"
    ):
        assert_staged(Staging(Warehouse(spark, str(tmp_path / "copy")), GAME_LOG_FEED))


def test_batch_log_read_and_write_amplification_are_logarithmic(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "id bigint, value int", ["id"])
    num_batches = 20
    num_levels, seen_files, rows_written = (
        math.ceil(math.log(num_batches, batch_log.FAN_IN)),
        set(),
        0,
    )
    for batch in range(num_batches):
        log.add(
            spark.range(100 * batch, 100 * batch + 101).withColumn("value", lit(batch))
        )
        rows_written += sum(
            pq.read_metadata(file).num_rows
            for file in data_files(str(tmp_path)) - seen_files
        )
        seen_files |= data_files(str(tmp_path))
        assert len(log.read().inputFiles()) <= (batch_log.FAN_IN - 1) * num_levels
    assert rows_written <= 101 * num_batches * num_levels
    assert_rows(
        log.read(),
        "id value",
        *(
            (key, min(key // 100, num_batches - 1))
            for key in range(100 * num_batches + 1)
        ),
    )

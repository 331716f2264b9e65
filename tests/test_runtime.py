"""Test checkpoint directories, default Spark settings and parallel execution."""

from __future__ import annotations

from contextlib import ExitStack
from types import SimpleNamespace

import pytest

from hoopstats.runtime import (
    checkpointed,
    default_settings,
    run_in_parallel,
    scratch_folder,
)


def make_session_without_checkpoint_dir(master: str):
    return SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_checkpoints_are_written_to_configured_dir(spark):
    checkpointed_df = checkpointed(spark.range(5))
    assert checkpointed_df.count() == 5
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in checkpointed_df.inputFiles()
    )


def test_scratch_folder_falls_back_to_temp_dir_only_in_local_mode():
    assert "hoopstats-" in scratch_folder(
        make_session_without_checkpoint_dir("local[2]"), "work"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(make_session_without_checkpoint_dir("yarn"), "work")


def test_default_settings_persist_until_last_overlapping_context_exits(spark):
    config_key = "spark.sql.codegen.hugeMethodLimit"
    with ExitStack() as overlapping_context:
        with default_settings(spark, {config_key: "9000"}):
            overlapping_context.enter_context(
                default_settings(spark, {config_key: "9000"})
            )
        assert spark.conf.get(config_key, None) == "9000"
    assert spark.conf.get(config_key, None) is None


def test_default_settings_respect_user_config_and_are_unset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {configured_key: "3", unset_key: "3"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "3")
    assert spark.conf.get(unset_key, None) is None


def test_run_in_parallel_waits_for_all_tasks_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, lambda divisor: results.append(6 // divisor), [0, 2, 3])
    assert sorted(results) == [2, 3]

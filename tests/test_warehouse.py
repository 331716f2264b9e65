"""Test write modes for both a standalone warehouse and one layered over an export."""

from __future__ import annotations

import uuid
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit

from hoopstats.jobs.maintenance import import_tables
from hoopstats.schemas import PLAYER_GAMES, PLAYERS, TABLES
from hoopstats.sources import catalog, storage
from hoopstats.sources.datasets import Dataset
from hoopstats.sources.warehouse import LayeredWarehouse, Warehouse
from support.compare import assert_same_rows
from support.rows import (
    assert_rows,
    data_files,
    day,
    append_parquet_file,
    make_dataframe,
    collect_tuples,
    player_rows,
)
from support.stops import SimulatedFailure, stopped_at

OLD_GAME_DATE = date(1999, 11, 1)
STORED_ROWS = [
    {"game_id": "a", "game_date": OLD_GAME_DATE, "player_id": 1, "pts": 1},
    {"game_id": "b", "game_date": day(1), "player_id": 1, "pts": 2},
    {"game_id": "b", "game_date": day(1), "player_id": None, "pts": 3},
    {"game_id": "c", "game_date": day(2), "player_id": 1, "pts": 4},
]


@pytest.fixture(params=["copied", "layered"])
def stocked(request, spark, tmp_path, warehouse):
    append_parquet_file(tmp_path / "export", PLAYER_GAMES, STORED_ROWS)
    append_parquet_file(tmp_path / "export", PLAYERS, [{"person_id": 1}])
    export = Dataset(spark, str(tmp_path / "export"))
    if request.param == "layered":
        return LayeredWarehouse(spark, warehouse.root, export)
    import_tables(export, warehouse, [PLAYER_GAMES, PLAYERS])
    return warehouse


def read_sorted_points(warehouse) -> list[int]:
    return sorted(pts for (pts,) in collect_tuples(warehouse.read(PLAYER_GAMES), "pts"))


@pytest.mark.parametrize("root", ["", "/", "/data/*", "/data/{a,b}"])
def test_unsafe_root_path_is_rejected(spark, root):
    with pytest.raises(ValueError, match="one folder of its own"):
        Warehouse(spark, root)


def test_imported_tables_match_export(spark, samples, warehouse):
    export = Dataset(spark, str(samples / "sf0.001"))
    import_tables(export, warehouse)
    for table in TABLES:
        assert_same_rows(warehouse.read(table).toArrow(), export.read(table).toArrow())


def test_replace_days_overwrites_only_listed_dates_and_clears_those_without_rows(
    spark, stocked
):
    other_era_files = data_files(f"{stocked.table_folder(PLAYER_GAMES)}/era=B2000")
    updates_df = player_rows(
        spark, [{"game_date": day(1), "pts": 20}, {"game_date": day(9), "pts": 90}]
    )
    stocked.replace_days(PLAYER_GAMES, updates_df, [day(1), day(2)])
    assert read_sorted_points(stocked) == [1, 20]
    assert (
        data_files(f"{stocked.table_folder(PLAYER_GAMES)}/era=B2000") == other_era_files
    )


def test_replace_days_defaults_to_input_dates_across_eras(spark, stocked):
    stocked.replace_days(PLAYER_GAMES, player_rows(spark, []))
    changed_era_df = player_rows(
        spark, [{"game_date": OLD_GAME_DATE, "pts": 10}]
    ).withColumn("era", lit("A2000"))
    stocked.replace_days(PLAYER_GAMES, changed_era_df)
    assert_rows(
        stocked.read_with_era(PLAYER_GAMES),
        "era pts",
        *(("A2000", pts) for pts in (2, 3, 4, 10)),
    )


def test_append_preserves_existing_files_and_replace_overwrites_all_rows(
    spark, stocked
):
    files_before = data_files(stocked.root)
    stocked.append(PLAYER_GAMES, player_rows(spark, STORED_ROWS[:2]))
    assert read_sorted_points(stocked) == [1, 1, 2, 2, 3, 4]
    assert files_before < data_files(stocked.root)
    stocked.replace(PLAYER_GAMES, player_rows(spark, STORED_ROWS[-1:]))
    assert read_sorted_points(stocked) == [4]

    assert_rows(stocked.read(PLAYERS), "person_id", (1,))
    stocked.replace(PLAYERS, make_dataframe(spark, PLAYERS, []))
    assert stocked.read(PLAYERS).isEmpty()


def test_failure_after_partition_overwrite_does_not_mix_old_and_new_rows(
    spark, stocked
):
    with stopped_at(storage, "overwrite_partitions", after=True):
        stocked.replace_days(
            PLAYER_GAMES, player_rows(spark, [{"game_date": day(1), "pts": 20}])
        )
    assert read_sorted_points(stocked) == [1, 4, 20]


def test_appends_and_overwrites_of_same_partitions_apply_in_order(spark, stocked):
    stocked.replace_days(PLAYER_GAMES, player_rows(spark, []), [day(1)])
    stocked.append(PLAYER_GAMES, player_rows(spark, [{"pts": 10}, {"pts": 20}]))
    assert read_sorted_points(stocked) == [1, 4, 10, 20]
    stocked.replace_days(
        PLAYER_GAMES,
        player_rows(spark, [{"game_date": day(2), "pts": 30}]),
        [day(1), day(2)],
    )
    assert read_sorted_points(stocked) == [1, 30]


def test_merge_moves_key_to_new_date_partition(spark, stocked):
    updates_df = player_rows(
        spark,
        [{"game_id": "c", "pts": 40}, {"game_id": "new", "pts": 50}],
        game_date=day(1),
    )
    assert stocked.merge(PLAYER_GAMES, updates_df) == 1
    assert_rows(
        stocked.read(PLAYER_GAMES),
        "game_date pts",
        (OLD_GAME_DATE, 1),
        *((day(1), pts) for pts in (2, 3, 40, 50)),
    )
    assert stocked.merge(PLAYER_GAMES, updates_df) == 2
    assert read_sorted_points(stocked) == [1, 2, 3, 40, 50]


def test_merge_retry_after_partial_partition_overwrite_loses_no_rows(
    spark, stocked, monkeypatch
):
    original_overwrite = storage.overwrite_partitions

    def clear_then_fail(df, *args):
        original_overwrite(df.limit(0), *args)
        raise SimulatedFailure

    updates_df = player_rows(spark, [{"game_id": "b", "game_date": day(1), "pts": 20}])
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(storage, "overwrite_partitions", clear_then_fail)
        stocked.merge(PLAYER_GAMES, updates_df)
    stocked.merge(PLAYER_GAMES, updates_df)
    assert read_sorted_points(stocked) == [1, 3, 4, 20]


def test_merge_recovery_removes_moved_key_from_old_partition(spark, stocked):
    with stopped_at(storage, "overwrite_partitions"):
        stocked.merge(
            PLAYER_GAMES,
            player_rows(spark, [{"game_id": "c", "game_date": day(9), "pts": 40}]),
        )
    stocked.recover(PLAYER_GAMES)
    assert read_sorted_points(stocked) == [1, 2, 3, 40]


def test_replace_days_does_not_list_individual_data_files(spark, stocked, monkeypatch):
    listed_paths = []
    original_matching = storage.matching
    monkeypatch.setattr(
        storage,
        "matching",
        lambda *args: listed_paths.extend(paths := original_matching(*args)) or paths,
    )
    for _ in range(2):
        stocked.replace_days(PLAYER_GAMES, player_rows(spark, [{}]), [day(1), day(2)])
    assert listed_paths and not any("part-" in path for path in listed_paths)


def test_catalog_tables_match_warehouse_reads_after_each_write_mode(spark, stocked):
    database = f"league_{uuid.uuid4().hex}"
    updates_df = player_rows(spark, [{"pts": 10}, {"pts": 20}])
    steps = [
        (PLAYER_GAMES, lambda table: stocked.register(database, [table])),
        (PLAYER_GAMES, lambda table: stocked.append(table, updates_df)),
        (
            PLAYER_GAMES,
            lambda table: stocked.replace_days(
                table, updates_df, [day(1), OLD_GAME_DATE]
            ),
        ),
        (PLAYER_GAMES, lambda table: stocked.merge(table, updates_df)),
        (PLAYER_GAMES, lambda table: stocked.replace(table, updates_df)),
        (PLAYERS, lambda table: stocked.register(database, [table])),
        (
            PLAYERS,
            lambda table: stocked.replace(
                table, make_dataframe(spark, table, [{"person_id": 2}])
            ),
        ),
    ]
    for table, step in steps:
        step(table)
        assert_same_rows(
            spark.table(f"{database}.{table.name}").toArrow(),
            stocked.read(table).toArrow(),
        )


def test_register_rejects_table_already_registered_to_another_warehouse(
    spark, tmp_path, warehouse
):
    database = f"league_{uuid.uuid4().hex}"
    warehouse.register(database, [PLAYERS])
    with pytest.raises(FileExistsError, match="already a table over another folder"):
        Warehouse(spark, str(tmp_path / "other")).register(database, [PLAYERS])


def test_registered_tables_match_declared_schemas_and_preserve_rows(spark, warehouse):
    database = f"league_{uuid.uuid4().hex}"
    warehouse.register(database)
    assert spark.table(f"{database}.player_games").isEmpty()

    warehouse.append(PLAYER_GAMES, player_rows(spark, STORED_ROWS))
    warehouse.register(database)
    assert_rows(
        spark.table(f"{database}.player_games_b2000"),
        "game_date pts",
        (OLD_GAME_DATE, 1),
    )
    assert_same_rows(
        spark.table(f"{database}.player_games").toArrow(),
        warehouse.read(PLAYER_GAMES).toArrow(),
    )
    assert (
        spark.catalog.getTable(f"{database}.players").description == PLAYERS.description
    )

    expected = [
        (
            table.name + suffix,
            column,
            sql_type,
            column in table.required,
            column == "game_date",
        )
        for table in TABLES
        for suffix in (["_b2000", "_a2000"] if table is not PLAYERS else [""])
        for column, sql_type in table.types.items()
    ]
    metadata_df = catalog.describe_tables(spark, database)
    assert_rows(
        metadata_df, "table_name column_name data_type required is_partition", *expected
    )


def test_writes_one_file_per_date_regardless_of_input_partitioning(spark, warehouse):
    repartitioned_df = player_rows(
        spark, [{"game_date": day(n % 2)} for n in range(40)]
    ).repartition(8)
    warehouse.replace_days(PLAYER_GAMES, repartitioned_df)
    root = Path(warehouse.table_folder(PLAYER_GAMES))
    partition_dirs = sorted(
        str(file.parent.relative_to(root)) for file in data_files(str(root))
    )
    assert partition_dirs == [
        "era=A2000/game_date=2024-10-31",
        "era=A2000/game_date=2024-11-01",
    ]


def test_fact_table_write_caps_codegen_method_size_at_jit_limit(
    spark, warehouse, monkeypatch
):
    observed_limits = []
    original_save = DataFrameWriter.save

    def spy_save(*args, **options):
        observed_limits.append(int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")))
        original_save(*args, **options)

    monkeypatch.setattr(DataFrameWriter, "save", spy_save)
    warehouse.replace_days(PLAYER_GAMES, player_rows(spark, [{"pts": 1}]))
    assert observed_limits == [8000]
    assert_rows(warehouse.read(PLAYER_GAMES), "pts", (1,))

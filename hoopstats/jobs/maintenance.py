"""Ad hoc full-table jobs: import, sharding, deduplication and validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, struct

from hoopstats.operators.joins import lookup_join
from hoopstats.quality.checks import check_unique
from hoopstats.quality.landed import Landings, find_invalid_records
from hoopstats.runtime import checkpointed, run_in_parallel
from hoopstats.schemas import FACTS, PLAYER_GAMES, TABLES, Table
from hoopstats.sources.catalog import publish_table
from hoopstats.sources.datasets import TableSource
from hoopstats.sources.eras import EraShards
from hoopstats.sources.quarantine import raise_on_invalid_records
from hoopstats.sources.storage import materialize
from hoopstats.sources.warehouse import Warehouse

# Among duplicates for a player and game, keep the row that sorts highest on these columns.
_DEDUPE_ORDER = ("game_date", "pts", "min")
_MAX_BROADCAST_KEYS = 1000


def import_tables(
    source: TableSource, warehouse: Warehouse, tables: Sequence[Table] = TABLES
) -> None:
    """Overwrite the warehouse tables with full copies from ``source``, partitioned by era and day."""
    run_in_parallel(
        warehouse.spark,
        lambda table: warehouse.replace(table, source.read(table)),
        tables,
    )


def shard_by_era(
    source: TableSource, shards: EraShards, tables: Sequence[Table] = FACTS
) -> None:
    """Copy each fact table into a pair of era shards."""
    run_in_parallel(
        shards.spark, lambda table: shards.write(table, source.read(table)), tables
    )


def dedupe_player_games(
    player_games: DataFrame, warehouse: Warehouse, database: str | None = None
) -> DataFrame:
    """Deduplicate the player log, then publish and return the result as ``player_games_repaired``.

    One intact row is kept per game and non-null player id, with the key's row count in ``copies`` and its distinct
    row count in ``versions``. Each distinct dropped row is written to the ``player_games_repair`` quarantine with
    the number of copies ``removed``. The source table is not modified.
    """
    key = list(PLAYER_GAMES.key)
    columns = PLAYER_GAMES.columns
    # Find duplicates using only the key columns, so that full rows are compared only for duplicated keys.
    keyed_rows = player_games.filter("player_id IS NOT NULL")
    duplicate_keys = checkpointed(check_unique(keyed_rows, key))
    # Split off the hot keys with a broadcast join so that their rows never go through a shuffle join.
    hot_keys = broadcast(
        duplicate_keys.orderBy(desc("row_count"), *key).limit(_MAX_BROADCAST_KEYS)
    )
    skewed = lookup_join(keyed_rows, hot_keys, key, "left_semi")
    rest = lookup_join(keyed_rows, hot_keys, key, "left_anti")
    duplicate_rows = skewed.unionByName(
        lookup_join(rest, duplicate_keys, key, "left_semi")
    )
    versions = checkpointed(duplicate_rows.groupBy(*columns).count())

    row_struct = struct(
        *_DEDUPE_ORDER,
        *(name for name in columns if name not in (*key, *_DEDUPE_ORDER)),
    )
    survivors = versions.groupBy(*key).agg(
        F.max(row_struct).alias("kept"),
        F.sum("count").alias("copies"),
        count("*").alias("versions"),
    )
    unique_rows = lookup_join(rest, duplicate_keys, key, "left_anti")
    deduplicated = unique_rows.selectExpr(
        *columns, "1L AS copies", "1L AS versions"
    ).unionByName(survivors.select(*key, "kept.*", "copies", "versions"))

    num_removed = col("count") - row_struct.eqNullSafe(col("kept")).cast("int")
    dropped = (
        lookup_join(versions, survivors, key)
        .select(*columns, num_removed.alias("removed"))
        .filter("removed > 0")
    )
    null_id_rows = (
        player_games.filter("player_id IS NULL")
        .groupBy(*columns)
        .agg(count("*").alias("removed"))
    )
    dropped.unionByName(null_id_rows).write.parquet(
        warehouse.folder("quarantine", "player_games_repair"), "overwrite"
    )
    return publish_table(warehouse, "player_games_repaired", deduplicated, database)


def quarantine_records(
    landings: Landings, warehouse: Warehouse, strict: bool = False
) -> DataFrame:
    """Validate each feed's current files without loading them, then quarantine and return the invalid records.

    With ``strict``, invalid records raise ``LoadRejected`` after being written, so this can gate downstream loads.
    """
    invalid_records = materialize(
        find_invalid_records(landings), warehouse.folder("quarantine", "screening")
    )
    if strict:
        raise_on_invalid_records(invalid_records)
    return invalid_records

"""Warehouse tables stored as Parquet under one root directory, with fact tables partitioned by era and date."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, count_distinct, explode

from hoopstats.functions.labels import string_array_literal
from hoopstats.functions.seasons import ERAS, on_days, on_days_sql
from hoopstats.functions.sql import qualified_name
from hoopstats.operators.joins import lookup_join
from hoopstats.runtime import run_in_parallel
from hoopstats.schemas import TABLES, Table
from hoopstats.sources import ddl, storage
from hoopstats.sources.datasets import Dataset
from hoopstats.sources.eras import read_eras, with_era

log = logging.getLogger(__name__)

# Parquet tables do not preserve NOT NULL constraints, so required columns are recorded in this table property.
REQUIRED_PROPERTY = "hoopstats.required"
_PARTITIONS = ("era", "game_date")


def distinct_days(df: DataFrame) -> list[date]:
    """Return the distinct ``game_date`` values, sorted. Dates have low cardinality, so collecting them is safe."""
    return sorted(row.game_date for row in df.select("game_date").distinct().collect())


class DayLog:
    """A persistent, append-only log of dates."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = path

    def add(self, days: Collection[date]) -> None:
        """Append ``days`` to the log atomically."""
        date_col = explode(
            string_array_literal(day.isoformat() for day in days).cast("array<date>")
        )
        self._spark.range(1, numPartitions=1).select(
            date_col.alias("game_date")
        ).write.parquet(self._folder, "append")

    def read(self) -> DataFrame:
        """Return the logged dates as a ``game_date`` column, including duplicates."""
        return storage.read_folder(self._spark, self._folder, "game_date date")


class Warehouse:
    """Typed tables stored under ``root``, alongside the staging area, quarantine and published models.

    Write methods expect a DataFrame with the table's columns. Fact rows may include an ``era``; otherwise it is
    derived from their date. Parquet has no transactions, so a table supports only one writer at a time. All writes
    except ``append`` are idempotent and can be retried after an interruption.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        if not self.root or set(self.root) & set("*?[]{}\\"):
            raise ValueError(
                f"a warehouse root must name one folder of its own, not {root!r}"
            )

    @staticmethod
    def exists(spark: SparkSession, root: str) -> bool:
        """Return whether a job has already written to a warehouse at ``root``."""
        return bool(
            storage.matching(
                spark, f"{root}/{storage.glob_any_of(['tables', 'staging', 'history'])}"
            )
        )

    @staticmethod
    def open(spark: SparkSession, root: str, history: str | None = None) -> Warehouse:
        """Open the warehouse at ``root``, layered over the ``history`` export or the last configured one, if any."""
        warehouse = Warehouse(spark, root)
        pointer_path = warehouse.folder("history", "export")
        if history:
            storage.write_text(
                spark, pointer_path, storage.qualify_path(spark, history)
            )
        if not storage.exists(spark, pointer_path):
            return warehouse
        return LayeredWarehouse(
            spark, root, Dataset(spark, storage.read_text(spark, pointer_path))
        )

    def folder(self, *parts: str) -> str:
        """Build a path under the warehouse root."""
        return "/".join([self.root, *parts])

    def table_folder(self, table: Table) -> str:
        """Return the path of a table's data directory."""
        return self.folder("tables", table.name)

    def read(self, table: Table) -> DataFrame:
        """Read a table's schema columns across both eras. The result is empty if the table was never written."""
        if table.is_fact:
            return self.read_with_era(table).drop("era")
        return storage.read_folder(self.spark, self.table_folder(table), table.ddl)

    def read_with_era(self, table: Table) -> DataFrame:
        """Read a fact table's schema columns plus the ``era`` partition column."""
        return read_eras(self.spark, table, self.table_folder(table))

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the entire table."""
        self._write(table, df, "overwrite")
        self._update_catalog(table)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows without deduplicating or modifying existing data."""
        self._write(table, df, "append")
        self._update_catalog(table)

    def replace_days(
        self, table: Table, df: DataFrame, days: Collection[date] | None = None
    ) -> None:
        """Overwrite the partitions for ``days`` with the matching rows of ``df``, clearing those that have none.

        ``days`` defaults to the dates present in ``df``. All other partitions are left untouched.
        """
        self.recover(table)
        self._swap_days(table, df, distinct_days(df) if days is None else days)
        self._update_catalog(table)

    def rewrite_days(self, table: Table, df: DataFrame, days: Collection[date]) -> None:
        """Like :meth:`replace_days`, for data read from the target partitions after calling :meth:`recover`.

        Partition overwrites are not atomic, so an interruption could lose the only copy of the data. The rows and
        dates are first saved to a write-ahead journal, which the next write replays if this one does not finish.
        """
        with_era(df, table).write.parquet(
            self.folder("journal", table.name, "rows"), "overwrite"
        )
        self._note_in_journal(table, *map(str, days), "pending")
        self.recover(table)

    def merge(self, table: Table, updates: DataFrame) -> int:
        """Upsert ``updates``, replacing all existing rows with a matching key in any partition.

        ``updates`` must have unique, non-null keys. Only partitions that gain or lose a row are rewritten.

        Returns:
            The number of keys that already existed in the table.
        """
        self.recover(table)
        join_keys = list(table.key)
        existing = self.read_with_era(table)
        updates = with_era(updates, table)
        matched = lookup_join(
            existing.select(*join_keys, "game_date").distinct(),
            updates,
            join_keys,
            "left_semi",
        )
        matched_days, num_matched_keys = matched.agg(
            collect_set("game_date"), count_distinct(*join_keys)
        ).first()
        days = {*matched_days, *distinct_days(updates)}
        merged = lookup_join(
            existing.filter(on_days(days)), updates, join_keys, "left_anti"
        ).unionByName(updates)
        self.rewrite_days(table, merged, days)
        return num_matched_keys

    def recover(self, table: Table) -> None:
        """Replay the pending rewrite in the table's journal, if any."""
        state_path = self.folder("journal", table.name, "state")
        tokens = (
            storage.read_text(self.spark, state_path).split()
            if storage.exists(self.spark, state_path)
            else []
        )
        if tokens[-1:] == ["pending"]:
            journal_df = read_eras(
                self.spark, table, self.folder("journal", table.name, "rows")
            )
            self._swap_days(
                table, journal_df, [date.fromisoformat(day) for day in tokens[:-1]]
            )
            self._update_catalog(table)
            self._note_in_journal(table, "applied")

    def create_database(self, database: str) -> None:
        """Create a catalog database for this warehouse if it does not exist."""
        ddl.create_database(
            self.spark, qualified_name(database), self.folder("catalog")
        )

    def register(self, database: str, tables: Sequence[Table] = TABLES) -> None:
        """Register tables in a catalog database, preserving their data. Later writes keep the catalog in sync.

        A fact table is registered as one table per era, such as ``team_games_b2000``, plus a union view under the
        original table name.
        """

        def register_table(table: Table) -> None:
            self._declare(table, database)
            storage.write_text(
                self.spark, self.folder("registered", table.name, database), ""
            )

        self.create_database(database)
        run_in_parallel(self.spark, register_table, tables)

    def _update_catalog(self, table: Table) -> None:
        for marker in storage.matching(
            self.spark, self.folder("registered", table.name, "*")
        ):
            if self.spark.catalog.databaseExists(database := marker.rpartition("/")[2]):
                self._declare(table, database)

    def _declare(self, table: Table, database: str) -> None:
        if table.is_fact:
            self._declare_view(
                table, database, self._declare_files(table, database, table.name)
            )
        else:
            self._declare_files(table, database, table.name)

    def _declare_files(self, table: Table, database: str, name: str) -> list[str]:
        """Register a table's directory as ``name`` (suffixed per era for facts) and return the qualified names."""
        path = self.table_folder(table)
        properties = {REQUIRED_PROPERTY: ",".join(table.required)}
        locations = (
            {f"{name}_{era.lower()}": f"{path}/era={era}" for era in ERAS}
            if table.is_fact
            else {name: path}
        )
        partition_cols = ["game_date"] if table.is_fact else []
        for table_name, location in locations.items():
            storage.make_folder(self.spark, location)
            ddl.create_table(
                self.spark,
                qualified_name(database, table_name),
                table.ddl,
                location,
                table.description,
                partition_cols,
                properties,
            )
        return [qualified_name(database, table_name) for table_name in locations]

    def _declare_view(
        self, table: Table, database: str, sources: Sequence[str]
    ) -> None:
        query = " UNION ALL ".join(
            f"SELECT {', '.join(table.columns)} FROM {source}" for source in sources
        )
        ddl.create_view(
            self.spark, qualified_name(database, table.name), query, table.description
        )

    def _note_in_journal(self, table: Table, *tokens: str) -> None:
        storage.write_text(
            self.spark, self.folder("journal", table.name, "state"), "\n".join(tokens)
        )

    def _write(self, table: Table, df: DataFrame, mode: str) -> None:
        self.recover(table)
        path = self.table_folder(table)
        if table.is_fact:
            rebalanced = storage.rebalance_by(with_era(df, table), *_PARTITIONS)
            storage.write_partitions(
                rebalanced, path, _PARTITIONS, mode, partitionOverwriteMode="static"
            )
        else:
            df.selectExpr(*table.columns).write.parquet(path, mode)

    def _swap_days(self, table: Table, df: DataFrame, days: Collection[date]) -> None:
        if days:
            rebalanced = storage.rebalance_by(
                with_era(df, table).filter(on_days(days)), *_PARTITIONS
            )
            partition_glob = f"era=*/game_date={storage.glob_any_of(days)}"
            storage.overwrite_partitions(
                rebalanced, self.table_folder(table), _PARTITIONS, partition_glob
            )
        log.info("%s: %d days replaced", table.name, len(days))


class LayeredWarehouse(Warehouse):
    """A warehouse that overlays a read-only historical export without copying its tables.

    Date partitions under ``root`` take precedence, and all other dates fall back to the export. This lets daily jobs
    start on a history of any size without a backfill. Rows appended to an exported date are stored separately so
    that they do not shadow the exported rows.
    """

    def __init__(self, spark: SparkSession, root: str, history: Dataset):
        super().__init__(spark, root)
        self._history = history
        self._additions = Warehouse(spark, self.folder("history", "appended"))

    def read(self, table: Table) -> DataFrame:
        df = super().read(table)
        return (
            df
            if table.is_fact or self._is_replaced(table)
            else df.unionByName(self._history.read(table))
        )

    def read_with_era(self, table: Table) -> DataFrame:
        overlay_df = super().read_with_era(table)
        if self._is_replaced(table):
            return overlay_df
        base_df = with_era(self._history.read(table), table).unionByName(
            self._additions.read_with_era(table)
        )
        return overlay_df.unionByName(base_df.filter(~on_days(self._own_days(table))))

    def _declare(self, table: Table, database: str) -> None:
        """Register the table's layers and their union view. Unused layers are omitted, as every write recreates it."""
        overlay_days = self._own_days(table)
        is_replaced = self._is_replaced(table)
        sources = []
        if overlay_days or is_replaced or not table.is_fact:
            sources += self._declare_files(
                table, database, table.name if table.is_fact else f"{table.name}_loaded"
            )
        if not is_replaced:
            # Read the export to fail fast if it is missing; a catalog table would just appear empty.
            self._history.read(table)
            base_tables = [qualified_name(database, f"{table.name}_exported")]
            ddl.create_table(
                self.spark,
                base_tables[0],
                table.ddl,
                self._history.location(table),
                table.description,
            )
            if storage.exists(self.spark, self._additions.table_folder(table)):
                base_tables += self._additions._declare_files(
                    table, database, f"{table.name}_appended"
                )
            sources += [
                f"{name} WHERE NOT {on_days_sql(overlay_days)}" for name in base_tables
            ]
        self._declare_view(table, database, sources)

    def _write(self, table: Table, df: DataFrame, mode: str) -> None:
        if mode == "append" and table.is_fact and not self._is_replaced(table):
            self.recover(table)
            overlay_days = self._own_days(table)
            self._additions.append(table, df.filter(~on_days(overlay_days)))
            df = df.filter(on_days(overlay_days))
        super()._write(table, df, mode)
        if mode == "overwrite":
            storage.write_text(self.spark, self._replaced_marker(table), "replaced")

    def _swap_days(self, table: Table, df: DataFrame, days: Collection[date]) -> None:
        super()._swap_days(table, df, days)
        for day in set(days) - self._own_days(table):
            # An empty partition still needs a directory to shadow the export. Either era works.
            storage.make_folder(
                self.spark, f"{self.table_folder(table)}/era={ERAS[-1]}/game_date={day}"
            )

    def _own_days(self, table: Table) -> set[date]:
        partition_paths = storage.matching(
            self.spark, f"{self.table_folder(table)}/era=*/game_date=*"
        )
        return {date.fromisoformat(path.rpartition("=")[2]) for path in partition_paths}

    def _replaced_marker(self, table: Table) -> str:
        return self.folder("history", "replaced", table.name)

    def _is_replaced(self, table: Table) -> bool:
        return storage.exists(self.spark, self._replaced_marker(table))

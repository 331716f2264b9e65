"""Era shards: each fact table is partitioned into ``era=B2000`` and ``era=A2000`` and read back as one table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hoopstats.functions.seasons import era_of_day, era_of_year, season_start_from_label
from hoopstats.schemas import Table
from hoopstats.sources.storage import read_folder


def with_era(df: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns plus ``era``, deriving it from ``game_date`` if the column is missing."""
    if "era" not in df.columns:
        df = df.withColumn("era", era_of_day("game_date", table.era_by))
    return df.selectExpr(*table.columns, "era")


def with_snapshot_era(records: DataFrame) -> DataFrame:
    """Set ``era`` on game-log records from their snapshot's ``season``, regardless of game date."""
    return records.withColumn("era", era_of_year(season_start_from_label("season")))


def read_eras(spark: SparkSession, table: Table, folder: str) -> DataFrame:
    """Read both shards as one table with ``era``. Filters on era or a date partition column prune partitions."""
    return read_folder(spark, folder, f"{table.ddl}, era string")


@dataclass(frozen=True)
class EraShards:
    """Fact tables under ``root``, partitioned by era but not by date. Suited to copies used only for full scans."""

    spark: SparkSession
    root: str

    def write(self, table: Table, df: DataFrame) -> None:
        """Overwrite both shards of a fact table."""
        writer = with_era(df, table).write.option("partitionOverwriteMode", "static")
        writer.parquet(f"{self.root}/{table.name}", "overwrite", "era")

    def read_with_era(self, table: Table) -> DataFrame:
        """Read a fact table's declared columns plus the ``era`` partition column."""
        return read_eras(self.spark, table, f"{self.root}/{table.name}")

    def read(self, table: Table) -> DataFrame:
        """Read a fact table's declared columns across both eras."""
        return self.read_with_era(table).drop("era")

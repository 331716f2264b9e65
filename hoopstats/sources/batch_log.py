"""A log-structured Parquet table that compacts incremental batches to avoid accumulating small files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hoopstats.operators.joins import lookup_join
from hoopstats.operators.ranking import greatest_per_key
from hoopstats.sources import storage

# Number of folders at one level that are compacted into a single folder at the next level.
FAN_IN = 4


class BatchLog:
    """A log of numbered, atomically committed batches. An interrupted write is never visible to readers.

    Compaction is tiered: every ``FAN_IN``-th batch merges level 0, every ``FAN_IN ** 2``-th also level 1, and so
    on. After ``n`` batches a read opens about ``log n`` folders, and a row has been rewritten about ``log n`` times.

    Args:
        keys: Upsert key columns. If given, a row supersedes earlier rows with the same key.
        clustered_by: Columns to cluster the data by, so that a filter on them skips most of the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        ddl: str,
        keys: Sequence[str] = (),
        clustered_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._folder = folder
        self._ddl = f"{ddl}, batch bigint"
        self._keys = keys
        self._clustered_by = clustered_by

    def last_batch(self) -> int:
        """Return the last committed batch ID, or 0 if there is none. IDs start at 1."""
        markers = storage.matching(self._spark, f"{self._folder}/*/_batch_*")
        return max((int(marker.rpartition("_")[2]) for marker in markers), default=0)

    def history(self) -> DataFrame:
        """Return all committed rows with their ``batch``, including superseded rows not yet removed by compaction.

        Folders are reused, so the DataFrame stays valid through the next batch, but not the one after it.
        """
        return self._stored(_batch_folders(self.last_batch()))

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return :meth:`history` without superseded rows, optionally filtered to the keys present in ``among``."""
        history_df = self.history()
        return self._latest(
            history_df
            if among is None
            else lookup_join(history_df, among, self._keys, "left_semi")
        )

    def add(self, df: DataFrame) -> None:
        """Write and commit a batch. If it has duplicate keys, an arbitrary row is kept for each."""
        self.prepare(df)
        self.commit()

    def prepare(self, df: DataFrame) -> None:
        """Write the next batch without committing it, overwriting any earlier attempt."""
        batch_id = self.last_batch() + 1
        output_folder, *retained_folders = _batch_folders(batch_id)
        to_compact_df = self._stored(
            [
                name
                for name in _batch_folders(batch_id - 1)
                if name not in retained_folders
            ]
        )
        merged_df = self._latest(
            to_compact_df.unionByName(df.withColumn("batch", lit(batch_id)))
        )
        merged_df = storage.rebalance_by(merged_df, *self._clustered_by)
        if self._clustered_by:
            merged_df = merged_df.sortWithinPartitions(*self._clustered_by)
        merged_df.write.parquet(f"{self._folder}/{output_folder}", "overwrite")

    def commit(self) -> None:
        """Commit the prepared batch by writing its marker file."""
        batch_id = self.last_batch() + 1
        storage.write_text(
            self._spark,
            f"{self._folder}/{_batch_folders(batch_id)[0]}/_batch_{batch_id}",
            "",
        )

    def _stored(self, folder_names: Sequence[str]) -> DataFrame:
        if not folder_names:
            return storage.empty_dataframe(self._spark, self._ddl)
        return self._spark.read.schema(self._ddl).parquet(
            *(f"{self._folder}/{name}" for name in folder_names)
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        return greatest_per_key(df, self._keys, ["batch"]) if self._keys else df


def _batch_folders(batch_id: int) -> list[str]:
    """List the active folders as of a batch, newest first. Each base-``FAN_IN`` digit of its ID is a level's folder count."""
    folder_names, level = [], 0
    while batch_id:
        batch_id, digit = divmod(batch_id, FAN_IN)
        folder_names += [f"level{level}-{slot}" for slot in range(digit, 0, -1)]
        level += 1
    return folder_names

"""Tables that streaming queries update incrementally by writing only changed rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hoopstats.sources.batch_log import BatchLog
from hoopstats.sources.warehouse import Warehouse
from hoopstats.streaming.runner import run_stream


class LiveTable:
    """A merge-on-read Parquet table at ``live/<name>``. Each key resolves to the row with the highest ``batch``.

    Updates are append-only and idempotent. Superseded rows are removed by periodic compaction; see
    :class:`BatchLog`.
    """

    def __init__(self, warehouse: Warehouse, name: str, ddl: str, keys: Sequence[str]):
        self._warehouse = warehouse
        self._name = name
        self._log = BatchLog(warehouse.spark, warehouse.folder("live", name), ddl, keys)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._log.read().drop("batch")

    def update(self, updates: DataFrame) -> None:
        """Upsert ``updates``, which must have unique keys."""
        self._log.add(updates)

    def follow(self, aggregate: DataFrame, interval: str | None = None) -> DataFrame:
        """Keep the table in sync with a streaming aggregation on the same keys, and return its contents."""
        writer = aggregate.writeStream.outputMode("update").foreachBatch(
            lambda batch, _: self.update(batch)
        )
        run_stream(writer, self._warehouse, self._name, interval)
        return self.read()

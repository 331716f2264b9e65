"""Helpers for running checkpointed streaming queries and deduplicating streams."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from hoopstats.runtime import default_settings, is_local_mode, register_pickle_by_value
from hoopstats.sources.warehouse import Warehouse

register_pickle_by_value(__name__)

# Rows may arrive years late, so there is no watermark to evict state. RocksDB keeps it on disk instead of on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_stream(
    writer: DataStreamWriter,
    warehouse: Warehouse,
    name: str,
    interval: str | None = None,
) -> None:
    """Run a streaming query, resuming from its checkpoint in the warehouse.

    By default, the query processes all available data and stops. Given a trigger ``interval``, such as
    ``"1 minute"``, it polls for new files until interrupted.
    """
    spark = warehouse.spark
    settings = dict(_STATE_SETTINGS)
    if is_local_mode(spark):
        # Each shuffle partition has its own state stores, and Spark's default partition count is sized for a cluster.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with default_settings(spark, settings):
        query = writer.option(
            "checkpointLocation", warehouse.folder("streams", name, "checkpoint")
        ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = pa.Table.from_batches([batch]).group_by(
            batch.schema.names, use_threads=False
        )
        yield from groups.aggregate([]).to_batches()


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting the first occurrence of each row.

    Streaming deduplication has no map-side combine, so all duplicates of a row would be shuffled to one task. To
    limit that skew, each Arrow batch is deduplicated before the shuffle.
    """
    return stream.mapInArrow(
        _deduplicate_within_batches, stream.schema
    ).dropDuplicates()


def append_to_table(
    stream: DataFrame, warehouse: Warehouse, name: str, interval: str | None = None
) -> DataFrame:
    """Append a stream to the ``live/<name>`` table with exactly-once semantics, and return that table."""
    path = warehouse.folder("live", name)
    run_stream(
        stream.writeStream.format("parquet").option("path", path),
        warehouse,
        name,
        interval,
    )
    return warehouse.spark.read.schema(stream.schema).parquet(path)

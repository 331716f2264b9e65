"""Lookup tables built by Spark tasks and memory-mapped from each executor's local disk.

Unlike a broadcast variable, a memory-mapped file is shared by all Python workers on an executor, and only the pages
in use take up memory. If an executor is lost, its replacement fetches the files from shared scratch space.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod

from hoopstats.llm.frames import apply_per_group, total_bytes
from hoopstats.runtime import checkpointed, scratch_folder
from hoopstats.sources.storage import write_bytes

MAX_MAPPED_BYTES = 8 << 30


@dataclass(frozen=True)
class MappedTable:
    """An Arrow file that is registered with the Spark application that built it."""

    name: str

    def open(self) -> pa.RecordBatch:
        """Memory-map the file and return its contents as a zero-copy record batch."""
        return pa.ipc.open_file(pa.memory_map(SparkFiles.get(self.name))).get_batch(0)


def build_mapped_tables(
    df: DataFrame,
    key_hash: Column,
    n_shards: int,
    build_table: Callable[[pa.Table], pa.Table],
    max_bytes: int,
) -> dict[int, MappedTable]:
    """Partition rows by ``key_hash`` modulo ``n_shards`` and call ``build_table`` on each non-empty shard.

    Raises:
        ValueError: If the tables would use more than ``max_bytes`` of disk on each executor.
    """

    def serialize_shard(shard: pa.Table) -> pa.Table:
        table = build_table(shard.drop_columns("shard").combine_chunks())
        sink = pa.BufferOutputStream()
        with pa.ipc.new_file(sink, table.schema) as writer:
            writer.write_table(table.combine_chunks())
        return pa.table(
            {"shard": shard["shard"][:1], "content": [sink.getvalue().to_pybytes()]}
        )

    spark = df.sparkSession
    sharded_df = df.withColumn("shard", pmod(key_hash, lit(n_shards))).repartition(
        n_shards, "shard"
    )
    files_df = checkpointed(
        apply_per_group(
            serialize_shard, "shard long, content binary", ["shard"], sharded_df
        )
    )
    if (size := total_bytes(files_df, "content")) > max_bytes:
        raise ValueError(
            f"The index would take {size} bytes on every executor; max_bytes is {max_bytes}"
        )

    folder = scratch_folder(spark, "mapped")
    tables = {}
    for shard, content in files_df.toLocalIterator():
        tables[shard] = MappedTable(f"{uuid.uuid4().hex}.arrow")
        write_bytes(spark, f"{folder}/{tables[shard].name}", content)
        spark.sparkContext.addFile(f"{folder}/{tables[shard].name}")
    return tables

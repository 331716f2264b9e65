"""Exact substring deduplication across a corpus, with a count-min sketch as a prefilter.

Documents are hash-partitioned into blocks of a few megabytes. That is the only shuffle of text; three passes read it.

1. Each block counts its windows in a count-min sketch. The sketch width scales with the corpus size to keep the
   error rate constant, so the sketch is sharded and never materialized in one place: blocks send their nonzero
   counters to the shards, and each shard sums them and returns the merged counters.
2. The merged sketch never underestimates, so a window with an estimate below 2 is unique. Only the remaining
   candidates are grouped, by the 128-bit digest of their words, to find all but the first occurrence. A block sends
   each distinct window once, so even a very frequent passage costs only one entry per block.
3. Each block removes the words covered by its duplicate windows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from hoopstats.llm.arrays import (
    ShardPartitioner,
    coverage_mask,
    pack,
    segment_sums,
    mix64,
    unpack,
)
from hoopstats.llm.frames import (
    block_count,
    column,
    columns_except,
    apply_per_group,
    total_bytes,
)
from hoopstats.llm.words import SPANS, Words

# Counters saturate at this value: it only matters whether a window repeats, not how often.
_REPEATED = 2
_ROLLING_BASE = 0x9E3779B97F4A7C15
_TIE_BITS = 31
_ROUTING_DDL = "block long, shard long"
_RESULT_DDL = f"n_words long, n_removed long, spans {SPANS}"


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 20,
    key: str = "doc_id",
    text: str = "text",
    sketch_depth: int = 2,
    counters_per_byte: float = 1.0,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also occurs earlier in the corpus.

    Occurrences are ordered by the document's integer ``key``, then by start position. Windows are matched against the
    original input, before any removal. Words are split on ASCII whitespace and compared without normalization.

    The sketch has ``sketch_depth`` rows of ``counters_per_byte`` counters per byte of the corpus; the defaults give a
    false positive rate of about 2% on prose. A task needs roughly fifty times the block size in memory, and a larger
    ``block_bytes`` makes the shuffles more compact. These settings affect performance, not the result. The probability
    of any digest collision in a 100 TB corpus is about 1e-12.

    Texts that are null, empty or shorter than a window are returned unchanged. Each text is processed in one task,
    regardless of length. Ties on the key are broken by a hash of the text, and a duplicate row counts as a later
    occurrence. Null keys sort last. Empty input produces empty output. Other columns pass through, unless they share a
    name with an output column.

    Returns:
        Every row, with deduplicated ``text``, the original ``n_words``, ``n_removed``, and the removed word ``spans``.
    """
    if min(window, sketch_depth, block_bytes) < 1:
        raise ValueError("window, sketch_depth and block_bytes must be at least 1")
    corpus_bytes = total_bytes(docs, text)
    n_blocks = block_count(docs, corpus_bytes, block_bytes)
    tasks = _DedupTasks(
        window,
        n_blocks,
        sketch_depth,
        max(1, math.ceil(corpus_bytes * counters_per_byte)),
    )
    stats_schema = StructType.fromDDL(_RESULT_DDL)

    # Blocks are ranges of the tiebreaker hash, so the order of tied rows does not depend on the number of blocks.
    tiebreaker = shiftrightunsigned(xxhash64(column(key), column(text)), 64 - _TIE_BITS)
    blocks = docs.select(
        shiftright(tiebreaker * n_blocks, _TIE_BITS).alias("block"),
        tiebreaker.alias("tie"),
        coalesce(column(key).cast("long"), lit(2**63 - 1)).alias("id"),
        column(text).cast("string").alias("text"),
        struct(*columns_except(docs, [text, *stats_schema.names])).alias("others"),
    )
    sketches = apply_per_group(
        tasks.sketch,
        f"{_ROUTING_DDL}, cells binary, counters binary",
        ["block"],
        blocks,
    )
    merged = apply_per_group(
        tasks.merge_sketches, f"{_ROUTING_DDL}, counters binary", ["shard"], sketches
    )
    candidate_schema = (
        f"{_ROUTING_DDL}, high binary, low binary, id binary, start binary"
    )
    candidates = apply_per_group(
        tasks.suspects, candidate_schema, ["block"], blocks, merged
    )
    duplicates = apply_per_group(
        tasks.later_occurrences, "block long, start binary", ["shard"], candidates
    )
    output_schema = StructType(
        [blocks.schema["others"], blocks.schema["text"], *stats_schema]
    )
    deduplicated = apply_per_group(
        tasks.cut, output_schema, ["block"], blocks, duplicates
    )
    flattened = deduplicated.select(
        "others.*", col("text").alias(text), *stats_schema.names
    )
    return flattened.select(
        *columns_except(docs, stats_schema.names), *stats_schema.names
    )


@dataclass(frozen=True)
class _DedupTasks:
    """Executor-side deduplication steps. The shard count equals the block count, so both stay bounded in size."""

    window: int
    n_blocks: int
    depth: int
    width: int

    @property
    def shard_width(self) -> int:
        return math.ceil(self.depth * self.width / self.n_blocks)

    def sketch(self, rows: pa.Table) -> pa.Table:
        """Build a block's local sketch: its nonzero cells and their counters, partitioned by shard."""
        block = _Block(rows)
        cells, counters = np.unique(self._cells(block.words), return_counts=True)
        partitioner = ShardPartitioner(cells // self.shard_width)
        packed = {
            "cells": partitioner.pack(cells, ascending=True),
            "counters": partitioner.pack(np.minimum(counters, _REPEATED)),
        }
        return pa.table(
            {
                "block": partitioner.each(block.number),
                "shard": partitioner.shards,
                **packed,
            }
        )

    def merge_sketches(self, sketches: pa.Table) -> pa.Table:
        """Sum one shard across all sketches, and return the merged counters for the cells each block sent."""
        cells, bounds = unpack(sketches["cells"], ascending=True)
        cells = (cells % self.shard_width).view(np.int64)
        merged = np.zeros(self.shard_width, np.uint32)
        np.add.at(merged, cells, unpack(sketches["counters"])[0].astype(np.uint32))
        sums = pack(np.minimum(merged[cells], _REPEATED), bounds)
        return pa.table(
            {"block": sketches["block"], "shard": sketches["shard"], "counters": sums}
        )

    def suspects(self, rows: pa.Table, merged_counters: pa.Table) -> pa.Table:
        """Return a block's candidate duplicate windows according to the merged sketch, sharded by digest.

        Repeats within the block are already confirmed duplicates, so they go to a dedicated per-block shard instead.
        """
        block = _Block(rows)
        starts = block.words.window_starts(self.window)[
            self._estimated_repeated(block.words, merged_counters)
        ]
        phrases = block.words.phrases(starts, starts + self.window)
        high, low = (
            np.fromiter(map(xxhash.xxh3_128_digest, phrases), "S16")
            .view(np.uint64)
            .reshape(-1, 2)
            .T
        )
        ids = block.ids[np.searchsorted(block.words.bounds, starts, side="right") - 1]
        is_local_duplicate = _duplicate_mask(high, low, ids)
        partitioner = ShardPartitioner(
            np.where(
                is_local_duplicate, self.n_blocks + block.number, high % self.n_blocks
            )
        )
        dedup_columns = {"high": high, "low": low, "id": ids}
        return pa.table(
            {
                "block": partitioner.each(block.number),
                "shard": partitioner.shards,
                **{
                    name: partitioner.pack(np.where(is_local_duplicate, 0, values))
                    for name, values in dedup_columns.items()
                },
                "start": partitioner.pack(starts, ascending=True),
            }
        )

    def later_occurrences(self, candidates: pa.Table) -> pa.Table:
        """Group a shard's windows by digest, and return the starts of all but the first occurrence, per block."""
        if candidates["shard"][0].as_py() >= self.n_blocks:
            return candidates.select(["block", "start"])
        candidates = candidates.sort_by("block")
        high, low, ids = (unpack(candidates[name])[0] for name in ("high", "low", "id"))
        starts, bounds = unpack(candidates["start"], ascending=True)
        is_duplicate = _duplicate_mask(high, low, ids.view(np.int64))
        partitioner = ShardPartitioner(
            np.repeat(candidates["block"].to_numpy(), np.diff(bounds))[is_duplicate]
        )
        return pa.table(
            {
                "block": partitioner.shards,
                "start": partitioner.pack(starts[is_duplicate], ascending=True),
            }
        )

    def cut(self, rows: pa.Table, duplicates: pa.Table) -> pa.Table:
        """Remove the words covered by duplicate windows from a block's rows."""
        block = _Block(rows)
        starts = unpack(duplicates["start"], ascending=True)[0].view(np.int64)
        removed = coverage_mask(len(block.words), starts, starts + self.window)
        texts, spans = block.words.cut(removed)
        counts = {
            "n_words": block.words.counts,
            "n_removed": segment_sums(removed, block.words.bounds),
        }
        return pa.table(
            {"others": block.rows["others"], "text": texts, **counts, "spans": spans}
        )

    def _cells(self, words: Words) -> np.ndarray:
        """Return each window's cell in every sketch row, as an index into the flattened sketch."""
        hashes = words.hashes()
        rolling_hashes = np.zeros(max(len(hashes) - self.window + 1, 0), np.uint64)
        for offset in range(self.window):
            rolling_hashes *= _ROLLING_BASE
            rolling_hashes += hashes[offset : offset + len(rolling_hashes)]
        rolling_hashes = rolling_hashes[words.window_starts(self.window)]
        return np.stack(
            [
                mix64(rolling_hashes + row) % self.width + row * self.width
                for row in range(self.depth)
            ]
        )

    def _estimated_repeated(
        self, words: Words, merged_counters: pa.Table
    ) -> np.ndarray:
        """Return a mask of the windows whose merged counter is at least 2 in every sketch row."""
        cells = self._cells(words)
        unique_cells, _ = np.unique(cells, return_counts=True)
        repeated = unique_cells[
            ShardPartitioner(unique_cells // self.shard_width).gather(
                merged_counters, "counters"
            )
            >= _REPEATED
        ]
        is_repeated = pc.is_in(cells.ravel(), pa.array(repeated)).to_numpy(
            zero_copy_only=False
        )
        return is_repeated.reshape(cells.shape).all(axis=0)


class _Block:
    """A block's rows in deterministic order, so word positions are stable across passes and task retries."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by(
            [(name, "ascending") for name in ("id", "tie", "text")]
        )
        self.number = rows["block"][0].as_py()
        self.ids = self.rows["id"].to_numpy()
        self.words = Words(self.rows["text"].combine_chunks())


def _duplicate_mask(high: np.ndarray, low: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Flag all but the first window for each (``high``, ``low``) digest, ordering by id and then input position."""
    order = np.lexsort((ids, low, high))
    is_duplicate = np.zeros(len(order), bool)
    is_duplicate[order[1:]] = (np.diff(high[order]) == 0) & (np.diff(low[order]) == 0)
    return is_duplicate

"""Near-duplicate detection using SimHash fingerprints.

If two fingerprints within Hamming distance ``d`` are split into any number of bit blocks, at most ``d`` blocks differ.
Distinct fingerprints are therefore bucketed on every combination of all but ``d`` blocks, and the Hamming distance is
verified within each bucket. A larger corpus uses more blocks, and so longer join keys: with ``d = 4``, there are 5
one-block keys for up to a million fingerprints, and 35 three-block keys for thirty billion.

The same pigeonhole argument applies within a bucket. A skewed bucket, caused by a text with very many variants, is
split recursively on ``d + 1`` blocks of the bits that vary among its members, until all buckets fit the size limit.
This preserves connectivity, and each bucket emits at most one edge per member rather than all matching pairs.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    lit,
    size,
    sort_array,
    struct,
    xxhash64,
)

from hoopstats.llm.arrays import concat_ranges
from hoopstats.llm.components import connected_components
from hoopstats.llm.frames import column, apply_in_slices, with_struct_fields
from hoopstats.llm.words import Words
from hoopstats.operators.joins import lookup_join, union_all
from hoopstats.operators.ranking import greatest_per_key
from hoopstats.runtime import checkpointed

SEED = 42


def with_fingerprints(
    docs: DataFrame, shingle: int = 4, text: str = "text"
) -> DataFrame:
    """Add each text's 64-bit SimHash as the long column ``fingerprint``.

    ASCII letters are lowercased, and each shingle of ``shingle`` words is hashed with XXH64. A bit is set if it is set
    in more than half of the hashes, duplicates included, so a tie gives 0. A text with fewer than ``shingle`` words is
    treated as one shingle. A null or empty text has fingerprint 0.
    """
    if shingle < 1:
        raise ValueError("shingle must be at least 1")
    return with_struct_fields(
        docs,
        apply_in_slices(
            functools.partial(_compute_fingerprints, shingle),
            "fingerprint long",
            column(text),
        ),
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle: int = 4,
    max_distance: int = 4,
    key: str = "doc_id",
    text: str = "text",
    bucket_size: int = 512,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Texts are never truncated. Texts with no words share fingerprint 0 and are matched like any others. Duplicate
    rows and keys are preserved. A group's id is null only if all of its keys are null. Empty input produces empty
    output. Other columns are ignored, regardless of their names.

    Returns:
        One row per input row, with ``key``, ``fingerprint`` and ``component_id``, the minimum key in its group.
    """
    texts = docs.select(column(key).alias("id"), column(text).alias("text"))
    fingerprints = checkpointed(
        with_fingerprints(texts, shingle).select("id", "fingerprint")
    )
    distinct = checkpointed(
        fingerprints.groupBy("fingerprint").agg(F.min("id").alias("id"))
    )
    roots = connected_components(
        near_duplicate_edges(distinct, max_distance, bucket_size)
    ).withColumnRenamed("node", "fingerprint")
    with_roots = lookup_join(distinct, roots, ["fingerprint"]).withColumn(
        "root", coalesce("root", "fingerprint")
    )
    components = lookup_join(
        with_roots,
        with_roots.groupBy("root").agg(F.min("id").alias("component_id")),
        ["root"],
    )
    members = lookup_join(
        fingerprints, components.select("fingerprint", "component_id"), ["fingerprint"]
    )
    return members.select(col("id").alias(key), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle: int = 4,
    max_distance: int = 4,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate documents, keeping the row with the minimum key in each group from ``near_duplicate_groups``.

    Exactly one row is kept per group. Null keys sort last, and ties on the key are broken by a hash of the text.
    All texts with no words form one group. Columns are unchanged, and empty input produces empty output.
    """
    row_id = struct(
        column(key).isNull(), column(key).alias("key"), xxhash64(column(text))
    )
    # Checkpointed ids have nullable fields. Match that on both sides, or the join shuffles the texts again.
    row_id = row_id.cast(docs.select(row_id).schema.toNullable()[0].dataType).alias(
        "id"
    )
    groups = near_duplicate_groups(
        docs.select(row_id, column(text).alias("text")), shingle, max_distance, "id"
    )
    canonical_ids = groups.filter("id = component_id").select("id").distinct()
    # Duplicate rows are reduced before the shuffle, and the join reuses its partitioning, so texts shuffle only once.
    deduplicated = greatest_per_key(
        docs.select(row_id, struct("*").alias("row")), ["id"], ["id"]
    )
    return deduplicated.join(canonical_ids, "id").select("row.*")


def near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, bucket_size: int = 512
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect near duplicates among distinct ``fingerprint`` values.

    The edges give the same connected components as all pairs within ``max_distance`` would. ``bucket_size`` limits
    how many fingerprints are compared pairwise and does not affect the components.
    """
    if max_distance < 0 or bucket_size < 2**max_distance:
        raise ValueError(
            "max_distance must not be negative, and bucket_size must be at least 2 ** max_distance"
        )
    n_blocks = max_distance + 1
    signed_masks = lit(
        np.array(
            _key_masks(fingerprints.count(), max_distance, bucket_size), np.uint64
        ).view(np.int64)
    )
    to_split = fingerprints.select(
        "fingerprint", lit(0).alias("bucket"), signed_masks.alias("masks")
    )
    bucket_aggs = expr("count(*) AS size"), expr(
        "bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"
    )
    small_buckets = []
    while True:
        blocks = to_split.select(
            "fingerprint", "bucket", explode("masks").alias("mask")
        )
        members = blocks.select(
            "fingerprint", expr("xxhash64(bucket, mask, fingerprint & mask) AS bucket")
        )
        oversized = (
            members.groupBy("bucket")
            .agg(*bucket_aggs)
            .filter(col("size") > bucket_size)
        )
        oversized_masks = checkpointed(
            oversized.select(
                "bucket", _block_masks(col("varying"), n_blocks).alias("masks")
            )
        )
        small_buckets.append(
            lookup_join(members, oversized_masks, ["bucket"], "left_anti")
        )
        if oversized_masks.isEmpty():
            break
        to_split = checkpointed(
            lookup_join(members, oversized_masks, ["bucket"], "inner")
        )
    buckets = (
        union_all(small_buckets)
        .groupBy("bucket")
        .agg(sort_array(collect_list("fingerprint")).alias("members"))
    )
    candidate_buckets = buckets.filter(size("members") > 1).select("members")
    return candidate_buckets.mapInArrow(
        functools.partial(_spanning_edges, max_distance), "a long, b long"
    )


def _key_masks(n_fingerprints: int, max_distance: int, bucket_size: int) -> list[int]:
    """Return the join key bitmasks, using the fewest blocks that keep buckets at most half full for uniform data."""
    for n_blocks in range(max_distance + 1, 65):
        if (
            n_fingerprints >> (64 * (n_blocks - max_distance) // n_blocks)
            <= bucket_size // 2
        ):
            break
    blocks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    return list(map(sum, itertools.combinations(blocks, n_blocks - max_distance)))


def _block_masks(varying_bits: Column, n_blocks: int) -> Column:
    """Distribute the set bits of ``varying_bits`` round-robin across ``n_blocks`` masks."""
    all_bits = expr("transform(sequence(0, 63), place -> shiftleft(1L, place))")
    return aggregate(
        F.filter(all_bits, lambda bit: bit.bitwiseAND(varying_bits) != 0),
        array_repeat(lit(0).cast("long"), n_blocks),
        lambda masks, bit: concat(
            F.slice(masks, 2, n_blocks - 1), array(masks[0].bitwiseOR(bit))
        ),
    )


def _compute_fingerprints(shingle: int, texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words(texts, fold_case=True)
    lengths = np.minimum(words.counts, shingle)
    n_shingles = np.where(lengths > 0, words.counts - lengths + 1, 0)
    starts = concat_ranges(words.bounds[:-1], n_shingles)
    shingles = words.phrases(starts, starts + np.repeat(lengths, n_shingles))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(SEED)), "<u8"
    )

    # Count set bits one byte at a time: multiply each text's histogram of byte values by the bits of each value.
    byte_bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, n_shingles)
    bit_counts = [
        np.bincount(bin_offsets + byte_values, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ byte_bits
        for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return {
        "fingerprint": np.packbits(
            2 * np.hstack(bit_counts) > n_shingles[:, None]
        ).view("<i8")
    }


def _spanning_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Link each fingerprint to the smallest one in its connected component within the bucket."""
    for batch in batches:
        fingerprints = batch["members"].flatten().to_numpy()
        sizes = batch["members"].value_lengths().to_numpy()
        indices = np.arange(len(fingerprints))
        remaining_in_bucket = np.repeat(np.cumsum(sizes), sizes) - indices - 1
        parents, left = indices.copy(), indices
        for offset in range(1, sizes.max(initial=0)):
            left = left[remaining_in_bucket[left] >= offset]
            matched = left[
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[left + offset]).view(np.uint64)
                )
                <= max_distance
            ]
            _union(parents, matched, matched + offset)
        non_roots = np.flatnonzero(parents != indices)
        yield pa.record_batch(
            {"a": fingerprints[non_roots], "b": fingerprints[_find(parents, non_roots)]}
        )


def _find(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the union-find roots of ``nodes``, applying path compression in place."""
    roots = parents[nodes]
    while ((ancestors := parents[roots]) != roots).any():
        parents[nodes] = roots = ancestors
    return roots


def _union(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the trees of each pair of nodes under the smaller root."""
    while len(left):
        left = _find(parents, left)
        right = _find(parents, right)
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))

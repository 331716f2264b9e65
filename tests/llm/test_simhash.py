"""Tests for SimHash fingerprints and near-duplicate groups against per-bit majority voting and all-pairs comparison."""

from __future__ import annotations

import itertools
import random

import pytest
import xxhash
from corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents,
    executed_plan,
    random_text,
    table,
    with_clashing_columns,
    words_of,
)

from hoopstats.llm.components import connected_components
from hoopstats.llm.simhash import (
    near_duplicate_edges,
    drop_near_duplicates,
    near_duplicate_groups,
)
from support.rows import assert_rows, collect_tuples

MASK = 2**64 - 1


def simhash_by_votes(text: str | None) -> int:
    words = [word.encode().lower() for word in words_of(text)]
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, 1)) if words
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def close_pairs(fingerprints: dict, max_distance: int) -> list[tuple]:
    pairs = itertools.combinations(fingerprints, 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) & MASK).bit_count() <= max_distance
    ]


def test_fingerprints_and_groups_match_brute_force(spark):
    texts = [
        f"{random_text(n % 5, 400)} {random_text(-n, n % 9)}" for n in range(50)
    ] + [random_text(0, 400).upper()] * 30
    texts += [
        *EDGE_CASE_TEXTS,
        "a b",
        "a b c d",
        "a b c d e",
        "x " * 30,
        random_text("long", 30_000),
    ]
    fingerprints = dict(enumerate(map(simhash_by_votes, texts)))
    rows = collect_sorted(
        near_duplicate_groups(with_clashing_columns(make_documents(spark, texts)))
    )
    assert {row["doc_id"]: row["fingerprint"] & MASK for row in rows} == fingerprints
    assert {
        row["doc_id"]: row["component_id"] for row in rows
    } == reference_connected_components(fingerprints, close_pairs(fingerprints, 4))
    assert len({row["component_id"] for row in rows}) < len(set(fingerprints.values()))


@pytest.mark.parametrize(
    ("distance", "bucket_size"), [(4, 512), (4, 40), (2, 4), (0, 1)]
)
def test_splitting_skewed_buckets_preserves_components(spark, distance, bucket_size):
    rng = random.Random(2)
    varying_bits = [-(2**63), *(1 << bit for bit in rng.sample(range(63), 21))]
    cluster = {sum(rng.sample(varying_bits, rng.randrange(3, 10))) for _ in range(300)}
    fingerprints = {
        value: value for value in cluster | {rng.getrandbits(63) for _ in range(50)}
    }
    edges = collect_tuples(
        near_duplicate_edges(
            table(spark, "fingerprint long", zip(fingerprints)), distance, bucket_size
        )
    )
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, close_pairs(fingerprints, distance)
    )


def test_multi_block_keys_find_all_injected_near_duplicates(spark):
    rng = random.Random(8)
    originals = [rng.getrandbits(63) for _ in range(20_000)]
    expected_pairs = {
        frozenset([value, value ^ sum(1 << bit for bit in rng.sample(range(63), 4))])
        for value in originals
    }
    edges_df = near_duplicate_edges(
        table(spark, "fingerprint long", zip(itertools.chain(*expected_pairs))),
        4,
        bucket_size=16,
    )
    assert set(map(frozenset, collect_tuples(edges_df.distinct()))) == expected_pairs


def test_edge_count_is_linear_for_dense_cluster(spark):
    cluster = [
        sum(bits) for bits in itertools.combinations([1 << bit for bit in range(40)], 2)
    ]
    assert near_duplicate_edges(
        table(spark, "fingerprint long", zip(cluster)), 4
    ).count() <= 5 * len(cluster)


def test_connected_components_handles_long_chains_and_large_star_graphs(spark):
    chain = random.Random(3).sample(range(-100, 100), 200)
    edges = [
        *itertools.pairwise(chain),
        *((5000, leaf) for leaf in range(1000, 1500)),
        (7000, 7000),
    ] * 2
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(table(spark, "a long, b long", edges))
    assert_rows(
        components_df,
        "node root",
        *((node, root) for node, root in roots.items() if node != root),
    )


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    rows = [
        (9, "a b"),
        (3, "A  B"),
        (3, "A  B"),
        (None, "a b"),
        (None, "c d"),
        (5, None),
        (6, ""),
    ]
    docs_df = with_clashing_columns(table(spark, "doc_id long, text string", rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df,
        "doc_id text fingerprint",
        (3, "A  B", "mine"),
        (None, "c d", "mine"),
        (5, None, "mine"),
    )
    assert drop_near_duplicates(docs_df.limit(0)).isEmpty()


def test_drop_near_duplicates_shuffles_texts_once(spark, samples):
    no_broadcast_spark = spark.newSession()
    no_broadcast_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = executed_plan(
        drop_near_duplicates(
            no_broadcast_spark.read.parquet(
                str(samples / "sf0.001" / "documents.parquet")
            )
        )
    )
    assert plan.split("FileScan")[0].count("Exchange") == 1

"""Tests for substring deduplication against a brute-force reference that tracks every n-gram."""

from __future__ import annotations

import random
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.compute as pc
import pytest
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
from pyspark.sql.functions import lit

from hoopstats.llm import substrings
from hoopstats.llm.arrays import unpack
from hoopstats.llm.substrings import remove_repeated_passages
from support.rows import assert_rows


def brute_force_deduplicate(
    texts: list[str | None], window_size: int
) -> list[list[str]]:
    seen, deduplicated = set(), []
    for words in map(words_of, texts):
        duplicate_positions = set()
        for start in range(len(words) - window_size + 1):
            ngram = tuple(words[start : start + window_size])
            if ngram in seen:
                duplicate_positions.update(range(start, start + window_size))
            seen.add(ngram)
        deduplicated.append(
            [word for pos, word in enumerate(words) if pos not in duplicate_positions]
        )
    return deduplicated


@pytest.mark.parametrize(
    "settings",
    [
        {"window": 20},
        {"window": 3, "block_bytes": 2000},
        {"window": 1},
        {"window": 20, "counters_per_byte": 1e-9},
    ],
    ids=["default", "many blocks", "single words", "saturated sketch"],
)
def test_matches_brute_force_across_sketch_settings(spark, settings):
    rng = random.Random(1)
    shared_text = random_text("shared", 60)
    texts = [
        f"{random_text(n, rng.randrange(40))}\n{shared_text[rng.randrange(200) :]} {random_text(-n, 9)}"
        for n in range(60)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *[random_text("copy", 30)] * 40,
        "ab " * 50,
        shared_text.replace(" ", "\t\n"),
        shared_text.upper(),
    ]
    rng.shuffle(texts)
    rows = collect_sorted(
        remove_repeated_passages(
            make_documents(spark, texts).repartition(5), **settings
        )
    )

    assert [words_of(row["text"]) for row in rows] == brute_force_deduplicate(
        texts, settings["window"]
    )
    for row, text in zip(rows, texts):
        assert (
            row["n_words"]
            == len(words_of(text))
            == row["n_removed"] + len(words_of(row["text"]))
        )
        assert row["n_removed"] == sum(
            span["end"] - span["start"] for span in row["spans"]
        )
        assert row["n_removed"] or row["text"] == text


def test_removes_duplicate_passage_at_end_of_long_text(spark):
    long_text = " ".join(map(str, range(400_000)))
    (row,) = collect_sorted(
        remove_repeated_passages(
            make_documents(spark, [f"{long_text} {long_text[:109]}"])
        )
    )
    assert (row["text"], row["spans"]) == (
        f"{long_text} ",
        [{"start": 400_000, "end": 400_040}],
    )


def test_keeps_first_occurrence_by_doc_id_including_duplicate_rows(spark):
    rows = [
        (None, "a b"),
        (2**62, "a b"),
        (-5, "a b"),
        (7, "c d"),
        (7, "c d"),
        (None, "e f"),
    ]
    result_df = remove_repeated_passages(
        table(spark, "doc_id long, text string", rows), window=2
    )
    assert_rows(
        result_df,
        "doc_id text",
        (None, ""),
        (2**62, ""),
        (-5, "a b"),
        (7, "c d"),
        (7, ""),
        (None, "e f"),
    )


def test_rows_with_same_key_keep_order_when_split_across_blocks(spark):
    docs_df = table(
        spark, "doc_id long, text string", [(None, f"a b {n}") for n in range(200)]
    )
    few_blocks_df, many_blocks_df = (
        remove_repeated_passages(docs_df, window=2, block_bytes=size)
        for size in (10**6, 50)
    )
    (first_row,) = few_blocks_df.filter("n_removed = 0").collect()
    assert many_blocks_df.filter("n_removed = 0").collect() == [first_row]


def test_preserves_extra_columns_and_overwrites_existing_output_columns(spark):
    timestamp = datetime(2020, 1, 1, tzinfo=UTC)
    docs_df = with_clashing_columns(make_documents(spark, ["a b a b"])).withColumn(
        "seen", lit(timestamp)
    )
    (row,) = collect_sorted(remove_repeated_passages(docs_df, window=2))
    assert (row["text"], row["n_words"], row["n_removed"], row["seen"]) == (
        "a b ",
        4,
        2,
        timestamp,
    )
    assert row["block"] == row["others"] == row["a.b"] == "mine"
    assert remove_repeated_passages(docs_df.limit(0)).isEmpty()


def test_scans_and_shuffles_texts_once_across_all_three_passes(spark, samples):
    plan = executed_plan(
        remove_repeated_passages(
            spark.read.parquet(str(samples / "sf0.001" / "documents.parquet"))
        )
    )
    assert (plan.count("FileScan"), plan.count("ReusedExchange")) == (1, 2)


def test_sketch_has_low_false_positive_rate():
    text = random_text("unique", 20_000, vocabulary=10**6)
    tasks = substrings._DedupTasks(window=20, n_blocks=4, depth=2, width=len(text))
    block = pa.table({"block": [0], "tie": [0], "id": [0], "text": [text]})
    sketch = tasks.sketch(block)
    merged_sketch = pa.concat_tables(
        tasks.merge_sketches(sketch.filter(pc.field("shard") == shard))
        for shard in range(4)
    )
    assert len(unpack(tasks.suspects(block, merged_sketch)["start"])[0]) < 0.04 * 20_000

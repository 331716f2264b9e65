"""Tests for the suffix automaton and benchmark decontamination against a brute-force n-gram search."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pytest
from corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents,
    executed_plan,
    random_text,
    table,
    with_clashing_columns,
)
from hypothesis import given, settings
from hypothesis import strategies as st

from hoopstats.llm import suffix_automaton
from hoopstats.llm.arrays import offsets_from_sizes
from hoopstats.llm.decontamination import decontaminate
from hoopstats.llm.suffix_automaton import UNKNOWN, SuffixAutomaton
from support.rows import assert_rows

ITEMS = "item_id long, text string"
TOKENS = st.lists(st.integers(0, 2), max_size=12)


def normalise_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def find_occurrences(
    tokens: list, items: list[list], window_sizes: list[int]
) -> list[tuple[int, int, int]]:
    """Return (item index, start, end) for every occurrence of an item's n-grams in `tokens`."""
    return [
        (item_idx, start, start + size)
        for item_idx, (item, size) in enumerate(zip(items, window_sizes))
        for item_ngrams in [
            {
                tuple(item[offset : offset + size])
                for offset in range(len(item) - size + 1)
                if item
            }
        ]
        for start in range(len(tokens) - size + 1)
        if tuple(tokens[start : start + size]) in item_ngrams
    ]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    sized=st.lists(st.tuples(TOKENS, st.integers(1, 5)), max_size=5),
    texts=st.lists(st.lists(st.integers(UNKNOWN, 3)), max_size=3),
)
def test_automaton_matches_brute_force(sized, texts):
    items = [item for item, _ in sized]
    window_sizes = [size for _, size in sized]
    expected_longest, expected_pairs = [], set()
    for text_idx, text in enumerate(texts):
        spans = find_occurrences(text, items, window_sizes)
        expected_longest += [
            max((end - start for _, start, end in spans if end == n + 1), default=0)
            for n in range(len(text))
        ]
        expected_pairs |= {(text_idx, item) for item, _, _ in spans}

    tokens = np.array(sum(texts, []), np.int64)
    sizes = np.array([len(text) for text in texts], np.int64)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_automaton, "_LANE_TOKENS", 3)
        result = SuffixAutomaton.of(items, window_sizes).matches(
            tokens, offsets_from_sizes(sizes)
        )
    assert (result.longest.tolist(), set(zip(result.texts, result.items))) == (
        expected_longest,
        expected_pairs,
    )


@pytest.mark.parametrize(
    ("coverage", "automaton_bytes"), [(1.0, 10**6), (0.5, 10**6), (1.0, 300)]
)
def test_decontaminate_matches_brute_force_with_one_or_more_automata(
    spark, coverage, automaton_bytes
):
    rng = random.Random(7)
    items = [
        random_text(n, size, 300)
        for n, size in enumerate([2, 5, 9, 10, 11, 12, 14, 25, 25, 30, 30, 40])
    ] + EDGE_CASE_TEXTS
    excerpts = (
        rng.choice(items[:12])[rng.randrange(12) :].upper().replace(" ", ", ", 3)
        for _ in range(60)
    )
    texts = [
        f"{random_text(-n, 30, 300)}. {excerpt}! {items[n % 3]}"
        for n, excerpt in enumerate(excerpts)
    ]
    texts += [*EDGE_CASE_TEXTS, items[3][:20], items[3][20:], random_text("clean", 50)]
    benchmark_df = table(spark, ITEMS, enumerate(items))
    rows = collect_sorted(
        decontaminate(
            make_documents(spark, texts),
            benchmark_df,
            10,
            coverage,
            automaton_bytes=automaton_bytes,
        )
    )

    item_words = [normalise_words(item) for item in items]
    window_sizes = [min(10, math.ceil(coverage * len(item))) for item in item_words]
    for row, text in zip(rows, texts):
        words = normalise_words(text)
        matches = find_occurrences(words, item_words, window_sizes)
        hit_positions = {pos for _, start, end in matches for pos in range(start, end)}
        assert (row["n_words"], row["n_hit"]) == (len(words), len(hit_positions))
        assert row["item_ids"] == sorted({str(item) for item, _, _ in matches})
        assert {
            pos for span in row["spans"] for pos in range(span["start"], span["end"])
        } == hit_positions
        assert normalise_words(row["text"]) == [
            word for pos, word in enumerate(words) if pos not in hit_positions
        ]
        assert hit_positions or row["text"] == text


def test_removes_passage_at_end_of_long_text_without_shuffle(spark):
    long_text = "the quick " * 300_000
    cleaned_df = decontaminate(
        make_documents(spark, [f"{long_text}fox."]),
        table(spark, ITEMS, [(1, "The quick fox")]),
    )
    assert cleaned_df.first().text == f"{long_text[:-10]}."
    assert "Exchange" not in executed_plan(cleaned_df.drop("text"))


def test_handles_duplicates_null_ids_column_collisions_and_empty_input(spark):
    docs_df = with_clashing_columns(
        table(spark, "doc_id long, text string", [(None, "a b c")] * 2)
    )
    benchmark_df = table(spark, ITEMS, [(None, "a"), (7, "a"), (7, "a"), (7, "c")])
    result_df = decontaminate(docs_df, benchmark_df).selectExpr(
        "*", "string(item_ids) AS listed"
    )
    assert_rows(result_df, "text listed row", *[(" b ", "[, 7]", "mine")] * 2)
    assert_rows(
        decontaminate(docs_df, table(spark, ITEMS, [(1, None), (2, "?")])),
        "n_hit",
        (0,),
        (0,),
    )
    assert_rows(
        decontaminate(docs_df, benchmark_df.limit(0)), "text n_hit", *[("a b c", 0)] * 2
    )
    assert decontaminate(docs_df.limit(0), benchmark_df).isEmpty()


def test_raises_when_benchmark_exceeds_max_bytes(spark):
    with pytest.raises(ValueError, match="max_bytes"):
        decontaminate(
            make_documents(spark, ["a"]), table(spark, ITEMS, [(1, "a")]), max_bytes=10
        )

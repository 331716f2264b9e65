"""Test integer packing and vectorised word operations against plain Python equivalents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from corpora import EDGE_CASE_TEXTS, words_of
from hypothesis import given, settings
from hypothesis import strategies as st

from hoopstats.llm.arrays import ShardPartitioner, offsets_from_sizes, pack, unpack
from hoopstats.llm.words import Words

deterministic_settings = settings(deadline=None, derandomize=True, database=None)
RUNS = st.lists(st.integers(0, 2**64 - 1), max_size=9) | st.lists(
    st.just(7), min_size=30, max_size=34
)


@deterministic_settings
@given(runs=st.lists(RUNS, max_size=5), ascending=st.booleans())
def test_pack_unpack_round_trip(runs, ascending):
    values = np.array([value for run in runs for value in sorted(run)], np.uint64)
    offsets = offsets_from_sizes(np.array([len(run) for run in runs], np.int64))
    actual_values, actual_offsets = unpack(pack(values, offsets, ascending), ascending)
    assert (actual_values.tolist(), actual_offsets.tolist()) == (
        values.tolist(),
        offsets.tolist(),
    )


@deterministic_settings
@given(shards=st.lists(st.integers(0, 70_000), max_size=20))
def test_gather_restores_input_order_from_out_of_order_responses(shards):
    partitioner = ShardPartitioner(np.array(shards, np.int64))
    values = np.arange(len(shards)) * 1000
    responses = pa.table(
        {"shard": partitioner.shards, "echo": partitioner.pack(values)}
    ).sort_by([("shard", "descending")])
    assert partitioner.gather(responses, "echo").tolist() == values.tolist()


@deterministic_settings
@given(
    texts=st.lists(
        st.sampled_from(EDGE_CASE_TEXTS) | st.text("aB é\n"), min_size=2, max_size=6
    )
)
def test_words_do_not_cross_document_boundaries(texts):
    words = Words(pa.array(texts, pa.string())[1:])
    assert words.counts.tolist() == [len(words_of(text)) for text in texts[1:]]
    assert words.strings().to_pylist() == [
        word.encode() for text in texts[1:] for word in words_of(text)
    ]
    assert words.cut(np.zeros(len(words), bool))[0].to_pylist() == texts[1:]


def test_word_removal_preserves_surrounding_whitespace():
    words = Words(pa.array(["a b  c\nd", "e", None, " f g "]))
    texts, spans = words.cut(np.array([0, 1, 1, 0, 1, 1, 0], bool))
    assert texts.to_pylist() == ["a \nd", "", None, "  g "]
    assert [[tuple(span.values()) for span in row] for row in spans.to_pylist()] == [
        [(1, 3)],
        [(0, 1)],
        [],
        [(0, 1)],
    ]

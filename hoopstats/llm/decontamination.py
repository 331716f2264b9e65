"""Remove passages that match benchmark items from training text.

Tasks build generalised suffix automata from the normalised items, and each executor memory-maps them. The corpus
is then streamed through the automata in a single pass, without a shuffle.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from hoopstats.llm.arrays import coverage_mask, segment_sums
from hoopstats.llm.frames import (
    column,
    columns_except,
    apply_in_slices,
    total_bytes,
    with_struct_fields,
)
from hoopstats.llm.mapped import MAX_MAPPED_BYTES, MappedTable, build_mapped_tables
from hoopstats.llm.suffix_automaton import UNKNOWN, SuffixAutomaton
from hoopstats.llm.words import LETTER_OR_DIGIT, SPANS, Words

_RESULT_FIELDS = {
    "n_words": "long",
    "n_hit": "long",
    "spans": SPANS,
    "item_ids": "array<string>",
}


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    min_words: int = 10,
    min_coverage: float = 1.0,
    text: str = "text",
    automaton_bytes: int = 4 << 20,
    max_bytes: int = MAX_MAPPED_BYTES,
) -> DataFrame:
    """Remove passages matching ``min_words`` consecutive words, or a ``min_coverage`` fraction, of a benchmark item.

    ``items`` has the columns ``item_id`` and ``text``. Words are runs of ASCII letters, digits and non-ASCII
    characters, with A-Z lowercased, so matching ignores ASCII case and punctuation. With the default coverage, an item
    shorter than ``min_words`` words must match in full. Matching runs on the input only; the output is not rescanned.

    Each automaton indexes about ``automaton_bytes`` of items, which bounds the size of its build task without
    affecting the result. Automata totalling more than ``max_bytes`` are rejected; the default fits about 500 MB of
    items.

    Null or empty text is returned unchanged, and null or empty items match nothing. Text of any length is scanned in
    full. Rows are processed independently, so duplicates get the same result. Matched item ids are deduplicated, and a
    null id is reported as the empty string. Nothing is removed if ``items`` is empty, and empty input produces empty
    output. Other columns pass through unless their name collides with an output column.

    Returns:
        Every input row, with the cleaned ``text``, the input word count ``n_words``, the removed word count ``n_hit``,
        the removed ``spans``, and the matched ``item_ids`` as sorted strings.
    """
    if min_words < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_words must be at least 1, and min_coverage above 0 and at most 1"
        )
    items = items.select(
        coalesce(col("item_id").cast("string"), lit("")).alias("item_id"), "text"
    ).distinct()
    n_automata = max(1, math.ceil(total_bytes(items, "text") / automaton_bytes))
    build_table = functools.partial(_build_automaton_table, min_words, min_coverage)
    automata = build_mapped_tables(
        items, xxhash64("item_id", "text"), n_automata, build_table, max_bytes
    )

    schema = ", ".join(
        f"`{name}` {data_type}"
        for name, data_type in {text: "string", **_RESULT_FIELDS}.items()
    )
    scanned = with_struct_fields(
        docs,
        apply_in_slices(
            functools.partial(_scan, list(automata.values()), text),
            schema,
            column(text),
        ),
    )
    return scanned.select(*columns_except(docs, _RESULT_FIELDS), *_RESULT_FIELDS)


def _build_automaton_table(
    min_words: int, min_coverage: float, items: pa.Table
) -> pa.Table:
    """Build a single-row table with the automaton's arrays, its token vocabulary ``words``, and the ``item_ids``."""
    words = _normalize_words(items["text"].combine_chunks())
    encoded = words.strings().dictionary_encode()
    sequences = [
        encoded.indices[start:end].to_pylist()
        for start, end in itertools.pairwise(words.bounds)
    ]
    window_sizes = np.minimum(
        np.ceil(words.counts * min_coverage).astype(int), min_words
    )
    arrays = SuffixAutomaton.of(sequences, window_sizes.tolist())._asdict()
    arrays |= {
        "words": encoded.dictionary,
        "item_ids": items["item_id"].combine_chunks(),
    }
    return pa.table(
        {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in arrays.items()
        }
    )


def _scan(
    automata: Sequence[MappedTable], text: str, texts: pa.Array
) -> dict[str, object]:
    words = _normalize_words(texts)
    encoded = words.strings().dictionary_encode()
    mask = np.zeros(len(words), bool)
    matched_ids = [set() for _ in range(len(texts))]
    for table in map(MappedTable.open, automata):
        automaton = SuffixAutomaton(
            *(table[name].values.to_numpy() for name in SuffixAutomaton._fields)
        )
        tokens = (
            pc.index_in(encoded.dictionary, table["words"].values)
            .fill_null(UNKNOWN)
            .take(encoded.indices)
        )
        matches = automaton.matches(tokens.to_numpy(), words.bounds)
        ends = np.flatnonzero(matches.longest) + 1
        mask |= coverage_mask(len(words), ends - matches.longest[ends - 1], ends)
        for row, item_id in zip(
            matches.texts, table["item_ids"].values.take(matches.items).to_pylist()
        ):
            matched_ids[row].add(item_id)

    cleaned, spans = words.cut(mask)
    item_ids = pa.array(map(sorted, matched_ids), pa.list_(pa.string()))
    return dict(
        zip(
            (text, *_RESULT_FIELDS),
            (cleaned, words.counts, segment_sums(mask, words.bounds), spans, item_ids),
        )
    )


def _normalize_words(texts: pa.Array) -> Words:
    return Words(texts, LETTER_OR_DIGIT, fold_case=True)

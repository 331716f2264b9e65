"""Vectorized word tokenization of Arrow string arrays using UTF-8 byte offsets."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract_all

from hoopstats.llm.arrays import (
    binary_array,
    offsets_from_sizes,
    bytes_and_offsets,
    coverage_mask,
    concat_ranges,
)

# Word character classes: anything except ASCII whitespace, or only ASCII alphanumerics and non-ASCII characters.
NOT_SPACE = r"[^\x20\x09-\x0D]"
LETTER_OR_DIGIT = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"

# Schema for word spans. Indices are zero-based within each text, and ``end`` is exclusive.
SPANS = "array<struct<start: long, end: long>>"


def word_array(text: Column) -> Column:
    """Split text on whitespace into a Spark array of words. Null input yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(f"{NOT_SPACE}+"), 0)


class Words:
    """A tokenized Arrow array of texts. Word indices are global: text ``i`` covers ``bounds[i]:bounds[i + 1]``.

    Null texts contain no words. If ``fold_case`` is set, ASCII letters are treated as lowercase.
    """

    def __init__(
        self, texts: pa.Array, char_pattern: str = NOT_SPACE, fold_case: bool = False
    ):
        self._is_null = texts.is_null()
        self._fold_case = fold_case
        self._data, self._offsets = bytes_and_offsets(texts)
        word_byte_table = bytes(
            re.match(char_pattern, chr(byte)) is not None for byte in range(256)
        )
        self._in_word = np.frombuffer(
            self._data.tobytes().translate(word_byte_table), bool
        )
        self._starts, self._ends = _find_runs(self._in_word, self._offsets)
        self.bounds = np.searchsorted(self._starts, self._offsets)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self._starts)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        data = self._data[self._in_word].tobytes()
        return binary_array(
            data.lower() if self._fold_case else data,
            offsets_from_sizes(self._ends - self._starts),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        encoded = self.strings().dictionary_encode()
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64
        )
        return vocab_hashes[encoded.indices.to_numpy()]

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` words that fits within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Iterate over the space-joined words of each span. Spans are half-open and must be non-empty."""
        empty = pa.scalar(b"", pa.large_binary())
        space = pa.scalar(b" ", pa.large_binary())
        data, offsets = bytes_and_offsets(
            pc.binary_join_element_wise(self.strings(), empty, space)
        )
        return map(
            data.tobytes().__getitem__,
            map(slice, offsets[starts].data, (offsets[ends] - 1).data),
        )

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end indices of each run of words selected by ``mask``, split at text boundaries."""
        return _find_runs(mask, self.bounds)

    def cut(self, remove_mask: np.ndarray) -> tuple[pa.Array, pa.Array]:
        """Remove the masked words and return the resulting texts and the removed ``SPANS`` for each.

        Each run is removed from the first byte of its first word through the last byte of its last word. All other
        bytes are preserved, and null texts remain null.
        """
        run_starts, run_ends = self.runs(remove_mask)
        run_bounds = np.searchsorted(run_starts, self.bounds)
        byte_starts = self._starts[run_starts]
        byte_ends = self._ends[run_ends - 1]
        output_bytes = self._data[
            ~coverage_mask(len(self._data), byte_starts, byte_ends)
        ]
        output_offsets = (
            self._offsets - offsets_from_sizes(byte_ends - byte_starts)[run_bounds]
        )
        texts = (
            binary_array(output_bytes, output_offsets)
            .cast(pa.binary())
            .view(pa.string())
        )
        base_indices = np.repeat(self.bounds[:-1], np.diff(run_bounds))
        spans = pa.StructArray.from_arrays(
            [run_starts - base_indices, run_ends - base_indices], ["start", "end"]
        )
        return pc.if_else(self._is_null, None, texts), pa.ListArray.from_arrays(
            run_bounds, spans
        )


def _find_runs(
    mask: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values, split at ``boundaries``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[boundaries] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )

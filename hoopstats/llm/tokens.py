"""Byte-level BPE encoding, decoding and token counting. None of these operations requires a shuffle.

Within a slice of rows, BPE merges are applied once per distinct pre-token.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from hoopstats.llm.arrays import offsets_from_sizes, segment_sums
from hoopstats.llm.frames import column, apply_in_slices, with_struct_fields
from hoopstats.llm.vocabulary import Vocabulary

_ENCODED_DDL = "token_ids array<int>, n_tokens long"


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """Tokenize each text, adding ``token_ids`` and ``n_tokens`` columns. No BOS or EOS token is added.

    Each row is encoded independently and without truncation, so duplicate rows get the same ids. Among pairs of equal
    rank, the leftmost merges first. Null text is treated as empty, and invalid UTF-8 as U+FFFD. Empty input produces
    empty output, and existing columns with either output name are replaced.
    """
    valid_text = make_valid_utf8(column(text))
    return with_struct_fields(
        docs,
        apply_in_slices(
            functools.partial(_encode, vocabulary), _ENCODED_DDL, valid_text
        ),
    )


def decode(
    docs: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids"
) -> DataFrame:
    """Decode each array of token ids into the binary column ``decoded``, which may contain partial characters.

    The result is null if the array is null, or contains a null or an out-of-vocabulary id.
    """
    return with_struct_fields(
        docs,
        apply_in_slices(
            functools.partial(_decode, vocabulary.tokens), "decoded binary", column(ids)
        ),
    )


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Run ``encode`` then ``decode`` in one step, to avoid sending the ids to a second Python worker."""

    def round_trip(texts: pa.Array) -> dict[str, object]:
        encoded = _encode(vocabulary, texts)
        return encoded | _decode(vocabulary.tokens, encoded["token_ids"])

    return with_struct_fields(
        docs,
        apply_in_slices(
            round_trip, f"{_ENCODED_DDL}, decoded binary", make_valid_utf8(column(text))
        ),
    )


def single_token_strings(vocabulary: Vocabulary) -> pa.Array:
    """Return the vocabulary strings that encode to exactly one token on their own.

    Being in the vocabulary is not enough, since lower-rank merges may produce a different tokenization. Each string
    is therefore verified by applying the merges once.
    """
    strings = vocabulary.tokens.drop_null()
    verified = strings.filter(pc.equal(vocabulary.merged(strings).value_lengths(), 1))
    return pa.concat_arrays([verified, vocabulary.atomic.drop_null()]).unique()


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Add the same ``n_tokens`` column as ``encode``, without materializing the token ids.

    Pre-tokens in ``single_token_strings`` count as one token and skip merging. Each row is counted independently and
    without truncation, so duplicate rows get the same count. A null or empty text has 0 tokens. Empty input produces
    empty output, and an existing ``n_tokens`` column is replaced.
    """
    count_batch = functools.partial(
        _count_batch_tokens, vocabulary, single_token_strings(vocabulary)
    )
    return with_struct_fields(
        docs,
        apply_in_slices(count_batch, "n_tokens long", make_valid_utf8(column(text))),
    )


def _encode(vocabulary: Vocabulary, texts: pa.Array) -> dict[str, object]:
    pre_tokens, bounds = vocabulary.pre_tokens(texts)
    atomic_ids = pc.index_in(pre_tokens.dictionary, vocabulary.atomic)
    merged_id_lists = vocabulary.merged(
        pc.if_else(atomic_ids.is_null(), pre_tokens.dictionary, b"")
    )
    atomic_id_lists = pa.ListArray.from_arrays(
        np.arange(len(atomic_ids) + 1), atomic_ids
    )
    ids = pc.if_else(atomic_ids.is_null(), merged_id_lists, atomic_id_lists).take(
        pre_tokens.indices
    )
    id_bounds = ids.offsets.to_numpy()[bounds]
    return {
        "token_ids": pa.ListArray.from_arrays(id_bounds, ids.values),
        "n_tokens": np.diff(id_bounds).astype(int),
    }


def _decode(tokens: pa.Array, ids: pa.ListArray) -> dict[str, pa.Array]:
    flat_ids = ids.flatten()
    valid_ids = pc.if_else(
        pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(tokens))),
        flat_ids,
        None,
    )
    bounds = offsets_from_sizes(ids.value_lengths().fill_null(0).to_numpy())
    return {
        "decoded": pc.binary_join(
            pa.ListArray.from_arrays(
                bounds, tokens.take(valid_ids), mask=ids.is_null()
            ),
            b"",
        )
    }


def _count_batch_tokens(
    vocabulary: Vocabulary, whole: pa.Array, texts: pa.Array
) -> dict[str, np.ndarray]:
    pre_tokens, bounds = vocabulary.pre_tokens(texts)
    needs_merge = ~pc.is_in(pre_tokens.dictionary, whole).to_numpy(zero_copy_only=False)
    counts = np.ones(len(needs_merge), np.int64)
    counts[needs_merge] = vocabulary.merged(
        pre_tokens.dictionary.filter(needs_merge)
    ).value_lengths()
    return {"n_tokens": segment_sums(counts[pre_tokens.indices.to_numpy()], bounds)}

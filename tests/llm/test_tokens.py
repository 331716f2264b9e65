"""Tests for token encoding, decoding and counting against tiktoken and Hugging Face tokenizers."""

from __future__ import annotations

import base64
import json
import random
import sys

import pyarrow as pa
import pytest
import tiktoken
from corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents,
    executed_plan,
    random_text,
    table,
    with_clashing_columns,
)
from tokenizers import Tokenizer

from hoopstats.llm import tokens
from hoopstats.llm.queries import RANK_FILE, TOKENIZER_FILE, tokenizer_path
from hoopstats.llm.vocabulary import SPLIT_PATTERN, read_rank_file, read_tokenizer_file
from support.rows import assert_rows

_PARTS = [
    *"aaab  \n\t'sdé0.!",
    "'ll",
    "'S",
    "<|endoftext|>",
    "<|",
    " the",
    "\xa0",
    "\x1c",
]
_PARTS += ["語", "\N{ROCKET}", chr(0x323B0)]
TEXTS = [
    *EDGE_CASE_TEXTS * 2,
    *("".join(random.Random(seed).choices(_PARTS, k=seed)) for seed in range(200)),
    *(
        character * size
        for character in "a= "
        for size in (2, 3, 7, 8, 15, 16, 17, 63, 64, 65)
    ),
    "ab" * 5000,
    random_text("long", 200_000),
]


def library_encoding(name: str) -> tiktoken.Encoding:
    lines = map(bytes.split, tokenizer_path(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks():
    return read_rank_file(tokenizer_path(RANK_FILE))


@pytest.mark.parametrize("name", [RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    vocabulary = read_rank_file(tokenizer_path(name))
    reference_tokenizer = library_encoding(name)
    rows = collect_sorted(
        tokens.decode(
            tokens.encode(make_documents(spark, TEXTS), vocabulary), vocabulary
        )
    )
    for row, text in zip(rows, TEXTS):
        assert row["token_ids"] == reference_tokenizer.encode_ordinary(text or "")
        assert (row["n_tokens"], row["decoded"]) == (
            len(row["token_ids"]),
            (text or "").encode(),
        )


def test_pre_tokenization_matches_tiktoken_for_every_code_point(ranks):
    characters = "".join(
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    for char_class in (r"\p{L}", r"\p{N}", r"\s", r"[^\s\p{L}\p{N}]"):
        matcher = tiktoken.Encoding(
            char_class,
            pat_str=char_class,
            mergeable_ranks=byte_ranks,
            special_tokens={},
        )
        matched_bytes = bytes(matcher.encode_ordinary(characters))
        assert len(ranks.pre_tokens(pa.array([matched_bytes.decode()]))[0]) == 1


def test_token_counts_and_ids_match_huggingface_tokenizers(spark):
    path = tokenizer_path(TOKENIZER_FILE)
    reference_tokenizer = Tokenizer.from_file(str(path))
    vocabulary = read_tokenizer_file(path)
    expected = [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in TEXTS
    ]
    docs_df = make_documents(spark, TEXTS)
    assert [
        row["n_tokens"]
        for row in collect_sorted(tokens.count_tokens(docs_df, vocabulary))
    ] == list(map(len, expected))
    assert [
        row["token_ids"] for row in collect_sorted(tokens.encode(docs_df, vocabulary))
    ] == expected


def test_fast_path_excludes_tokens_unreachable_by_merges(spark, tmp_path):
    config = json.loads(tokenizer_path(TOKENIZER_FILE).read_bytes())
    vocab_tokens = [*list(config["model"]["vocab"])[:256], "bc", "ab", "abc"]
    config["model"] |= {
        "vocab": dict(zip(vocab_tokens, range(259))),
        "merges": [["b", "c"], ["a", "b"], ["ab", "c"]],
    }
    path = tmp_path / "tokenizer.json"
    path.write_text(json.dumps(config | {"added_tokens": []}))

    vocabulary = read_tokenizer_file(path)
    assert {
        token
        for token in tokens.single_token_strings(vocabulary).to_pylist()
        if len(token) > 1
    } == {b"bc", b"ab"}
    assert len(Tokenizer.from_file(str(path)).encode("abc")) == 2
    counts_df = tokens.count_tokens(make_documents(spark, ["abc", "ab"]), vocabulary)
    assert_rows(counts_df, "text n_tokens", ("abc", 2), ("ab", 1))


def test_raises_on_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        read_tokenizer_file(tokenizer_path("word_bpe_49k.json"))


def test_invalid_token_ids_decode_to_null(spark, ranks):
    token_ids_df = table(
        spark,
        "n long, token_ids array<int>",
        enumerate([[127], [], None, [0, None], [-1], [50256]]),
    )
    assert_rows(
        tokens.decode(token_ids_df, ranks),
        "n decoded",
        (0, b"\xc3"),
        (1, b""),
        *((n, None) for n in (2, 3, 4, 5)),
    )


@pytest.mark.parametrize(
    "operator", [tokens.encode, tokens.encode_and_decode, tokens.count_tokens]
)
def test_filtered_result_encodes_once_and_preserves_extra_columns(
    spark, ranks, operator
):
    docs_df = with_clashing_columns(
        make_documents(spark, ["a b", ""])
    ).withColumnRenamed("n_words", "n_tokens")
    filtered_df = operator(docs_df, ranks).filter("n_tokens > 0")
    assert_rows(filtered_df, "n_tokens ids", (2, "mine"))
    assert executed_plan(filtered_df).count("ArrowEvalPython") == 1
    assert operator(docs_df.limit(0), ranks).isEmpty()

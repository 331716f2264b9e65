"""Tests for the predefined text queries against their reference SQL and the tokenizer libraries."""

from __future__ import annotations

import hashlib
import struct

import duckdb
import pyarrow.parquet as pq
import pytest
from corpora import collect_sorted
from test_host_rules import reference_metrics
from test_simhash import close_pairs, reference_connected_components, simhash_by_votes
from test_tokens import library_encoding

from hoopstats.llm import queries
from support.compare import assert_same_rows


@pytest.fixture(scope="module")
def folder(samples):
    return samples / "sf0.001"


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(folder / "documents.parquet").to_pylist()
    }


def run_query(spark, folder, query) -> dict[int, dict]:
    return {row.pop("doc_id"): row for row in collect_sorted(query(spark, str(folder)))}


@pytest.mark.parametrize(
    "query",
    [queries.repeated_passages, queries.url_verdicts, queries.benchmark_overlap],
)
def test_query_matches_reference_sql(spark, samples, query):
    folder = samples / "sf0.01"
    connection = duckdb.connect()
    for name in ("documents", "pages", "benchmark"):
        connection.sql(f"CREATE VIEW {name} AS FROM '{folder / name}.parquet'")
    expected = connection.sql(queries.expected_sql(query.__name__)).to_arrow_table()
    assert_same_rows(query(spark, str(folder)).toArrow(), expected)


def test_simhash_groups_returns_hex_fingerprints(spark, folder, texts):
    fingerprints = {doc_id: simhash_by_votes(text) for doc_id, text in texts.items()}
    component_ids = reference_connected_components(
        fingerprints, close_pairs(fingerprints, 4)
    )
    expected = {
        doc_id: {
            "fingerprint": f"{fingerprints[doc_id]:016x}",
            "component_id": component_ids[doc_id],
        }
        for doc_id in texts
    }
    assert run_query(spark, folder, queries.simhash_groups) == expected


def test_rule_verdicts_match_base_rules_when_no_host_is_blocked(spark, folder, texts):
    rows_by_id = run_query(spark, folder, queries.rule_verdicts)
    for doc_id, text in texts.items():
        metrics = reference_metrics(text)
        failed = (
            metrics["n_words"] < 20
            or 100 * metrics["n_repeat_words"] > 30 * metrics["n_words"]
        )
        assert (
            rows_by_id[doc_id].items()
            >= (metrics | {"base_failed": failed, "kept": not failed}).items()
        )


def test_every_document_gets_a_perplexity_verdict(spark, folder, texts):
    rows_by_id = run_query(spark, folder, queries.perplexity_verdicts)
    assert rows_by_id.keys() == texts.keys()
    assert all(
        row["kept"] == (row["perplexity"] <= row["max_perplexity"])
        for row in rows_by_id.values()
    )


def test_token_counts_and_digests_match_tiktoken(spark, folder, texts):
    reference_tokenizer = library_encoding(queries.RANK_FILE)
    counts, digests = (
        run_query(spark, folder, query)
        for query in (queries.token_counts, queries.token_round_trip)
    )
    for doc_id, text in texts.items():
        ids = reference_tokenizer.encode_ordinary(text)
        assert counts[doc_id] == {
            "n_bytes": len(text.encode()),
            "n_tokens": len(ids),
            "over_limit": len(ids) > 512,
        }
        assert digests[doc_id] == {
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(
                struct.pack(f"<{len(ids)}I", *ids)
            ).hexdigest(),
            "decoded_sha256": hashlib.sha256(text.encode()).hexdigest(),
        }

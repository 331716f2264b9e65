"""Tests for text metrics against a pure-Python reference and for Bayesian shrinkage of host failure rates."""

from __future__ import annotations

import random
import re
from collections import Counter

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
    words_of,
)

from hoopstats.llm.host_rules import (
    apply_quality_rules,
    fit_beta_prior,
    with_text_metrics,
)
from support.rows import assert_rows

DOCS = "doc_id long, source string, text string"
GOOD_TEXT = " ".join(map(str, range(20)))


def reference_metrics(text: str | None) -> dict:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                start + n
                for start, ngram in enumerate(ngrams)
                if counts[ngram] > 1
                for n in range(8)
            }
        ),
    }


def test_metrics_match_reference_without_python_udfs_or_shuffle(spark):
    rng = random.Random(5)
    texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "\n \n"], k=n))
        for n in range(0, 200, 5)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "x " * 8,
        "x " * 9,
        "<#> a|b & $5%*",
        "a\r\na\na ",
        f"{random_text(1, 100_000)} {random_text(1, 10)}",
    ]
    metrics_df = with_text_metrics(with_clashing_columns(make_documents(spark, texts)))
    for row, text in zip(collect_sorted(metrics_df), texts):
        assert row.items() >= reference_metrics(text).items()
    assert not re.search(
        "Python|Pandas|InArrow|Exchange", executed_plan(metrics_df.drop("text"))
    )


def test_recovers_beta_prior_despite_large_outlier_host(spark):
    rng = np.random.default_rng(6)
    doc_counts = rng.integers(1, 60, 4000)
    host_stats = [
        *zip(
            doc_counts.tolist(),
            rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts))).tolist(),
        ),
        (10**9, 10**9 // 2),
    ]
    assert fit_beta_prior(
        table(spark, "host_docs long, host_failures long", host_stats)
    ) == pytest.approx((2, 8), rel=0.1)


def test_blocks_host_only_after_many_failures(spark):
    counts_by_host = {f"usual{n}": (20, n % 4) for n in range(30)} | {
        "spam": (10, 50),
        "unlucky": (1, 2),
        None: (1, 50),
    }
    rows = [
        (host, text)
        for host, (n_passed, n_failed) in counts_by_host.items()
        for text in [GOOD_TEXT] * n_passed + ["too short"] * n_failed
    ]
    result_df = apply_quality_rules(
        table(spark, DOCS, ((n, *row) for n, row in enumerate(rows)))
    )
    host_verdicts_df = (
        result_df.where("NOT base_failed").select("host", "kept").distinct()
    )
    assert_rows(
        host_verdicts_df,
        "host kept",
        *((host, host != "spam") for host in counts_by_host),
    )
    assert result_df.where("base_failed AND kept").isEmpty()
    assert 0.1 < result_df.where("host = 'unlucky'").first().host_failure_rate < 0.5


def test_thresholds_are_inclusive_and_edge_case_rows_are_preserved(spark):
    def make_repetitive_text(n_unique_words: int) -> str:
        return f"{'x ' * 9} {' '.join(map(str, range(n_unique_words)))}"

    rows = [
        (1, None, GOOD_TEXT),
        (1, None, GOOD_TEXT),
        (2, None, GOOD_TEXT[2:]),
        (3, None, make_repetitive_text(21)),
        (4, None, make_repetitive_text(20)),
    ]
    docs_df = with_clashing_columns(table(spark, DOCS, [*rows, (None, "only", None)]))
    expected = [(1, True), (1, True), (2, False), (3, True), (4, False), (None, False)]
    assert_rows(apply_quality_rules(docs_df), "doc_id kept", *expected)
    assert apply_quality_rules(docs_df.limit(0)).isEmpty()

"""Tests for the language model against a reference implementation and the quality classifier on held-out labels."""

from __future__ import annotations

import itertools
import math
from collections import Counter, defaultdict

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
from pyspark.sql.functions import avg, col, lit

from hoopstats.llm import frames, kneser_ney
from hoopstats.llm.fluency import classify_quality, drop_low_quality, trusted_ids
from support.rows import assert_rows


class ReferenceKneserNey:
    """Pure-Python interpolated modified Kneser-Ney model, with counts keyed by word tuples."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.grams(text))
        }
        for n in range(order - 1, 0, -1):
            self.counts[n] = Counter(ngram[1:] for ngram in self.counts[n + 1])
        self.discounts = {
            n: self.estimate(Counter(counts.values()))
            for n, counts in self.counts.items()
        }
        self.total = Counter()
        self.reserved = defaultdict(float)
        for n, counts in self.counts.items():
            for ngram, count in counts.items():
                self.total[ngram[:-1]] += count
                self.reserved[ngram[:-1]] += self.discounts[n][min(count, 3)]

    @staticmethod
    def estimate(t: Counter) -> list[float]:
        if not all(t[count] for count in (1, 2, 3, 4)):
            return [0, 0.5, 1, 1.5]
        y = t[1] / (t[1] + 2 * t[2])
        discounts = [
            1 - 2 * y * t[2] / t[1],
            2 - 3 * y * t[3] / t[2],
            3 - 4 * y * t[4] / t[3],
        ]
        return [0, *discounts] if min(discounts) > 0 else [0, 0.5, 1, 1.5]

    def grams(self, text: str | None) -> list[tuple]:
        words = [
            pair
            for _, run in itertools.groupby(words_of(text))
            for pair in enumerate(run)
        ]
        padded = ["<s>"] * (self.order - 1) + words + ["</s>"]
        return [
            tuple(padded[start : start + self.order])
            for start in range(len(words) + 1)
            if words
        ]

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (kneser_ney.NUM_WORD_CLASSES + 1)
        backoff_prob = self.probability(ngram[1:])
        context = ngram[:-1]
        count = self.counts[len(ngram)][ngram]
        if not self.total[context]:
            return backoff_prob
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + self.reserved[context] * backoff_prob
        ) / self.total[context]

    def perplexity(self, text: str | None) -> float | None:
        log_probs = [math.log(self.probability(ngram)) for ngram in self.grams(text)]
        return math.exp(-sum(log_probs) / len(log_probs)) if log_probs else None


TRAINING = (
    [random_text(n, 80, vocabulary=200) for n in range(40)]
    + EDGE_CASE_TEXTS
    + ["w1 w2 w3"] * 20
)


@pytest.mark.parametrize(
    ("order", "training"), [(2, TRAINING), (3, TRAINING), (3, ["w1 w2"]), (2, [])]
)
def test_perplexities_match_reference_model(spark, order, training):
    texts = [
        *TRAINING[:5],
        *EDGE_CASE_TEXTS,
        "w1 " * 9,
        random_text("new", 50, 200),
        random_text("long", 20_000, 200),
    ]
    model = kneser_ney.train(make_documents(spark, training), order, shard_words=300)
    rows = collect_sorted(
        model.perplexities(make_documents(spark, texts), block_bytes=1000)
    )
    expected = map(ReferenceKneserNey(training, order).perplexity, texts)
    assert [row["perplexity"] for row in rows] == [
        value and pytest.approx(value, rel=1e-5) for value in expected
    ]
    assert [row["n_words"] for row in rows] == [len(words_of(text)) for text in texts]


def test_reference_probabilities_sum_to_one():
    model = ReferenceKneserNey(TRAINING, 3)
    context = ((0, "w1"), (0, "w2"))
    unigrams = list(model.counts[1])
    unseen_mass = (kneser_ney.NUM_WORD_CLASSES + 1 - len(unigrams)) * model.probability(
        (*context, "unseen")
    )
    assert sum(
        model.probability(context + unigram) for unigram in unigrams
    ) + unseen_mass == pytest.approx(1)


def test_scoring_scans_and_encodes_texts_once(spark, samples):
    docs_df = spark.read.parquet(str(samples / "sf0.001" / "documents.parquet"))
    plan = executed_plan(kneser_ney.train(docs_df).perplexities(docs_df))
    assert (plan.count("ArrowEvalPython"), plan.count("ReusedExchange")) == (1, 1)


def test_classifier_is_accurate_on_held_out_labels(spark, samples):
    docs_df, labels_df = (
        spark.read.parquet(str(samples / "sf0.1" / f"{name}.parquet"))
        for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 3 == 0
    predictions_df = classify_quality(
        docs_df, trusted_ids(labels_df.filter(~is_held_out))
    ).join(labels_df.filter(is_held_out), "doc_id")
    keep_rate_by_label = dict(
        predictions_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rate_by_label[1] > 0.99
    assert keep_rate_by_label[0] < 0.1


@pytest.mark.parametrize(
    "max_broadcast", [frames.MAX_BROADCAST_KEYS, 0], ids=["broadcast", "shuffled"]
)
def test_applies_per_language_thresholds_and_handles_edge_cases(
    spark, monkeypatch, max_broadcast
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", max_broadcast)
    vocab_sizes = {"plain": 20, None: 3000}
    trusted_rows = [
        (n, lang, random_text(n, 200, vocab_sizes[lang]))
        for n, lang in zip(range(120), itertools.cycle(vocab_sizes))
    ]
    diverse_text = random_text("rich", 200, 3000)
    accepted_rows = [
        (200, None, diverse_text),
        (200, None, diverse_text),
        (None, None, diverse_text),
        (201, "unknown", "q r s t"),
        (202, "plain", "q"),
    ]
    rejected_rows = [
        (300, "plain", diverse_text),
        (301, "plain", "w1 " * 200),
        (302, "plain", None),
        (303, None, " "),
    ]
    docs_df = with_clashing_columns(
        table(
            spark,
            "doc_id long, lang string, text string",
            trusted_rows + accepted_rows + rejected_rows,
        )
    )
    trusted_df = table(spark, "doc_id long", zip([*range(120), 5, 999]))

    result_df = drop_low_quality(docs_df, trusted_df)
    assert result_df.columns == docs_df.columns
    assert_rows(result_df, "doc_id lang text", *trusted_rows, *accepted_rows)


def test_keeps_all_rows_without_trusted_docs_and_handles_empty_input(spark):
    docs_df = make_documents(spark, ["a b", "c c c"]).withColumn("lang", lit("en"))
    assert_rows(classify_quality(docs_df, docs_df.limit(0)), "kept", (True,), (True,))
    assert classify_quality(docs_df.limit(0), docs_df).isEmpty()

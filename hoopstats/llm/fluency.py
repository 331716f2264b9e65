"""Filter low-quality text by its perplexity under a language model trained on trusted text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    exp,
    lit,
    log,
    percentile,
    xxhash64,
)

from hoopstats.llm import kneser_ney
from hoopstats.llm.frames import filter_by_keys
from hoopstats.operators.joins import lookup_join
from hoopstats.runtime import checkpointed

# One in this many trusted texts is held out from training to estimate the perplexity of unseen high-quality text.
HOLDOUT_MODULUS = 5
# Total extra surprisal allowed per text, in nats: roughly that of one out-of-vocabulary word.
SURPRISAL_ALLOWANCE = 16


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Return the ``doc_id`` of documents labelled with ``quality`` 1 and not labelled ``toxic``."""
    return labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1").select("doc_id")


def classify_quality(
    docs: DataFrame,
    trusted: DataFrame,
    quantile: float = 0.99,
    margin: float = 2.0,
    order: int = 2,
) -> DataFrame:
    """Score each document's ``text`` and mark it ``kept`` if its perplexity is comparable to that of trusted text.

    A Kneser-Ney model of the given ``order`` is trained on the documents whose ``doc_id`` is in ``trusted``, minus a
    holdout set. The split is by text hash, so duplicates cannot leak across it. The threshold for each ``lang`` is
    ``margin`` times the ``quantile`` of its holdout perplexities. A language with no holdout documents falls back to
    all of its documents, so it is not rejected just for being unseen. Null is treated as a separate language. One rare
    word can dominate the perplexity of a very short text, so each text's threshold is relaxed by
    ``SURPRISAL_ALLOWANCE``.

    Null or empty text has no perplexity and is rejected. Text of any length is scored in full, and the threshold is
    inclusive. Duplicate rows are preserved, and empty input produces empty output. If there is no trusted text, every
    document that contains words is kept. Extra columns are ignored regardless of name.

    Returns:
        One row per input row: ``doc_id, lang, n_words, perplexity, max_perplexity, kept``.
    """
    docs = docs.select(
        "doc_id",
        "lang",
        "text",
        (xxhash64("text") % HOLDOUT_MODULUS == 0).alias("held_out"),
    )
    model = kneser_ney.train(
        filter_by_keys(docs, trusted, "doc_id").filter("NOT held_out"), order
    )
    scores = checkpointed(model.perplexities(docs))
    trusted_quantiles = _quantiles(
        filter_by_keys(scores.filter("held_out"), trusted, "doc_id"),
        quantile,
        "of_trusted",
    )
    thresholds = lookup_join(
        _quantiles(scores, quantile, "of_all"), trusted_quantiles, ["lang"]
    )
    thresholds = checkpointed(
        thresholds.select(
            "lang", (margin * coalesce("of_trusted", "of_all")).alias("limit")
        )
    )
    threshold = col("limit") * exp(SURPRISAL_ALLOWANCE / (col("n_words") + 1))
    outputs = threshold.alias("max_perplexity"), coalesce(
        col("perplexity") <= threshold, lit(False)
    ).alias("kept")
    return lookup_join(scores, thresholds, ["lang"]).select(
        "doc_id", "lang", "n_words", "perplexity", *outputs
    )


def drop_low_quality(
    docs: DataFrame, trusted: DataFrame, **options: float
) -> DataFrame:
    """Drop documents rejected by ``classify_quality`` and any rows sharing their ids. All columns are preserved."""
    return filter_by_keys(
        docs,
        classify_quality(docs, trusted, **options).filter("NOT kept"),
        "doc_id",
        "left_anti",
    )


def _quantiles(scores: DataFrame, quantile: float, name: str) -> DataFrame:
    """Compute a perplexity quantile per language, using a histogram whose size does not grow with the row count."""
    histogram = scores.groupBy(
        "lang", _round_up_to_grid(col("perplexity")).alias("level")
    ).count()
    return histogram.groupBy("lang").agg(
        percentile("level", quantile, col("count")).alias(name)
    )


def _round_up_to_grid(perplexity: Column) -> Column:
    """Round up to a logarithmic grid with steps of about one percent."""
    return exp(ceil(log(perplexity) * 100) / 100)

"""Quality rules for documents, and verdicts on the hosts that they come from. Only built-in functions are used."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    get,
    greatest,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    var_samp,
    when,
)

from hoopstats.llm.frames import column, let, with_struct_fields
from hoopstats.llm.words import NOT_SPACE, word_array
from hoopstats.operators.joins import lookup_join
from hoopstats.runtime import checkpointed

SYMBOL = "[#*$%&|<>]"
# The correlation between documents of one host is kept this far from 0 and 1, where the prior has no finite form.
_MIN_CORRELATION = 1e-6


@dataclass(frozen=True)
class QualityRules:
    """The limits. The first two are the base rules, which reject a document; the first four count against its host."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbols_per_100_words: int = 30
    max_dup_line_percent: int = 50
    repeat_window: int = 8
    max_host_failure_rate: float = 0.5


def with_text_metrics(
    docs: DataFrame, text: str = "text", repeat_window: int = 8
) -> DataFrame:
    """Add what the rules look at, over the whole text. All are 0 for a null or empty text.

    ``n_words`` are parted by ASCII white space and have ``word_chars`` code points. ``n_symbols`` counts the
    characters of ``SYMBOL``. ``n_lines`` have a word, and ``n_dup_lines`` of them equal an earlier line.
    ``n_repeat_words`` lie in a run of ``repeat_window`` words that the text has twice or more, the first included.
    """
    whole = coalesce(column(text), lit(""))

    def measures(words: Column, lines: Column) -> Column:
        values = {
            "n_words": size(words),
            "word_chars": F.length(concat_ws("", words)),
            "n_symbols": regexp_count(whole, lit(SYMBOL)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words, repeat_window),
            "n_lines": size(lines),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in values.items())
        )

    worded = F.filter(split(whole, "\n"), lambda line: line.rlike(NOT_SPACE))
    return with_struct_fields(
        docs,
        let(
            word_array(whole),
            lambda words: let(worded, lambda lines: measures(words, lines)),
        ),
    )


def classify_hosts(outcomes: DataFrame, max_failure_rate: float = 0.5) -> DataFrame:
    """Judge each ``host`` by how many of its documents ``failed``.

    Rates are shrunk towards a beta prior that is fitted to all hosts, so that one bad page does not condemn a host
    where hosts differ little. A host is blocked if its posterior mean is above ``max_failure_rate``, not at it.
    Documents without a host are left out.

    Returns:
        ``host, host_docs, host_failures, host_failure_rate, host_blocked``.
    """
    tallies = count("*").alias("host_docs"), count_if("failed").alias("host_failures")
    hosts = checkpointed(
        outcomes.filter("host IS NOT NULL").groupBy("host").agg(*tallies)
    )
    alpha, beta = fit_beta_prior(hosts)
    rate = (col("host_failures") + alpha) / (col("host_docs") + alpha + beta)
    return hosts.withColumns(
        {"host_failure_rate": rate, "host_blocked": rate > max_failure_rate}
    )


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Fit alpha and beta to the hosts' failure rates by the method of moments.

    Every host weighs the same, so a huge one cannot set the prior. The spread that sampling alone would cause is
    taken out first. If the hosts cannot show any other spread, the prior has their mean and the weight of two
    documents.
    """
    rate = col("host_failures") / col("host_docs")
    mean, variance, sampling = hosts.agg(
        avg(rate), var_samp(rate), avg(1 / col("host_docs"))
    ).first()
    if mean is None:
        return 1.0, 1.0
    weight = 2.0
    if variance is not None and 0 < mean < 1 and sampling < 1:
        correlation = (variance / (mean * (1 - mean)) - sampling) / (1 - sampling)
        weight = 1 / min(max(correlation, _MIN_CORRELATION), 1 - _MIN_CORRELATION) - 1
    return weight * mean, weight * (1 - mean)


def apply_quality_rules(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    key: str = "doc_id",
    text: str = "text",
    host: str = "source",
) -> DataFrame:
    """Measure every document, judge every host by its documents, and join the verdicts back.

    A document is ``kept`` unless it fails a base rule or its host is blocked. A null or empty text fails the base
    rules, a text of any length is measured whole, and a value exactly at a limit passes. A document without a host
    is judged alone. Repeated rows count, and are returned, as often as they came. No rows give no rows. Other columns
    are ignored, whatever their names.

    Returns:
        For every row: ``key``, the columns of ``with_text_measures``, ``base_failed``, those of ``host_verdicts``,
        and ``kept``.
    """
    texts = docs.select(
        column(key).alias("id"), column(host).alias("host"), column(text).alias("text")
    )
    measured = checkpointed(
        with_text_metrics(texts, repeat_window=rules.repeat_window).drop("text")
    )

    def exceeds(part: str, percent: int, whole: str) -> Column:
        return 100 * col(part) > percent * col(whole)

    base_failed = (col("n_words") < rules.min_words) | exceeds(
        "n_repeat_words", rules.max_repeat_percent, "n_words"
    )
    failed = (
        base_failed
        | exceeds("n_symbols", rules.max_symbols_per_100_words, "n_words")
        | exceeds("n_dup_lines", rules.max_dup_line_percent, "n_lines")
    )
    verdicts = classify_hosts(
        measured.select("host", failed.alias("failed")), rules.max_host_failure_rate
    )
    judged = lookup_join(
        measured.withColumn("base_failed", base_failed), verdicts, ["host"]
    )
    kept = expr("NOT base_failed AND host_blocked IS NOT TRUE")
    return judged.withColumn("kept", kept).withColumnRenamed("id", key)


def _count_repeated_words(words: Column, length: int) -> Column:
    """How many words lie in a window that occurs twice. Most texts have no such window, and are spared the sort."""
    windows = transform(
        sequence(lit(0), size(words) - length),
        lambda start: concat_ws(
            " ", *(words[start + offset] for offset in range(length))
        ),
    )

    def in_repeats(phrases: Column) -> Column:
        placed = transform(
            phrases,
            lambda phrase, start: struct(phrase.alias("phrase"), start.alias("start")),
        )
        covered = _covered_length(
            let(sort_array(placed), _repeated_window_starts), length
        )
        return when(size(array_distinct(phrases)) < size(phrases), covered).otherwise(0)

    return when(size(words) > length, let(windows, in_repeats)).otherwise(0)


def _repeated_window_starts(ordered: Column) -> Column:
    """Of windows sorted by phrase, the starts of those that have an equal neighbour, in ascending order."""

    def has_twin(window: Column, place: Column) -> Column:
        return window["phrase"].isin(
            get(ordered, place - 1)["phrase"], get(ordered, place + 1)["phrase"]
        )

    return sort_array(F.filter(ordered, has_twin)["start"])


def _covered_length(starts: Column, length: int) -> Column:
    """The size of the union of windows of one length at ascending starts."""

    def progress(end: Column, total: Column) -> Column:
        return struct(end.alias("end"), total.alias("total"))

    def step(done: Column, start: Column) -> Column:
        return progress(
            start + length,
            done["total"] + start + length - greatest(start, done["end"]),
        )

    return aggregate(starts, progress(lit(0), lit(0)), step)["total"]

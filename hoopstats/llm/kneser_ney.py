"""An interpolated, modified Kneser-Ney n-gram model (Chen and Goodman, 1998) with sharded counts.

Text is split on whitespace and words are hashed into ``NUM_WORD_CLASSES`` classes, so the vocabulary needs no
pruning and an n-gram fits in one integer. Class ids are assigned by frequency in the training corpus to keep those
integers small. Each consecutive repetition of a word is treated as a distinct word, because a plain n-gram model
would not penalize a common word repeated fifty times. Each document is one sequence, wrapped in begin and end markers.

Bigram and higher-order counts grow with the training corpus and are never collected to the driver. For scoring,
each block of documents sends its distinct n-grams as lookup requests to the count shards, so even a very frequent
n-gram costs only one entry per block. Only the unigram tables are broadcast; ``NUM_WORD_CLASSES`` caps them at 32 MB.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from hoopstats.llm.arrays import (
    ShardPartitioner,
    offsets_from_sizes,
    pack,
    concat_ranges,
    mix64,
    unpack,
)
from hoopstats.llm.frames import (
    block_count,
    column,
    columns_except,
    apply_per_group,
    apply_in_slices,
    iter_slices,
    total_bytes,
)
from hoopstats.llm.words import Words
from hoopstats.operators.joins import union_all
from hoopstats.runtime import checkpointed

_ID_BITS = 21
# Classes missing from the training corpus all have zero counts, so they share one id.
_UNSEEN, _BEGIN, _END, _FIRST_CLASS = range(4)
NUM_WORD_CLASSES = (1 << _ID_BITS) - _FIRST_CLASS
# Discounts for n-gram counts of 1, 2 and 3+, used when there is too little data to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Statistics per n-gram. ``count`` is the raw count at the highest order and the continuation count (distinct
# predecessors) at lower orders. The rest describe the n-gram as a context: the total count of its extensions, and
# the number of extensions with a count of 1, 2 and 3+.
_COUNT_COLUMNS = ("count", "total", "once", "twice", "often")
_COUNT_COLUMNS_DDL = ", ".join(f"{name} binary" for name in _COUNT_COLUMNS)
_ROUTING_DDL = "block long, n long, shard long"
_SHARD_DDL = f"shard long, grams binary, {_COUNT_COLUMNS_DDL}"
# Approximate number of blocks' worth of n-grams that a shard looks up at once.
_BLOCKS_PER_RESPONSE = 4


@dataclass(frozen=True)
class LanguageModel:
    """A trained n-gram model. ``counts`` is checkpointed, with one row per order ``n`` (2 and up) and ``shard``."""

    counts: DataFrame
    scorer: _Scorer

    def perplexities(
        self,
        docs: DataFrame,
        key: str = "doc_id",
        text: str = "text",
        block_bytes: int = 6 << 20,
    ) -> DataFrame:
        """Score every row, replacing the ``text`` column with ``n_words`` and ``perplexity``.

        Perplexity covers all words plus the end marker, and is null for documents with no words. Rows are
        hash-partitioned by ``key`` and text into blocks of about ``block_bytes`` of text. Word ids are shuffled
        instead of the raw text.
        """
        scorer, encoder = self.scorer, self.scorer.coder
        n_blocks = block_count(docs, total_bytes(docs, text), block_bytes)
        result_schema = StructType.fromDDL("n_words long, perplexity double")
        blocks = docs.select(
            pmod(xxhash64(column(key), column(text)), lit(n_blocks)).alias("block"),
            apply_in_slices(encoder.packed_ids, "ids binary", column(text))[
                "ids"
            ].alias("ids"),
            struct(*columns_except(docs, [text, *result_schema.names])).alias("others"),
        )

        # Replicate the shards so that a corpus much larger than the training data does not overload them.
        n_replicas = math.ceil(n_blocks / (_BLOCKS_PER_RESPONSE * encoder.n_shards))
        requests = apply_per_group(
            scorer.ask, f"{_ROUTING_DDL}, grams binary", ["block"], blocks
        )
        requests = requests.withColumn(
            "copy", pmod("block", lit(n_replicas)).cast("int")
        )
        counts = self.counts.withColumn(
            "copy", explode(F.sequence(lit(0), lit(n_replicas - 1)))
        )
        responses = apply_per_group(
            scorer.answer,
            f"{_ROUTING_DDL}, {_COUNT_COLUMNS_DDL}",
            ["n", "shard", "copy"],
            requests,
            counts,
        )
        scored = apply_per_group(
            scorer.score,
            StructType([blocks.schema["others"], *result_schema]),
            ["block"],
            blocks,
            responses,
        )
        return scored.select("others.*", *result_schema.names)


def train(
    docs: DataFrame, order: int = 2, text: str = "text", shard_words: int = 1 << 19
) -> LanguageModel:
    """Train an n-gram model of ``order`` 2 or 3, with one count shard per ``shard_words`` words.

    Documents with no words are skipped, and rows are not deduplicated. An empty corpus yields a uniform model.
    """
    if order not in (2, 3):
        raise ValueError("order must be 2 or 3")
    sc = docs.sparkSession.sparkContext
    texts = docs.select(column(text).cast("string").alias("text"))
    partial_counts = texts.mapInArrow(_class_counts, "class long, count long")
    frequencies = (
        partial_counts.groupBy("class").agg(F.sum("count").alias("count")).toArrow()
    )
    ranked_classes = frequencies.sort_by(
        [("count", "descending"), ("class", "ascending")]
    )["class"].to_numpy()
    class_to_id = np.full(NUM_WORD_CLASSES, _UNSEEN, np.uint32)
    class_to_id[ranked_classes] = _FIRST_CLASS + np.arange(len(ranked_classes))
    n_shards = max(
        math.ceil(frequencies["count"].to_numpy().sum() / shard_words),
        sc.defaultParallelism,
    )
    encoder = _NgramEncoder(order, n_shards, sc.broadcast(class_to_id))

    counts_by_order = {
        order: _merge_partial_counts(texts.mapInArrow(encoder.count, _SHARD_DDL))
    }
    for n in range(order - 1, 0, -1):
        counts_by_order[n] = _merge_partial_counts(
            counts_by_order[n + 1].mapInArrow(
                functools.partial(encoder.shorten, n), _SHARD_DDL
            )
        )
    discounts = {n: _estimate_discounts(df) for n, df in counts_by_order.items()}
    unigrams = _unigram_table(
        counts_by_order.pop(1).toArrow(), _FIRST_CLASS + len(ranked_classes), discounts
    )
    counts = union_all(
        df.drop("spectrum").withColumn("n", lit(n).cast("long"))
        for n, df in counts_by_order.items()
    )
    return LanguageModel(counts, _Scorer(encoder, discounts, sc.broadcast(unigrams)))


@dataclass(frozen=True)
class _NgramEncoder:
    """Encodes text as word ids and n-grams, and partitions the n-grams into shards."""

    order: int
    n_shards: int
    id_of_class: Broadcast

    def packed_ids(self, texts: pa.Array) -> dict[str, pa.Array]:
        words = Words(texts)
        return {"ids": pack(self.id_of_class.value[_word_classes(words)], words.bounds)}

    def marked(
        self, ids: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pad each non-empty document in ``ids`` with begin and end markers.

        Returns the padded sequence and the target positions to predict, which are all except the begin markers.
        """
        sizes = sizes[sizes > 0]
        offsets = offsets_from_sizes(sizes + self.order)
        starts = offsets[:-1] + self.order - 1
        sequence = np.full(offsets[-1], _BEGIN, np.uint64)
        sequence[concat_ranges(starts, sizes)] = ids
        sequence[starts + sizes] = _END
        return sequence, concat_ranges(starts, sizes + 1)

    def deal(self, ngrams: np.ndarray) -> ShardPartitioner:
        """Partition n-grams by context, so that those sharing a context are adjacent and compress well.

        Frequent contexts are salted to limit skew: the word of rank ``r`` makes up at most ``1 / r`` of the corpus,
        so its contexts are spread over that fraction of the shards.
        """
        contexts, words = np.divmod(ngrams, 1 << _ID_BITS)
        n_salts = self.n_shards // (contexts % (1 << _ID_BITS) + 1) + 1
        return ShardPartitioner((mix64(contexts) + words % n_salts) % self.n_shards)

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield partial counts of the highest-order n-grams."""
        for words in _words_by_slice(batches):
            sequence, targets = self.marked(
                self.id_of_class.value[_word_classes(words)], words.counts
            )
            ngrams, counts = np.unique(
                _encode_ngrams(sequence, self.order)[targets], return_counts=True
            )
            yield self._partial(ngrams, [counts])

    def shorten(
        self, n: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield partial statistics for order ``n``, derived from the suffixes and contexts of the (n + 1)-grams."""
        for shards in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["grams"])
        ):
            higher_order, (counts, *_) = _unpack_ngram_counts(shards)
            ngrams, inverse = np.unique(
                [higher_order % (1 << n * _ID_BITS), higher_order >> _ID_BITS],
                return_inverse=True,
            )
            suffix_indices, context_indices = inverse
            stat_weights = (counts, counts == 1, counts == 2, counts > 2)
            context_stats = [
                np.bincount(context_indices, weights, len(ngrams))
                for weights in stat_weights
            ]
            # An n-gram of only begin markers is a context with a count of 0, so it adds no continuation count.
            yield self._partial(
                ngrams,
                [np.bincount(suffix_indices, counts > 0, len(ngrams)), *context_stats],
            )

    def _partial(
        self, ngrams: np.ndarray, stats: Sequence[np.ndarray]
    ) -> pa.RecordBatch:
        partitioner = self.deal(ngrams)
        columns = _to_count_columns([partitioner.pack(stat) for stat in stats])
        return pa.record_batch(
            {
                "shard": partitioner.shards,
                "grams": partitioner.pack(ngrams, ascending=True),
                **columns,
            }
        )


@dataclass(frozen=True)
class _Scorer:
    """Joins document blocks with count shards in three steps: build requests, look up counts and score."""

    coder: _NgramEncoder
    discounts: dict[int, np.ndarray]
    unigrams: Broadcast

    def ask(self, block: pa.Table) -> pa.Table:
        """Build one lookup request per order and shard, holding the block's distinct n-grams in ascending order."""
        ids, offsets = unpack(block["ids"])
        sequence, _ = self.coder.marked(ids, np.diff(offsets))
        requests = []
        for n in range(2, self.coder.order + 1):
            ngrams, _ = np.unique(_encode_ngrams(sequence, n), return_counts=True)
            partitioner = self.coder.deal(ngrams)
            routing = {
                "block": partitioner.each(block["block"][0].as_py()),
                "n": partitioner.each(n),
            }
            requests.append(
                pa.table(
                    {
                        **routing,
                        "shard": partitioner.shards,
                        "grams": partitioner.pack(ngrams, ascending=True),
                    }
                )
            )
        return pa.concat_tables(requests)

    def answer(self, requests: pa.Table, shard: pa.Table) -> pa.Table:
        """Look up the statistics of each requested n-gram, defaulting to 0 if it is not in the shard."""
        shard_ngrams, stats = _unpack_ngram_counts(shard)
        padded_stats = [np.append(stat, np.uint64(0)) for stat in stats]
        requested_ngrams, offsets = unpack(requests["grams"], ascending=True)
        indices = (
            pc.index_in(requested_ngrams, pa.array(shard_ngrams))
            .fill_null(len(shard_ngrams))
            .to_numpy()
        )
        routing = {name: requests[name] for name in ("block", "n", "shard")}
        return pa.table(
            {
                **routing,
                **_to_count_columns(
                    [pack(stat[indices], offsets) for stat in padded_stats]
                ),
            }
        )

    def score(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        """Compute each document's perplexity, interpolating word probabilities from the lowest order up."""
        ids, offsets = unpack(block["ids"])
        sizes = np.diff(offsets)
        sequence, targets = self.coder.marked(ids, sizes)
        probability = self.unigrams.value[0, sequence[targets]].astype(np.float64)
        total, backoff_mass = self.unigrams.value[1:, sequence[targets - 1]]
        for n in range(2, self.coder.order + 1):
            ngrams, inverse = np.unique(
                _encode_ngrams(sequence, n), return_inverse=True
            )
            partitioner, order_responses = self.coder.deal(ngrams), responses.filter(
                pc.equal(responses["n"], n)
            )
            count = partitioner.gather(order_responses, "count")
            mass = (
                _apply_discounts(count, self.discounts[n])[inverse[targets]]
                + backoff_mass * probability
            )
            np.divide(mass, total, out=probability, where=total > 0)
            if n < self.coder.order:
                context_stats = [
                    partitioner.gather(order_responses, name)
                    for name in _COUNT_COLUMNS[1:]
                ]
                total, backoff_mass = _context_weights(
                    context_stats, self.discounts[n + 1]
                )[:, inverse[targets - 1]]
        doc_indices = np.repeat(
            np.arange(len(sizes)), np.where(sizes > 0, sizes + 1, 0)
        )
        perplexity = np.exp(
            -np.bincount(doc_indices, np.log(probability), len(sizes)) / (sizes + 1)
        )
        results = {
            "n_words": sizes,
            "perplexity": pa.array(perplexity, mask=sizes == 0),
        }
        return pa.table({"others": block["others"], **results})


def _words_by_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    return (
        Words(batch["text"][row_slice])
        for batch in batches
        for row_slice in iter_slices(batch["text"])
    )


def _word_classes(words: Words) -> np.ndarray:
    """Hash each word, together with its number of consecutive repeats so far, into a class."""
    hashes = words.hashes()
    positions = np.arange(len(words))
    is_run_start = hashes != np.roll(hashes, 1)
    is_run_start[words.bounds[:-1][words.counts > 0]] = True
    repeats = positions - np.maximum.accumulate(positions * is_run_start)
    return mix64(hashes + repeats.view(np.uint64)) % NUM_WORD_CLASSES


def _class_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(NUM_WORD_CLASSES, np.int64)
    for words in _words_by_slice(batches):
        np.add.at(counts, _word_classes(words), 1)
    seen_classes = np.flatnonzero(counts)
    yield pa.record_batch({"class": seen_classes, "count": counts[seen_classes]})


def _encode_ngrams(sequence: np.ndarray, n: int) -> np.ndarray:
    """Encode the n-gram ending at each position as one integer.

    N-grams are left-padded with begin markers, so they never cross a document boundary.
    """
    ngrams, previous_ids = sequence.copy(), sequence
    for lag in range(1, n):
        previous_ids = np.where(
            previous_ids == _BEGIN, _BEGIN, np.roll(previous_ids, 1)
        )
        ngrams |= previous_ids << lag * _ID_BITS
    return ngrams


def _to_count_columns(arrays: Sequence[pa.Array]) -> dict[str, pa.Array]:
    """Map arrays to ``_COUNT_COLUMNS``. Highest-order n-grams are never contexts, so only ``count`` is non-null."""
    return dict.fromkeys(_COUNT_COLUMNS, pa.nulls(len(arrays[0]), pa.binary())) | dict(
        zip(_COUNT_COLUMNS, arrays)
    )


def _unpack_ngram_counts(
    rows: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Unpack the n-grams and their non-null count columns."""
    stats = [
        unpack(rows[name])[0] for name in _COUNT_COLUMNS if not rows[name].null_count
    ]
    return unpack(rows["grams"], ascending=True)[0], stats


def _merge_partial_counts(partial_counts: DataFrame) -> DataFrame:
    """Aggregate partial counts into one row per shard and checkpoint the result.

    ``spectrum`` holds the counts of counts: the number of n-grams with a count of 1, 2, 3 and 4.
    """

    def merge_shard(partials: pa.Table) -> pa.Table:
        ngrams, stats = _unpack_ngram_counts(partials)
        ngrams, inverse = np.unique(ngrams, return_inverse=True)
        sums = [np.bincount(inverse, stat) for stat in stats]
        offsets = np.array([0, len(ngrams)])
        columns = {
            "grams": pack(ngrams, offsets, ascending=True),
            **_to_count_columns([pack(stat, offsets) for stat in sums]),
        }
        count_freqs = [np.count_nonzero(sums[0] == count) for count in (1, 2, 3, 4)]
        return pa.table(
            {"shard": partials["shard"][:1], **columns, "spectrum": [count_freqs]}
        )

    return checkpointed(
        apply_per_group(
            merge_shard,
            f"{_SHARD_DDL}, spectrum array<long>",
            ["shard"],
            partial_counts,
        )
    )


def _estimate_discounts(ngram_counts: DataFrame) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+."""
    count_freqs = ngram_counts.agg(
        *(F.sum(col("spectrum")[i]) for i in range(4))
    ).first()
    if all(count_freqs):
        ratio = count_freqs[0] / (count_freqs[0] + 2 * count_freqs[1])
        estimates = [
            count - (count + 1) * ratio * count_freqs[count] / count_freqs[count - 1]
            for count in (1, 2, 3)
        ]
        if min(estimates) > 0:
            return np.array([0, *estimates])
    return np.array([0, *FALLBACK_DISCOUNTS])


def _apply_discounts(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return counts - discounts[np.minimum(counts, 3)]


def _context_weights(
    context_stats: Sequence[np.ndarray], discounts: np.ndarray
) -> np.ndarray:
    """Return each context's total count and the backoff mass that discounting reserves for the next lower order."""
    total, *extension_counts = context_stats
    return np.stack(
        [
            total,
            sum(
                discount * count
                for discount, count in zip(discounts[1:], extension_counts)
            ),
        ]
    )


def _unigram_table(
    shards: pa.Table, n_ids: int, discounts: dict[int, np.ndarray]
) -> np.ndarray:
    """Build a three-row lookup table indexed by word id: the unigram probability and the two ``_context_weights``."""
    ids, stats = _unpack_ngram_counts(shards)
    dense_stats = np.zeros((len(_COUNT_COLUMNS), n_ids), np.int64)
    dense_stats[:, ids] = stats
    discounted_probs = _apply_discounts(dense_stats[0], discounts[1]) / max(
        dense_stats[0].sum(), 1
    )
    # Distribute the remaining probability mass uniformly over all classes and the end marker.
    probability = discounted_probs + (1 - discounted_probs.sum()) / (
        NUM_WORD_CLASSES + 1
    )
    return np.vstack(
        [probability, _context_weights(dense_stats[1:], discounts[2])], dtype=np.float32
    )

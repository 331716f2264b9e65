"""Turn raw documents into training tokens: filter, deduplicate, decontaminate and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` also contains the ``labels`` and ``benchmark`` tables.
All stages but the last return the columns of ``documents``. See each operator for how it handles nulls, long texts
and duplicate rows. Empty input produces empty output. Extra columns pass through even if an operator outputs a column
of the same name; only the three columns added by the last stage overwrite existing columns.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, struct, when

from hoopstats.llm import tokens
from hoopstats.llm.decontamination import decontaminate
from hoopstats.llm.fluency import drop_low_quality, trusted_ids
from hoopstats.llm.frames import columns_except
from hoopstats.llm.queries import RANK_FILE, table, tokenizer_path
from hoopstats.llm.simhash import drop_near_duplicates
from hoopstats.llm.substrings import remove_repeated_passages
from hoopstats.llm.vocabulary import read_rank_file
from hoopstats.runtime import build_session, checkpointed


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or score poorly under a language model trained on trusted documents."""
    return drop_low_quality(docs, trusted_ids(table(spark, sf_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all but the first occurrence of each 20-word span, and drop documents that lose all their words."""
    return _apply_text_removal(docs, remove_repeated_passages, "n_removed")


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 10-word span found in a benchmark item, and drop documents that lose all their words."""
    return _apply_text_removal(
        docs, lambda df: decontaminate(df, table(spark, sf_dir, "benchmark")), "n_hit"
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip``, which is true if the ids decode to the original text."""
    passthrough = struct(
        *columns_except(docs, ["token_ids", "n_tokens", "round_trip"])
    ).alias("others")
    encoded_df = tokens.encode_and_decode(
        docs.select("text", passthrough), read_rank_file(tokenizer_path(RANK_FILE))
    )
    round_trip = col("decoded") == coalesce("others.text", lit("")).cast("binary")
    return encoded_df.select(
        "others.*", "token_ids", "n_tokens", round_trip.alias("round_trip")
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", cut_benchmark_passages),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, checkpointing each result to shared scratch storage."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpointed(stage(spark, docs, sf_dir))
    return docs


def _apply_text_removal(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame], n_removed_col: str
) -> DataFrame:
    """Apply a transform that removes words and return the original columns, updating ``n_chars`` for edited text."""
    result_df = transform(
        docs.select(
            "doc_id", "text", struct(*columns_except(docs, ["text"])).alias("others")
        )
    )
    is_unchanged = col(n_removed_col) == 0
    columns = {name: col("others")[name] for name in docs.columns} | {
        "text": col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = when(is_unchanged, columns["n_chars"]).otherwise(
            length("text")
        )
    filtered_df = result_df.filter(is_unchanged | (col(n_removed_col) < col("n_words")))
    return filtered_df.select(*(column.alias(name) for name, column in columns.items()))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and encode a corpus."
    )
    parser.add_argument(
        "source", help="folder with the Parquet tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()

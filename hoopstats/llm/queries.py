"""Predefined queries that apply each operator to a folder of Parquet tables and return one row per input row."""

from __future__ import annotations

import hashlib
import os
from importlib.resources import files
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from hoopstats.llm import tokens
from hoopstats.llm.decontamination import decontaminate
from hoopstats.llm.fluency import classify_quality, trusted_ids
from hoopstats.llm.frames import apply_in_slices
from hoopstats.llm.host_rules import apply_quality_rules
from hoopstats.llm.main_text import extract_main_text
from hoopstats.llm.simhash import near_duplicate_groups
from hoopstats.llm.substrings import remove_repeated_passages
from hoopstats.llm.urls import ALLOW, BLOCK, build_rule_index, apply_url_rules
from hoopstats.llm.vocabulary import read_rank_file, read_tokenizer_file
from hoopstats.llm.words import word_array

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
# The (host, path, verdict) rules applied by ``url_verdicts``.
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Resolve a vocabulary file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def expected_sql(query: str) -> str:
    """Load the DuckDB reference SQL for a query that has one. The SQL expects views named after the tables."""
    return (files(__package__) / "sql" / f"{query}.sql").read_text()


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document that duplicate an earlier 20-word span, and hash the remaining words."""
    deduplicated_df = remove_repeated_passages(
        table(spark, folder, "documents").select("doc_id", "text")
    )
    remaining_text = concat_ws(" ", word_array(col("text")))
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", sha2(remaining_text, 256).alias("kept_sha256")
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum id in its near-duplicate group."""
    groups_df = near_duplicate_groups(table(spark, folder, "documents"))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def perplexity_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's perplexity under a model trained on trusted documents, and whether it is kept."""
    return classify_quality(
        table(spark, folder, "documents"), trusted_ids(table(spark, folder, "labels"))
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the matching ``URL_RULES`` rule and verdict for each page. Unmatched pages are allowed."""
    index = build_rule_index(
        spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    )
    return apply_url_rules(table(spark, folder, "pages"), index).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it is kept, using ``source`` as the host."""
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    quality_df = apply_quality_rules(table(spark, folder, "documents"))
    return quality_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", "host", "host_failure_rate"
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report benchmark contamination per document: the overlapping word count and a summary of the matched items."""
    overlap_df = decontaminate(
        table(spark, folder, "documents").select("doc_id", "text"),
        table(spark, folder, "benchmark"),
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``TOKEN_LIMIT``."""
    vocabulary = read_tokenizer_file(tokenizer_path(TOKENIZER_FILE, tokenizer_dir))
    return tokens.count_tokens(table(spark, folder, "documents"), vocabulary).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(table(spark, folder, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return SHA-256 digests of each document's token ids (as little-endian 32-bit integers) and decoded text."""
    vocabulary = read_rank_file(tokenizer_path(RANK_FILE, tokenizer_dir))
    return tokens.encode_and_decode(
        table(spark, folder, "documents"), vocabulary
    ).select(
        "doc_id",
        "n_tokens",
        apply_in_slices(_id_digests, "digest string", col("token_ids"))["digest"].alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _id_digests(ids: pa.ListArray) -> dict[str, list[str]]:
    return {
        "digest": [
            hashlib.sha256(row.values.to_numpy().astype("<u4")).hexdigest()
            for row in ids
        ]
    }

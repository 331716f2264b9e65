"""Small synthetic corpora and helpers for testing the text operators."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hoopstats.runtime import create_small_dataframe as table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "\n  Leading, trailing\r\nand\ttabbed  ",
    "no\xa0break\N{LINE SEPARATOR}here \x1c \x85 NUL\x00byte",
    "ÉCOLE école Straße İstanbul 日本語 \N{BASKETBALL AND HOOP} e\N{COMBINING ACUTE ACCENT}",
]
# Names that the operators use for output or intermediate columns.
CLASHING_COLUMNS = """
    n_words N_REMOVED spans block tie shard id key row others place ids fingerprint host verdict kept item_ids part a.b
""".split()


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return table(spark, "doc_id long, text string", enumerate(texts))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in CLASHING_COLUMNS))


def collect_sorted(df: DataFrame, sort_key: str = "doc_id") -> list[dict]:
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: (row[sort_key] is None, row[sort_key])
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed: object, num_words: int, vocabulary: int = 5000) -> str:
    """Generate random text with a Zipf-like word frequency distribution."""
    rng = random.Random(str(seed))
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(num_words))


def executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )

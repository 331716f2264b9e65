"""Frequent pair mining that avoids a full self-join of large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from hoopstats.operators.joins import lookup_join, union_all
from hoopstats.operators.ranking import top_k_rows
from hoopstats.runtime import checkpointed

_PAIR = ["member_a", "member_b"]


def frequent_pairs(
    df: DataFrame, min_shared: int, block_size: int = 256, **metrics: tuple[str, str]
) -> DataFrame:
    """Find member pairs that share at least ``min_shared`` groups and aggregate metrics over their co-occurrences.

    Uses exact prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). The smallest of ``min_shared`` shared groups
    cannot be among either member's ``min_shared - 1`` largest groups (its suffix). Candidate pairs are therefore
    generated only from each member's remaining groups (its prefix), and suffixes are probed only for those candidates.

    Args:
        df: One row per non-null ``group`` and ``member``, with an arbitrary ``detail`` column.
        block_size: Approximate number of members per block. Groups are split into blocks, and a task pairs two
            blocks at a time.
        metrics: Maps each output column to an aggregate function (``sum``, ``min`` or ``max``) and a SQL expression
            over a co-occurrence's ``detail_a`` and ``detail_b``.

    Returns:
        ``member_a`` (the lesser), ``member_b``, ``shared`` (the number of shared groups), and the metrics.
    """
    metrics = {"shared": ("sum", "1L"), **metrics}
    exprs = [*_PAIR, *(f"{expr} AS {name}" for name, (_, expr) in metrics.items())]
    aggs = [
        F.expr(f"{agg_func}({name}) AS {name}")
        for name, (agg_func, _) in metrics.items()
    ]

    df = checkpointed(df)
    with_sizes = lookup_join(
        df, df.groupBy("group").agg(count("*").alias("size")), ["group"]
    )
    suffixes = checkpointed(
        top_k_rows(with_sizes, ["member"], [desc("size"), "group"], min_shared - 1)
    )
    prefixes = checkpointed(with_sizes.join(suffixes, ["member", "group"], "left_anti"))
    candidates = checkpointed(
        _pairs_within_groups(prefixes, block_size)
        .selectExpr(*exprs)
        .groupBy(*_PAIR)
        .agg(*aggs)
    )

    def probe_suffixes(side: str, other_side: str, other_df: DataFrame) -> DataFrame:
        probes = candidates.select(*_PAIR).join(
            _alias_pair_side(suffixes, side), f"member_{side}"
        )
        return probes.join(
            _alias_pair_side(other_df, other_side), [f"member_{other_side}", "group"]
        ).selectExpr(*exprs)

    partial_metrics = union_all(
        [candidates, probe_suffixes("a", "b", df), probe_suffixes("b", "a", prefixes)]
    )
    return (
        partial_metrics.groupBy(*_PAIR).agg(*aggs).filter(col("shared") >= min_shared)
    )


def _alias_pair_side(df: DataFrame, side: str) -> DataFrame:
    return df.select(
        "group",
        col("member").alias(f"member_{side}"),
        col("detail").alias(f"detail_{side}"),
    )


def _pairs_within_groups(df: DataFrame, block_size: int) -> DataFrame:
    """Generate all member pairs per group. Each pair of blocks forms a tile, and tiles are distributed across tasks."""
    n_blocks = ceil(col("size") / block_size)
    tiles = (
        df.withColumn("own", pmod(xxhash64("member"), n_blocks))
        .withColumn("other", explode(sequence(lit(0), n_blocks - 1)))
        .groupBy(
            "group",
            least("own", "other").alias("low"),
            greatest("own", "other").alias("high"),
        )
        .agg(F.expr("sort_array(collect_list(struct(member, detail, own))) AS present"))
    )
    # Tiles with the same minimum member tend to share other members. Co-locating them lets the caller's partial
    # aggregation combine most co-occurrences of a pair before the shuffle.
    return (
        tiles.selectExpr(
            "present", "low = high AS is_one_block", "present[0].member AS least"
        )
        .hint("rebalance", "least")
        .selectExpr("present", "is_one_block", "posexplode(present) AS (place, a)")
        .selectExpr(
            "a",
            "is_one_block",
            "explode(slice(present, place + 2, size(present))) AS b",
        )
        .filter("is_one_block OR a.own != b.own")
        .selectExpr(
            "a.member AS member_a",
            "a.detail AS detail_a",
            "b.member AS member_b",
            "b.detail AS detail_b",
        )
    )

"""Test the generic operators against brute-force implementations, using inputs with a hot key."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    lit,
    rank,
    unix_date,
    when,
    zeroifnull,
)

from hoopstats.operators.cooccurrence import frequent_pairs
from hoopstats.operators.graph import nearest_sources
from hoopstats.operators.joins import lookup_join
from hoopstats.operators.neighbours import nearest_neighbours
from hoopstats.operators.ranking import greatest_per_key, top_ranks, with_rank
from hoopstats.operators.ridge import ridge_by_group
from hoopstats.operators.sequences import runs, with_lookback, with_running_totals
from support.compare import assert_same_rows
from support.rows import assert_rows, day, collect_tuples

ORDER_COLUMNS = ["day", "n"]


def table(spark, columns: str, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(columns.split(), row)) for row in rows])
    )


@pytest.fixture(scope="module")
def events(spark):
    """Return skewed events: key 0 is dense over a short date range, key 1 is sparse, and key 2 has gaps of months."""
    rng = random.Random(3)
    keys = [0] * 600 + [1] * 120 + [2] * 12
    rows = [
        (
            key,
            day(rng.randrange(200 if key == 0 else 1500)),
            n,
            rng.random() < 0.8,
            rng.choice([None, -3, 0, 5, 8]),
        )
        for n, key in enumerate(keys)
    ]
    return table(spark, "key day n label value", rows)


@pytest.mark.parametrize("descending", [True, False])
@pytest.mark.parametrize("within", [[], ["label"]])
def test_with_rank_matches_window_rank(events, within, descending):
    df = events.withColumn("label", when(col("n") > 50, col("label")))
    order = desc_nulls_last("value") if descending else asc_nulls_last("value")
    expected_df = df.withColumn(
        "rank", rank().over(Window.partitionBy(*within).orderBy(order))
    )
    assert_same_rows(
        with_rank(df, "value", within, descending=descending).toArrow(),
        expected_df.toArrow(),
    )


def test_top_ranks_keeps_ties_and_greatest_per_key_prefers_non_null_values(spark):
    df = table(
        spark,
        "key value n",
        [(1, 9, 1), (1, 7, 2), (1, 7, 3), (1, 5, 4), (2, None, 5), (2, -1, 6)],
    )
    assert_rows(
        top_ranks(df, "value", ["key"], 2),
        "n rank",
        (1, 1),
        (2, 2),
        (3, 2),
        (6, 1),
        (5, 2),
    )
    assert_rows(greatest_per_key(df, ["key"], ["value"]), "n", (1,), (6,))


def test_lookup_join_is_null_safe(spark):
    df = table(spark, "key", [(1,), (None,), (3,)])
    lookup_df = table(spark, "key note", [(1, "one"), (None, "none")])
    assert_rows(
        lookup_join(df, lookup_df, ["key"]),
        "key note",
        (1, "one"),
        (None, "none"),
        (3, None),
    )


def test_running_totals_match_window_sums(events):
    amounts = {"number": lit(1), "total": zeroifnull("value")}
    window = Window.partitionBy("key").orderBy(*ORDER_COLUMNS)
    expected_df = events.withColumns(
        {name: F.sum(amount).over(window) for name, amount in amounts.items()}
    )
    assert_same_rows(
        with_running_totals(events, ["key"], ORDER_COLUMNS, amounts).toArrow(),
        expected_df.toArrow(),
    )


def test_runs_match_python_reference_implementation(events):
    expected = []
    for key, rows in itertools.groupby(sorted(events.collect()), lambda row: row.key):
        key_runs = [
            list(run) for _, run in itertools.groupby(rows, lambda row: row.label)
        ]
        for run_id, run in enumerate(key_runs, 1):
            bounds = (run[0].n, run[-1].n)
            expected.append(
                (
                    key,
                    run_id,
                    run[0].label,
                    run is key_runs[-1],
                    len(run),
                    *bounds,
                    sum(r.n for r in run),
                )
            )
    result_df = runs(events, ["key"], ORDER_COLUMNS, "label", sums=["n"])
    assert_rows(result_df, "key run label is_last length first.n last.n n", *expected)


@pytest.mark.parametrize(("max_rows", "max_days"), [(9, 7), (1, 200)])
def test_lookback_matches_window_partitioned_by_key(events, max_rows, max_days):
    def build_metrics(window):
        return {
            "by_rows": F.sum("value").over(
                window.orderBy(*ORDER_COLUMNS).rowsBetween(-max_rows, 0)
            ),
            "by_days": F.sum("value").over(
                window.orderBy(unix_date("day")).rangeBetween(-max_days, -1)
            ),
        }

    result_df = with_lookback(
        events,
        ["key"],
        ORDER_COLUMNS,
        build_metrics,
        max_rows=max_rows,
        max_days=max_days,
    )
    assert_same_rows(
        result_df.toArrow(),
        events.withColumns(build_metrics(Window.partitionBy("key"))).toArrow(),
    )


@pytest.mark.parametrize(("block", "min_shared"), [(100, 4), (6, 4), (1, 4), (6, 1)])
def test_frequent_pairs_match_brute_force_cooccurrence_counts(spark, block, min_shared):
    rng = random.Random(5)
    groups = [rng.sample(range(12), rng.randint(1, 6)) for _ in range(30)]
    groups += [rng.sample(range(40), size) for size in (10, 12, 20, 25, 25, 40)]
    pair_counts = Counter(
        pair
        for members in groups
        for pair in itertools.combinations(sorted(members), 2)
    )
    df = table(
        spark,
        "group member detail",
        [(n, member, n) for n, group in enumerate(groups) for member in group],
    )

    result_df = frequent_pairs(
        df, min_shared, block, agreeing=("sum", "IF(detail_a = detail_b, 1L, 0L)")
    )
    expected = [
        (*pair, count, count)
        for pair, count in pair_counts.items()
        if count >= min_shared
    ]
    assert_rows(result_df, "member_a member_b shared agreeing", *expected)


def test_frequent_pairs_avoid_pair_explosion_in_large_group(spark):
    members_df = spark.range(100_000).toDF("member")
    memberships_df = members_df.selectExpr(
        "explode(array(-1L, member DIV 2)) AS `group`", "member", "0 AS detail"
    )
    assert frequent_pairs(memberships_df, min_shared=2).count() == 50_000


def test_nearest_sources_minimizes_distance_and_breaks_ties_by_lowest_id(spark):
    groups = {
        "a": [9, 3],
        "b": [3, 4],
        "c": [4, 5, 6],
        "d": [6, 1],
        "e": [5, 7],
        "island": [20, 21],
    }
    memberships_df = table(
        spark,
        "team member",
        [(team, member) for team, members in groups.items() for member in members],
    )
    result_df = nearest_sources(
        memberships_df, "member", ["team"], table(spark, "member", [(9,), (1,), (30,)])
    )
    expected = [
        (9, 0, 9),
        (1, 0, 1),
        (30, 0, 30),
        (3, 1, 9),
        (6, 1, 1),
        (4, 2, 1),
        (5, 2, 1),
        (7, 3, 1),
    ]
    assert_rows(result_df, "member distance nearest_id", *expected)


def test_ridge_matches_closed_form_solution_including_partitioned_systems(spark):
    rng = np.random.default_rng(7)
    shapes = {
        "small": (5, 3),
        "long": (30, 3),
        "wide": (2, 30),
        "solved_sooner": (40, 1),
        "already_solved": (30, 2),
    }
    terms, expected = [], {}
    for group, shape in shapes.items():
        weights, targets = (
            rng.normal(size=shape),
            rng.normal(size=shape[0]) * (group != "already_solved") * 20,
        )
        terms += [
            (group, row, column, weights[row, column], targets[row])
            for row, column in np.ndindex(shape)
        ]
        solution = np.linalg.solve(
            weights.T @ weights + 2 * np.eye(shape[1]), weights.T @ targets
        )
        expected |= {(group, unknown): value for unknown, value in enumerate(solution)}

    result_df = ridge_by_group(
        table(spark, "group equation unknown weight target", terms),
        2.0,
        1e-6,
        task_terms=20,
    )
    assert {
        (group, unknown): value for group, unknown, value in collect_tuples(result_df)
    } == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize(
    ("count", "owners", "cell_points"),
    [(4, 2, 1), (3, 1, 10), (600, 6, 20), (6000, 900, 2000)],
)
def test_nearest_neighbours_are_exact(spark, count, owners, cell_points):
    rng = np.random.default_rng(11)
    vectors = rng.normal(size=(count, 3)) * [10, 1, 0.1]
    vectors[: count // 3] = vectors[0]
    points = pd.DataFrame(vectors, columns=list("xyz")).assign(
        owner=np.arange(count) % owners, item=range(count)
    )

    result = (
        nearest_neighbours(
            spark.createDataFrame(pa.table(points)), "xyz", 5, cell_points
        )
        .toArrow()
        .to_pandas()
    )

    assert (result.owner != result.near_owner).all() and not result.duplicated(
        ["item", "near_item"]
    ).any()
    assert np.allclose(
        result.distance,
        np.linalg.norm(vectors[result["item"]] - vectors[result.near_item], axis=1),
    )
    distances = result.sort_values("place").groupby("item").distance.apply(list)
    for item in range(count):
        expected = np.sort(
            np.linalg.norm(
                vectors[points.owner != item % owners] - vectors[item], axis=1
            )
        )[:5]
        assert distances.get(item, []) == pytest.approx(list(expected), abs=1e-9)

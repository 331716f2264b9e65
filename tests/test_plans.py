"""Test the physical plan properties that determine whether a query scales on a large cluster."""

from __future__ import annotations

import re
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql.functions import avg

from hoopstats.models import leaders, marts, records, standings, streaks
from hoopstats.operators import graph, ridge
from hoopstats.operators.joins import lookup_join
from hoopstats.quality.checks import check_complete
from hoopstats.queries import finals, planning, quality
from hoopstats.schemas import PLAYER_GAMES, TEAM_GAMES
from hoopstats.sources.datasets import Dataset
from hoopstats.sources.feeds import BOX_SCORE_FEED
from support.rows import day, player_rows
from support.stops import stopped_at


@contextmanager
def settings(spark, values: dict[str, str]):
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


@pytest.fixture
def folder(spark, samples):
    """Yield the path to the smallest sample dataset, with automatic broadcast joins disabled."""
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "999",
        },
    ):
        yield str(samples / "sf0.001")


def final_plan(rows) -> str:
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    ("model", "table"),
    [
        (leaders.career_leaderboards, PLAYER_GAMES),
        (leaders.total_triple_doubles, PLAYER_GAMES),
        (records.career_milestones, PLAYER_GAMES),
        (records.record_progression, PLAYER_GAMES),
        (streaks.scoring_streaks, PLAYER_GAMES),
        (streaks.player_stints, PLAYER_GAMES),
        (streaks.rolling_form, PLAYER_GAMES),
        (marts.player_season_stats, PLAYER_GAMES),
        (streaks.longest_win_streaks, TEAM_GAMES),
        (standings.season_standings, TEAM_GAMES),
        (standings.playoff_series, TEAM_GAMES),
    ],
)
def test_game_log_is_scanned_once_without_python_udfs_or_cross_joins(
    spark, folder, model, table
):
    plan = final_plan(model(Dataset(spark, folder).read(table)))
    assert len(re.findall(f"FileScan .*{Path(folder).name}", plan)) == 1
    assert "video_available" not in plan
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


def test_leaderboard_uses_column_pruning_and_predicate_pushdown(spark, folder):
    plan = final_plan(
        leaders.career_leaderboard(Dataset(spark, folder).read(PLAYER_GAMES), "pts")
    )
    assert (
        "ReadSchema: struct<season_type:string,player_id:bigint,player_name:string,pts:bigint>"
        in plan
    )
    assert "EqualTo(season_type,Regular Season)" in plan


def test_top_k_limit_is_applied_before_shuffle(spark, folder):
    plan = final_plan(leaders.season_leaders(Dataset(spark, folder).read(PLAYER_GAMES)))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)


def test_final_player_games_avoids_shuffle_joins(spark, folder):
    plan = final_plan(finals.final_player_games(spark, folder))
    assert not re.search("SortMergeJoin|ShuffledHashJoin|NestedLoop", plan)


@pytest.mark.parametrize(
    "model", [marts.player_season_stats, marts.player_opponent_splits]
)
def test_game_log_is_aggregated_without_sorting(spark, samples, model):
    plan = final_plan(
        model(Dataset(spark, str(samples / "sf0.001")).read(PLAYER_GAMES))
    )
    assert "Sort" not in plan


def test_record_progression_semi_joins_on_record_dates_before_shuffle(spark, folder):
    above_scan = final_plan(
        records.record_progression(Dataset(spark, folder).read(PLAYER_GAMES))
    ).split("FileScan")[0]
    assert re.search(
        "BroadcastHashJoin .* LeftSemi", above_scan.rpartition("Exchange")[2]
    )


def test_teammate_triple_doubles_filters_team_games_before_date_aggregation(
    spark, folder
):
    plan = final_plan(
        records.teammate_triple_doubles(
            Dataset(spark, folder).read(PLAYER_GAMES), pts=10, min_rows=1
        )
    )
    assert re.search(
        "BroadcastHashJoin .*xxhash64.* LeftSemi",
        plan.split("partial_max")[1].split("FileScan")[0],
    ), plan
    assert plan.count("PushedFilters: [IsNotNull(pts)") == 2


def test_nearest_sources_prunes_memberships_on_each_iteration(spark, monkeypatch):
    checkpoints = []
    original_checkpointed = graph.checkpointed
    monkeypatch.setattr(
        graph,
        "checkpointed",
        lambda rows: checkpoints.append(original_checkpointed(rows)) or checkpoints[-1],
    )
    chain_df = spark.range(3).selectExpr(
        "id AS team", "explode(array(id, id, id + 1)) AS member"
    )
    graph.nearest_sources(chain_df, "member", ["team"], chain_df.where("member = 0"))
    assert [df.count() for df in checkpoints if "team" in df.columns] == [6, 5, 3, 1, 0]


def test_ridge_iteration_does_not_shuffle_terms(spark, monkeypatch):
    products, original_product = [], ridge._product
    monkeypatch.setattr(
        ridge,
        "_product",
        lambda *args: products.append(original_product(*args)) or products[-1],
    )
    terms_df = spark.sql(
        "SELECT 0 AS `group`, id AS equation, id % 2 AS `unknown`, 1D weight, 1D target FROM range(9)"
    )

    def check_plans(*_) -> bool:
        for plan in map(final_plan, products):
            above_join, _, below_join = plan.split("InMemoryTableScan")[0].rpartition(
                "ShuffledHashJoin"
            )
            assert above_join and "Exchange" not in below_join
        return len(products) == 2

    with stopped_at(ridge, "_stepped", check_plans):
        ridge.ridge_by_group(terms_df, penalty=1, tolerance=0.1, task_terms=4)


def test_ridge_iteration_joins_one_row_per_tile_instead_of_per_term(spark, monkeypatch):
    join_input_counts = []
    original_product = ridge._product
    terms_df = spark.sql(
        "SELECT 0 `group`, id DIV 9 equation, id % 700 `unknown`, 1D weight, 1D target FROM range(9000)"
    )

    def product_spy(layout_df, vector_df, *keys):
        join_input_counts.append((layout_df.count(), vector_df.count()))
        return original_product(layout_df, vector_df, *keys)

    monkeypatch.setattr(ridge, "_product", product_spy)
    with stopped_at(ridge, "_stepped"):
        ridge.ridge_by_group(terms_df, penalty=1, tolerance=0.1, task_terms=1000)
    assert join_input_counts == [(9, 3), (9, 3)]


def test_path_only_queries_do_not_read_body_column(spark, folder):
    dataset = Dataset(spark, folder)
    missing_df = check_complete(
        dataset.read(TEAM_GAMES), dataset.landings(BOX_SCORE_FEED)
    )
    for df in (
        missing_df,
        quality.landed_keys(spark, folder),
        planning.pending_inputs(spark, folder),
    ):
        assert "body" not in final_plan(df)


def test_filtering_conformed_records_does_not_reparse_json(spark, folder):
    with settings(spark, {"spark.sql.debug.maxToStringFields": "1000"}):
        plan = final_plan(planning.reconcile_anchored(spark, folder))
    # Exclude FileScan nodes, which list the parent filter without evaluating it.
    plan_without_scans = re.sub("FileScan.*", "", plan)
    # One call validates the body, one splits it into records, and one parses each record's fields.
    assert plan_without_scans.count("from_json(") == 3


def test_date_range_filter_prunes_partitions(spark, warehouse):
    warehouse.append(PLAYER_GAMES, player_rows(spark, [{"pts": 1}] * 3))
    plan = final_plan(
        leaders.period_leaders(warehouse.read(PLAYER_GAMES), day(2), day(3))
    )
    assert re.search(r"PartitionFilters: \[[^\]]*game_date#\d+ >= 2024-11-02", plan)


def test_lookup_join_splits_skewed_partition_between_two_aggregations(spark):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, id, 0) AS key", "id"
    )
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, large_table_conf):
        joined_df = lookup_join(
            df, df.groupBy("key").agg(avg("id").alias("mean")), ["key"]
        )
        assert "skew=true" in final_plan(
            joined_df.where("id >= mean").groupBy("key").count()
        )

"""Queries that create tables, shard them by era, and build and document the models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from hoopstats.functions.sql import qualified_name
from hoopstats.jobs import build, rebuild
from hoopstats.jobs.game_logs import FIRST_SCHEDULED_DAY
from hoopstats.jobs.maintenance import shard_by_era
from hoopstats.operators.joins import union_all
from hoopstats.plans.model_graph import MODELS
from hoopstats.queries.inputs import (
    read_all_landings,
    empty_warehouse,
    new_database_name,
    source,
    create_seeded_warehouse,
)
from hoopstats.runtime import run_in_parallel, scratch_folder, create_small_dataframe
from hoopstats.schemas import FACTS, GAME_LOGS, TABLES
from hoopstats.sources import catalog
from hoopstats.sources.datasets import Dataset
from hoopstats.sources.eras import EraShards


def create_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the input schemas, create the eleven tables in a new database, and return their column metadata."""
    dataset = Dataset(spark, folder)
    database = new_database_name()
    run_in_parallel(spark, dataset.require_declared_columns, TABLES)
    empty_warehouse(spark).register(database)
    return catalog.describe_tables(spark, database)


def route_era(spark: SparkSession, folder: str) -> DataFrame:
    """Shard the five fact tables by era and return each shard's row count, game count and date range."""
    shards = EraShards(spark, scratch_folder(spark, "eras"))
    shard_by_era(source(spark, folder), shards)
    sharded_df = union_all(
        shards.read_with_era(table).select(
            lit(table.name).alias("table_name"), "era", "game_id", "game_date"
        )
        for table in FACTS
    )
    return sharded_df.groupBy("table_name", "era").agg(
        count("*").alias("row_count"),
        count_distinct("game_id").alias("games"),
        F.min("game_date").alias("first_date"),
        F.max("game_date").alias("last_date"),
    )


def build_models(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the 27 models to a new database and return their row counts."""
    row_counts = build.build_models(
        create_seeded_warehouse(spark, folder), new_database_name()
    ).require_success()
    rows = (
        (name, MODELS[name].kind, row_count)
        for name, row_count in sorted(row_counts.items())
    )
    return create_small_dataframe(
        spark, "model string, kind string, row_count bigint", rows
    )


def model_catalog(
    spark: SparkSession, folder: str, built_on: date = FIRST_SCHEDULED_DAY
) -> DataFrame:
    """Build the models from games before ``built_on``, append the rest, and read the catalog from a new session."""
    inputs = source(spark, folder)
    snapshot = Dataset(spark, scratch_folder(spark, "export"))
    database = new_database_name()
    is_before_build = col("game_date") < built_on
    warehouse = create_seeded_warehouse(spark, snapshot.folder)
    run_in_parallel(
        spark,
        lambda log: inputs.read(log)
        .filter(is_before_build)
        .write.parquet(snapshot.location(log)),
        GAME_LOGS,
    )
    build.build_models(warehouse, database).require_success()
    run_in_parallel(
        spark,
        lambda log: warehouse.append(log, inputs.read(log).filter(~is_before_build)),
        GAME_LOGS,
    )
    return spark.createDataFrame(
        build.model_catalog(spark.newSession(), database).toArrow()
    )


def rebuild_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild a warehouse from the landed files alone and return summary statistics for every table and model."""
    database = new_database_name()
    report = rebuild.rebuild_warehouse(
        read_all_landings(spark, folder),
        empty_warehouse(spark),
        database,
        allow_gaps=True,
    )
    model_row_counts = report.require_success()["models"]

    def compute_table_stats(name: str) -> tuple:
        df = spark.table(qualified_name(database, name))
        kind = MODELS[name].kind if name in MODELS else "loaded"
        days_sql = "count(DISTINCT game_date)" if "game_date" in df.columns else "NULL"
        pts_sql = "sum(pts)" if "pts" in df.columns else "NULL"
        if days_sql == pts_sql and name in model_row_counts:
            return name, kind, model_row_counts[name], None, None
        return name, kind, *df.selectExpr("count(*)", days_sql, pts_sql).first()

    stats = run_in_parallel(
        spark,
        compute_table_stats,
        [*(table.name for table in TABLES), *sorted(model_row_counts)],
    )
    return create_small_dataframe(
        spark,
        "name string, kind string, row_count bigint, days bigint, pts bigint",
        stats,
    )

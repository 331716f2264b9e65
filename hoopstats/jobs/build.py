"""Build, publish and document the analytic models."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from hoopstats.functions.sql import qualified_name
from hoopstats.jobs.steps import StepReport, run_steps
from hoopstats.plans.model_graph import MODELS, Model, resolve_model_dependencies
from hoopstats.runtime import checkpointed, run_in_parallel, create_small_dataframe
from hoopstats.schemas import GAME_LOGS
from hoopstats.sources.catalog import describe_objects, publish_table, publish_view
from hoopstats.sources.warehouse import Warehouse

_CATALOG_DDL = "model string, kind string, description string, column_names array<string>, row_count bigint, is_stale boolean"


def build_models(
    warehouse: Warehouse,
    database: str,
    selected: Iterable[str] | None = None,
    models: Mapping[str, Model] = MODELS,
) -> StepReport[int]:
    """Publish the selected models (default: all) to a catalog database in dependency order.

    The warehouse's game logs are registered in the database first. Tables are materialized until the next build; views
    are stored as SQL and reflect later loads. Each view is fully evaluated once so that errors surface at build time
    rather than at query time. Previous results are overwritten, and a failure blocks only downstream models.

    Returns:
        A report with the row count of each published model.
    """
    spark, intermediates = warehouse.spark, {}
    warehouse.register(database, GAME_LOGS)

    def read_input(name: str) -> DataFrame:
        return (
            intermediates[name]
            if name in intermediates
            else spark.table(qualified_name(database, name))
        )

    def build_model(name: str) -> int:
        model = models[name]
        if model.kind == "view":
            view_sql = model.build.sql(
                *(qualified_name(database, source) for source in model.inputs)
            )
            return _evaluate_and_count(
                publish_view(spark, name, view_sql, database, model.description)
            )
        df = model.build(*map(read_input, model.inputs))
        if model.kind == "table":
            return publish_table(
                warehouse, name, df, database, model.description
            ).count()
        intermediates[name] = checkpointed(df)
        return intermediates[name].count()

    report = run_steps(
        spark,
        resolve_model_dependencies(models if selected is None else selected, models),
        build_model,
    )
    report.done = {
        name: count for name, count in report.done.items() if name not in intermediates
    }
    return report


def model_catalog(
    spark: SparkSession, database: str, models: Mapping[str, Model] = MODELS
) -> DataFrame:
    """Return metadata for the models in a database without modifying them.

    ``kind``, ``description`` and ``column_names`` come from the catalog. ``is_stale`` is true if rebuilding a table
    from the database's game logs would produce different rows. Views are never stale.
    """
    catalog_df = describe_objects(spark, database).filter(
        col("table_name").isin(list(models))
    )
    models_df = catalog_df.selectExpr(
        "table_name",
        "IF(type = 'VIEW', 'view', 'table') AS kind",
        "comment",
        "columns.name",
    )

    @functools.cache
    def recompute(name: str) -> DataFrame:
        if name not in models:
            return spark.table(qualified_name(database, name))
        df = models[name].build(*map(recompute, models[name].inputs))
        return checkpointed(df) if models[name].kind == "intermediate" else df

    entries = sorted(models_df.collect())
    rebuilt = {
        entry.table_name: recompute(entry.table_name)
        for entry in entries
        if entry.kind == "table"
    }

    def describe_model(entry: Row) -> tuple:
        current_df = spark.table(qualified_name(database, entry.table_name))
        return (
            *entry,
            current_df.count(),
            entry.kind == "table"
            and _dataframes_differ(current_df, rebuilt[entry.table_name]),
        )

    return create_small_dataframe(
        spark, _CATALOG_DDL, run_in_parallel(spark, describe_model, entries)
    )


def _evaluate_and_count(df: DataFrame) -> int:
    """Count the rows while forcing evaluation of every column, which a plain ``count()`` would skip."""
    observation = Observation()
    df.observe(observation, F.count("*").alias("rows")).write.save(
        format="noop", mode="overwrite"
    )
    return observation.get["rows"]


def _dataframes_differ(left_df: DataFrame, right_df: DataFrame) -> bool:
    """Return whether any row occurs a different number of times in the two DataFrames."""
    signed_df = left_df.withColumn("sign", lit(1)).unionByName(
        right_df.withColumn("sign", lit(-1))
    )
    return (
        not signed_df.groupBy(*left_df.columns)
        .agg(F.sum("sign").alias("surplus"))
        .filter("surplus != 0")
        .isEmpty()
    )

"""Helpers to publish tables and views and read a database's catalog metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    explode,
    from_json,
    inline,
    lit,
    split,
    try_element_at,
)

from hoopstats.functions.sql import literal, qualified_name
from hoopstats.operators.joins import union_all
from hoopstats.sources import ddl, storage
from hoopstats.sources.warehouse import REQUIRED_PROPERTY, Warehouse

_DESCRIPTION_DDL = (
    "table_name string, type string, comment string, columns array<struct<name: string, type: struct<name: string>>>, "
    "partition_columns array<string>, table_properties map<string, string>"
)


def publish_table(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    database: str | None = None,
    description: str | None = None,
) -> DataFrame:
    """Write ``df`` under the warehouse's ``models`` folder, overwriting any previous version, and read it back.

    If ``database`` is given, the table is also registered there, with ``description`` as its comment.
    """
    folder = warehouse.folder("models", name)
    if not database:
        return storage.materialize(df, folder)
    warehouse.create_database(database)
    df.write.saveAsTable(
        qualified_name(database, name), "parquet", "overwrite", path=folder
    )
    if description:
        warehouse.spark.sql(
            f"COMMENT ON TABLE {qualified_name(database, name)} IS {literal(description)}"
        )
    return warehouse.spark.table(qualified_name(database, name))


def publish_view(
    spark: SparkSession, name: str, query: str, database: str, description: str
) -> DataFrame:
    """Register ``query`` as a view in ``database`` and return it. The view is recomputed on every read."""
    ddl.create_view(spark, qualified_name(database, name), query, description)
    return spark.table(qualified_name(database, name))


def describe_objects(spark: SparkSession, database: str) -> DataFrame:
    """Return one metadata row per table or view in a database: ``table_name, type, comment, columns`` and so on."""
    tables = (
        spark.sql(f"SHOW TABLES IN {qualified_name(database)}")
        .filter("NOT isTemporary")
        .collect()
    )
    describe_dfs = (
        spark.sql(
            f"DESCRIBE TABLE EXTENDED {qualified_name(database, row.tableName)} AS JSON"
        )
        for row in tables
    )
    metadata_df = union_all(
        [storage.empty_dataframe(spark, "json_metadata string"), *describe_dfs]
    )
    return metadata_df.select(
        inline(array(from_json("json_metadata", _DESCRIPTION_DDL)))
    )


def describe_tables(spark: SparkSession, database: str) -> DataFrame:
    """Return the catalog's column metadata for the warehouse tables in a database."""
    return (
        describe_objects(spark, database)
        .withColumn(
            "required",
            split(try_element_at("table_properties", lit(REQUIRED_PROPERTY)), ","),
        )
        .filter("required IS NOT NULL")
        .withColumn("field", explode("columns"))
        .selectExpr(
            "table_name",
            "field.name AS column_name",
            "field.type.name AS data_type",
            "array_contains(required, field.name) AS required",
            "coalesce(array_contains(partition_columns, field.name), false) AS is_partition",
        )
    )

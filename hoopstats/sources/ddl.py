"""DDL helpers for databases, external tables and views in Spark's catalog. Identifiers must already be quoted."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from hoopstats.functions.sql import literal
from hoopstats.runtime import default_settings
from hoopstats.sources.storage import qualify_path

# Stores a hash of the location, because catalogs normalize paths and redact values that look like secrets.
_FOLDER_PROPERTY = "hoopstats.folder"


def create_database(spark: SparkSession, name: str, folder: str) -> None:
    """Create a database if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {literal(qualify_path(spark, folder))}"
    )


def create_table(
    spark: SparkSession,
    name: str,
    schema_ddl: str,
    folder: str,
    description: str,
    partition_cols: Sequence[str] = (),
    properties: Mapping[str, str] | None = None,
) -> None:
    """Register an existing folder as an external Parquet table if needed, then sync its partitions or refresh it.

    Raises:
        FileExistsError: A table with this name already exists at a different location.
    """
    location = qualify_path(spark, folder)
    digest = hashlib.sha256(location.encode()).hexdigest()
    property_pairs = {**(properties or {}), _FOLDER_PROPERTY: digest}.items()
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_cols)})" if partition_cols else ""
    )
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {name} ({schema_ddl}) USING parquet {partition_clause}
        LOCATION {literal(location)} COMMENT {literal(description)}
        TBLPROPERTIES ({", ".join(" = ".join(map(literal, pair)) for pair in property_pairs)})"""
    )
    if (
        dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect()).get(_FOLDER_PROPERTY)
        != digest
    ):
        raise FileExistsError(
            f"{name} is already a table over another folder than {location}"
        )
    # Disable fast stats; otherwise REPAIR TABLE would list the files in every partition.
    with default_settings(spark, {"spark.sql.hive.gatherFastStats": "false"}):
        spark.sql(
            f"REPAIR TABLE {name} SYNC PARTITIONS"
            if partition_cols
            else f"REFRESH TABLE {name}"
        )


def create_view(spark: SparkSession, name: str, query: str, description: str) -> None:
    """Create or replace a persistent view."""
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} COMMENT {literal(description)} AS {query}"
    )

"""File and partition I/O helpers for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set, concat, concat_ws, lit

from hoopstats.runtime import default_settings, run_in_parallel

_WRITE_SETTINGS = {
    # Per-file overhead is roughly constant, so even a small write is worth parallelizing across all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    # Codegen fuses a wide table's casts into one method, and the JVM does not JIT-compile methods over 8000 bytes.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def _resolve_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of ``location``, so that it resolves the same way in any context."""
    file_system, path = _resolve_path(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    file_system, path = _resolve_path(spark, location)
    return file_system.exists(path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, f"{folder}/_SUCCESS")


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern."""
    file_system, path = _resolve_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    ]


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, path = _resolve_path(spark, folder)
    file_system.mkdirs(path)


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file, such as a marker or a model's coefficients."""
    file_system, path = _resolve_path(spark, location)
    with closing(file_system.open(path)) as file:
        return file.readAllBytes().decode()


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Create or overwrite a small file."""
    file_system, path = _resolve_path(spark, location)
    with closing(file_system.create(path)) as file:
        file.write(content)


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Create or overwrite a small text file."""
    write_bytes(spark, location, text.encode())


def glob_any_of(values: Iterable[object] | None) -> str:
    """Build a glob pattern that matches any of ``values``, or ``*`` if ``values`` is None."""
    return "*" if values is None else "{" + ",".join(map(str, values)) + "}"


def empty_dataframe(spark: SparkSession, ddl: str) -> DataFrame:
    """Create an empty DataFrame with the given DDL schema."""
    return spark.sql(f"SELECT inline(CAST(NULL AS ARRAY<STRUCT<{ddl}>>))").limit(0)


def read_folder(
    spark: SparkSession,
    folder: str,
    ddl: str,
    file_format: str = "parquet",
    scope: str | None = None,
    **options: str,
) -> DataFrame:
    """Read a folder with an explicit schema that includes partition columns. A missing folder reads as empty.

    If the ``scope`` glob is given, only matching partitions are listed.
    """
    empty_df = empty_dataframe(spark, ddl)
    location = f"{folder}/{scope}" if scope else folder
    file_system, path = _resolve_path(spark, location)
    if not file_system.globStatus(path):
        return empty_df
    # By default, Spark starts one listing task per partition folder.
    listing_tasks = str(4 * spark.sparkContext.defaultParallelism)
    with default_settings(
        spark,
        {"spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_tasks},
    ):
        return spark.read.load(
            location, file_format, ddl, basePath=folder, **options
        ).selectExpr(*empty_df.columns)


def materialize(rows: DataFrame, folder: str) -> DataFrame:
    """Overwrite ``folder`` with ``rows`` as Parquet and return a DataFrame that reads them back."""
    rows.write.parquet(folder, "overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def write_partitions(
    rows: DataFrame,
    folder: str,
    keys: Sequence[str],
    mode: str,
    file_format: str = "parquet",
    **options: str,
) -> None:
    """Write ``rows`` partitioned by ``keys``. Each task writes one file per partition it has rows for."""
    with default_settings(rows.sparkSession, _WRITE_SETTINGS):
        rows.write.save(folder, file_format, mode, list(keys), **options)


def rebalance_by(rows: DataFrame, *keys: str) -> DataFrame:
    """Rebalance rows for writing: one task, and so one file, per key, with skewed keys split across several."""
    return rows.hint("rebalance", *keys)


def overwrite_partitions(
    rows: DataFrame,
    folder: str,
    keys: Sequence[str],
    scope: str | None = None,
    file_format: str = "parquet",
) -> None:
    """Overwrite the partitions present in ``rows`` and truncate any others that match ``scope``.

    Spark's dynamic partition overwrite skips partitions that receive no new rows. The written partitions are therefore
    tracked with an observation, and any others that match the ``scope`` glob are truncated afterwards.
    """
    spark = rows.sparkSession
    existing_paths = matching(spark, f"{folder}/{scope}") if scope else []
    if not existing_paths:
        write_partitions(
            rows,
            folder,
            keys,
            "overwrite",
            file_format,
            partitionOverwriteMode="dynamic",
        )
        return

    observation = Observation()
    partition_path = concat_ws("/", *(concat(lit(f"{key}="), key) for key in keys))
    observed_df = rows.observe(
        observation, collect_set(partition_path).alias("partitions")
    )
    write_partitions(
        observed_df,
        folder,
        keys,
        "overwrite",
        file_format,
        partitionOverwriteMode="dynamic",
    )
    written_partitions = set(observation.get["partitions"])
    empty_df = empty_dataframe(spark, rows.drop(*keys).schema.toNullable().toDDL())
    stale_paths = [
        path
        for path in existing_paths
        if unquote("/".join(path.split("/")[-len(keys) :])) not in written_partitions
    ]
    run_in_parallel(
        spark,
        lambda path: empty_df.write.save(path, file_format, "overwrite"),
        stale_paths,
    )

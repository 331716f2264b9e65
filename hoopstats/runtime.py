"""Session configuration, shared scratch space, and concurrent execution of independent Spark jobs."""

from __future__ import annotations

import functools
import sys
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Spark sizes tasks by compressed shuffle bytes, which underestimates the work for landed JSON by a factor of ten.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Recording the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative and streaming jobs reuse a few hundred generated classes; the default cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Avoid per-job overhead: rendering the full plan for the UI, and class lookups in a session with no artifacts.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.artifact.isolation.enabled": "false",
}

MAX_PARALLEL_JOBS = 8

_default_users: Counter[tuple[SparkSession, str]] = Counter()
_defaults_lock = threading.Lock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    return (
        SparkSession.builder.appName("hoopstats")
        .config(map={**SESSION_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings for the duration of a block, without overriding any that the user has set.

    Settings are reference-counted: when blocks overlap, as in parallel jobs, each is unset after its last block exits.
    """
    with _defaults_lock:
        applied_keys = [
            key
            for key in settings
            if _default_users[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in applied_keys:
            if not _default_users[spark, key]:
                spark.conf.set(key, settings[key])
            _default_users[spark, key] += 1
    try:
        yield
    finally:
        with _defaults_lock:
            for key in applied_keys:
                _default_users[spark, key] -= 1
                if not _default_users[spark, key]:
                    del _default_users[spark, key]
                    spark.conf.unset(key)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@functools.cache
def _local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="hoopstats-", ignore_cleanup_errors=True)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Name a new folder that every executor can reach, below ``spark.checkpoint.dir``.

    A single-machine session without that setting gets a temporary folder that lasts as long as the process.
    """
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        base_dir = _local_temp_folder().name
    return f"{base_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Materialize ``rows`` as Parquet in shared scratch space and read it back.

    This truncates lineage, and the result survives executor loss. Parquet also enables column pruning downstream
    and lets Spark choose join strategies from the actual data size. The result is bound to the ``reader`` session
    if given, otherwise to the session of ``rows``.
    """
    checkpoint_path = scratch_folder(rows.sparkSession, "checkpoint")
    rows.write.parquet(checkpoint_path)
    return (
        (reader or rows.sparkSession).read.schema(rows.schema).parquet(checkpoint_path)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a block. Lost partitions are recomputed."""
    # Let AQE coalesce partitions; otherwise even a small cached DataFrame keeps all its shuffle partitions.
    with default_settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_small_dataframe(
    spark: SparkSession, ddl: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting a Python worker."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run the Spark jobs of ``action`` for each item concurrently; raise the first error after all have finished."""
    with ThreadPoolExecutor(MAX_PARALLEL_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])

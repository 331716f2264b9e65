"""Batch and streaming readers for exported tables and landed files."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, concat, lit, substring_index
from pyspark.sql.streaming import DataStreamReader

from hoopstats.schemas import Table
from hoopstats.sources.feeds import Feed
from hoopstats.sources.storage import exists

LANDING_DDL = "path string, landed_at timestamp, body string"
_RAW_FILE_DDL = "path string, modificationTime timestamp, length bigint, content binary"


class TableSource(Protocol):
    """Interface for reading the declared tables, implemented by :class:`Dataset` and the warehouse."""

    def read(self, table: Table) -> DataFrame: ...


@dataclass(frozen=True)
class Dataset:
    """A read-only folder of input data.

    A table is the Parquet file or folder ``<table>.parquet``. A feed is either such a table with one row per
    landed file version (``path, landed_at, body``), or a tree of raw JSON files under the feed's folder.

    Attributes:
        files_per_batch: Maximum number of files per streaming micro-batch.
    """

    spark: SparkSession
    folder: str
    files_per_batch: int = 10_000

    def location(self, table: Table) -> str:
        """Return the path to a table's files."""
        return f"{self.folder}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(table.ddl).parquet(self.location(table))

    def require_declared_columns(self, table: Table) -> None:
        """Raise ``ValueError`` unless a table's files have exactly its declared columns and types."""
        actual_dtypes = self.spark.read.parquet(self.location(table)).dtypes
        if mismatched_cols := sorted(
            {name for name, _ in set(actual_dtypes) ^ set(table.types.items())}
        ):
            raise ValueError(
                f"{table.name} differs from its declaration in {', '.join(mismatched_cols)}"
            )

    def landings(self, feed: Feed) -> DataFrame:
        """Read a feed as one row per landed file version: ``path, landed_at, body``.

        Zero-byte raw files are included. Spark does not report their modification time, so they are dated 1970-01-01.
        """
        if self._has_raw_files(feed):
            files_df = self._raw_files(self.spark.read, feed)
            return files_df.unionByName(self._empty_files(files_df, feed))
        return self.spark.read.schema(LANDING_DDL).parquet(
            f"{self.folder}/{feed.name}.parquet"
        )

    def stream(self, table: Table) -> DataFrame:
        """Stream the rows of a table's existing and newly arriving files."""
        return self._parquet_stream(table.name, table.ddl)

    def stream_landings(self, feed: Feed) -> DataFrame:
        """Read :meth:`landings` as a stream. Spark processes each path only once, so it misses overwritten raw files."""
        if self._has_raw_files(feed):
            return self._raw_files(self._stream_reader(), feed)
        return self._parquet_stream(feed.name, LANDING_DDL)

    def _stream_reader(self) -> DataStreamReader:
        return self.spark.readStream.option("maxFilesPerTrigger", self.files_per_batch)

    def _parquet_stream(self, name: str, ddl: str) -> DataFrame:
        # The file stream source accepts a single file only when its path is a glob, hence the braces.
        return (
            self._stream_reader()
            .schema(ddl)
            .parquet(f"{self.folder}/{{{name}.parquet}}")
        )

    def _has_raw_files(self, feed: Feed) -> bool:
        return exists(self.spark, f"{self.folder}/{feed.folder}")

    def _raw_files(
        self, reader: DataFrameReader | DataStreamReader, feed: Feed
    ) -> DataFrame:
        # Recursive lookup disables partition discovery, which would infer key=value folders as columns and IDs as numbers.
        reader = reader.options(recursiveFileLookup=True, pathGlobFilter="*.json")
        # Take the path from the file metadata so that filters on it prune files before they are opened.
        return reader.load(
            f"{self.folder}/{feed.folder}", "binaryFile", _RAW_FILE_DDL
        ).select(
            _feed_path("_metadata.file_path", feed),
            col("modificationTime").alias("landed_at"),
            col("content").cast("string").alias("body"),
        )

    def _empty_files(self, files_df: DataFrame, feed: Feed) -> DataFrame:
        """Return the zero-byte files that Spark lists but does not scan. The listing DataFrame is built in the JVM."""
        input_paths = (
            self.spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
                files_df._jdf.inputFiles()
            )
        )
        string_encoder = self.spark._jvm.org.apache.spark.sql.Encoders.STRING()
        listing_df = DataFrame(
            self.spark._jsparkSession.createDataset(input_paths, string_encoder).toDF(),
            self.spark,
        )
        empty_files_df = listing_df.select(_feed_path("value", feed)).join(
            files_df.select("path"), "path", "left_anti"
        )
        return empty_files_df.selectExpr(
            "path", "timestamp_seconds(0) AS landed_at", "'' AS body"
        )


def _feed_path(path_col: str, feed: Feed) -> Column:
    """Return a raw file's relative ``path``, starting with the feed's folder."""
    return concat(
        lit(f"{feed.folder}/"), substring_index(path_col, f"/{feed.folder}/", -1)
    ).alias("path")

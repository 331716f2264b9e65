"""Quarantine rejected records and files with all their errors, so that nothing is dropped silently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, when

from hoopstats.sources.conform import is_valid
from hoopstats.sources.feeds import Feed

QUARANTINE_DDL = (
    "feed string, path string, landed_at timestamp, array_key string, position bigint, "
    "errors array<string>, record string"
)


class LoadRejected(Exception):
    """Raised when a load encounters an invalid record or unreadable file that it is not allowed to skip."""


def invalid_records(validated_df: DataFrame, feed: Feed) -> DataFrame:
    """Build quarantine rows for the records that failed validation."""
    array_key = coalesce(
        *(when(col("entity") == target.entity, target.array) for target in feed.targets)
    )
    return validated_df.filter(~is_valid()).select(
        lit(feed.name).alias("feed"),
        "path",
        "landed_at",
        array_key.alias("array_key"),
        "position",
        "errors",
        "record",
    )


def rejected_files(files: DataFrame, feed: Feed, reason: Column) -> DataFrame:
    """Build quarantine rows for entire landings. ``record`` holds the file body and ``position`` is null."""
    return files.select(
        lit(feed.name).alias("feed"),
        "path",
        "landed_at",
        lit(None).cast("string").alias("array_key"),
        lit(None).cast("bigint").alias("position"),
        array(reason).alias("errors"),
        col("body").alias("record"),
    )


def raise_on_invalid_records(quarantine_df: DataFrame) -> None:
    """Raise :class:`LoadRejected` if the quarantine rows include a record-level error."""
    example = (
        quarantine_df.filter(col("position").isNotNull())
        .select("path", "position", "errors")
        .first()
    )
    if example:
        raise LoadRejected(
            f"record {example.position} of {example.path} is invalid: {', '.join(example.errors)}"
        )


def raise_on_lost_files(files: DataFrame) -> None:
    """Raise :class:`LoadRejected` if there is any file without a readable landing."""
    if example := files.first():
        raise LoadRejected(f"{example.path} has no readable version")

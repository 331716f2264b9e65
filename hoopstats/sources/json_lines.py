"""Read and write a feed's records as JSON Lines, partitioned by ``season`` and ``entity``.

Each line holds source metadata plus the raw record, with all its fields and nulls, in ``record``.
Unlike the landed documents, these files are splittable across tasks.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, struct, substr, to_json, when

from hoopstats.functions.seasons import label_of
from hoopstats.sources.landings import path_key
from hoopstats.sources.storage import glob_any_of, overwrite_partitions, read_folder

_TAGS = {
    "path": "string",
    "landed_at": "timestamp",
    "position": "bigint",
    "season_type": "string",
}
_FULL_PRECISION = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def season_folder(label: Column | None = None) -> Column:
    """Return the ``season`` partition value: ``label`` (from ``path`` by default), or ``all`` if null or invalid."""
    label = path_key("season") if label is None else label
    return when(label.rlike(r"^[\w-]+\z"), label).otherwise("all")


def season_scope(years: Iterable[int] | None) -> str:
    """Build the partition glob for the seasons that start in ``years``, or for all seasons if None."""
    return f"season={glob_any_of(None if years is None else map(label_of, years))}/entity=*"


def write_jsonl(records: DataFrame, folder: str, scope: str | None = None) -> None:
    """Overwrite the partitions present in ``records`` and truncate any others that match ``scope``."""
    metadata_json = to_json(struct(*_TAGS), _FULL_PRECISION)
    # Concatenate the raw record JSON; to_json would quote it as a string.
    line = concat(lit('{"record":'), "record", lit(","), substr(metadata_json, lit(2)))
    lines = records.select(
        season_folder(col("season")).alias("season"), "entity", line.alias("line")
    )
    overwrite_partitions(lines, folder, ("season", "entity"), scope, "text")


def read_jsonl(
    spark: SparkSession,
    folder: str,
    scope: str | None = None,
    columns: str = "record string",
) -> DataFrame:
    """Read the JSON Lines files under ``folder``, optionally limited to ``scope``. Malformed lines fail the read.

    ``columns`` is the DDL for ``record`` (a JSON string or a struct) and any partition columns above ``season``.
    """
    ddl = ", ".join(
        [*map(" ".join, _TAGS.items()), columns, "season string", "entity string"]
    )
    return read_folder(
        spark, folder, ddl, "json", scope, mode="FAILFAST", **_FULL_PRECISION
    )

"""Validate and deduplicate landed files, and parse them into records.

A *landing* is one arrival of a file. It is *readable* if its whole body is one JSON object in which each of the
feed's arrays is present and holds only objects, its *records*. A file may land many times; the *current* file is
its latest readable landing, so an error response never replaces good data.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    create_map,
    explode,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    transform,
    when,
    xxhash64,
)

from hoopstats.functions.seasons import label_of, season_type_name
from hoopstats.operators.ranking import greatest_per_key
from hoopstats.sources.feeds import ENTITY_KEY, Feed

# Sort key for the versions of a file; the greatest is the latest.
VERSION = ("landed_at", "path")

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Spark's JSON parser converts unquoted numbers via a double. The first pattern matches numbers that round-trip
# unchanged (unlike 12.50, 1e3 or those over 15 digits); the second matches a field with any other number.
_ROUND_TRIPS = r"-?(?:[0-9]+|(?!0\.000)[0-9]{1,7}\.(?:0|[0-9]{0,7}[1-9]))[\s,}]"
_FRAGILE_NUMBER = rf'("(?<=[A-Z0-9]")\s*+:\s*+)(?!{_ROUND_TRIPS})(-?[0-9][0-9.eE+-]*)'
# Prefilter for _FRAGILE_NUMBER with a few false positives. Much faster, as it checks only decimal points and exponents.
_MAYBE_FRAGILE = (
    r"[.eE](?<=[0-9].)(?:(?<=[eE]|[0-9]{8}.)|000|(?!(?:0|[0-9]{0,7}[1-9])[\s,}:]))"
)


def path_key(key: str) -> Column:
    """Extract the value of the ``key=value`` segment of ``path`` as a string, or null if it is absent."""
    return get(regexp_extract_all("path", lit(f"/{key}=([^/]*)/"), 1), 0)


def season_tags() -> dict[str, Column]:
    """Return the ``season`` and ``season_type`` columns parsed from ``path``."""
    return {
        "season": path_key("season"),
        "season_type": season_type_name(path_key("season_type")),
    }


def file_id(feed: Feed) -> Column:
    """Return the key shared by all versions of a file."""
    return path_key(feed.versioned_by) if feed.versioned_by else col("path")


def select_landings(
    landings: DataFrame, feed: Feed, years: Collection[int] | None = None
) -> DataFrame:
    """Filter landings by path to the feed's targets and, optionally, to the seasons that start in ``years``."""
    if years is not None:
        season_filters = (
            col("path").startswith(f"{feed.folder}/season={label_of(year)}/")
            for year in years
        )
        landings = landings.filter(
            functools.reduce(operator.or_, season_filters, lit(False))
        )
    path_codes = [target.path_code for target in feed.targets if target.path_code]
    return (
        landings.filter(path_key(ENTITY_KEY).isin(path_codes))
        if path_codes
        else landings
    )


def _body_sentinel() -> Column:
    """Return the hash of ``body``, for use as a sentinel that the body itself cannot contain.

    Spark's JSON parser ignores trailing content after the first value. To detect it, the body is parsed as the first
    element of a two-element array and is accepted only if the second element is the sentinel.
    """
    return xxhash64("body").cast("string")


def quote_numbers(json_col: str, marker: Column | None = None) -> Column:
    """Quote numeric JSON field values that parsing would alter, adding ``marker`` inside both quotes if given."""
    replacement = lit("$2") if marker is None else concat(marker, lit("$2"), marker)
    quoted = regexp_replace(
        json_col, lit(_FRAGILE_NUMBER), concat(lit('$1"'), replacement, lit('"'))
    )
    return when(col(json_col).rlike(_MAYBE_FRAGILE), quoted).otherwise(col(json_col))


def record_count(feed: Feed) -> Column:
    """Count the records in ``body`` without deserializing their fields. Return null if it is unreadable."""
    arrays_ddl = ", ".join(f"{name}: array<struct<>>" for name in feed.arrays)
    wrapped_body = concat(
        lit("["), "body", lit(',{"_seal":"'), _body_sentinel(), lit('"}]')
    )
    parsed = from_json(
        wrapped_body, f"array<struct<{arrays_ddl}, _seal: string>>", _STRICT_JSON
    )

    def count_records(pair: Column) -> Column:
        arrays = [get(pair, 0)[name] for name in feed.arrays]
        sizes = [
            when(forall(records, isnotnull), array_size(records)) for records in arrays
        ]
        is_well_formed = (array_size(pair) == 2) & (
            get(pair, 1)["_seal"] == _body_sentinel()
        )
        return when(
            is_well_formed, functools.reduce(operator.add, sizes).cast("bigint")
        )

    # Binding the parsed body to a lambda variable keeps Spark from parsing it again for each use.
    return transform(array(parsed), count_records)[0]


def unreadable_reason() -> Column:
    """Classify an unreadable body: ``no_array`` for valid JSON, such as an error response, otherwise ``malformed``."""
    pair = from_json(
        concat(lit("["), "body", lit(',"'), _body_sentinel(), lit('"]')),
        "array<string>",
        _STRICT_JSON,
    )
    return when(F.slice(pair, 2, 2) == array(_body_sentinel()), "no_array").otherwise(
        "malformed"
    )


def readable_landings(landings: DataFrame, feed: Feed) -> DataFrame:
    """Return all readable landings, including superseded versions and duplicates."""
    return landings.filter(record_count(feed).isNotNull())


def current_files(landings: DataFrame, feed: Feed) -> DataFrame:
    """Deduplicate landings to the latest readable version of each file, adding ``file_id``."""
    versions = readable_landings(landings, feed).withColumn("file_id", file_id(feed))
    return greatest_per_key(versions, ["file_id"], VERSION)


def file_records(files: DataFrame, feed: Feed) -> DataFrame:
    """Explode readable files into one row per record.

    ``body`` is replaced by ``entity``, ``position`` (zero-based array index) and ``record``, the record's JSON
    text with numeric literals preserved. ``season`` and ``season_type`` are parsed from the path, and are
    null if absent.
    """
    arrays_ddl = ", ".join(f"{name} array<string>" for name in feed.arrays)
    entity_map_args = []
    for target in feed.targets:
        records = col("document")[target.array]
        if target.path_code:
            records = when(path_key(ENTITY_KEY) == target.path_code, records)
        entity_map_args += [lit(target.entity), records]
    metadata_cols = [
        *(name for name in files.columns if name != "body"),
        "season",
        "season_type",
    ]
    unquote_expr = """replace(replace(record, '"' || mark), mark || '"')"""
    return (
        select_landings(files, feed)
        .withColumn("mark", concat(lit("#"), _body_sentinel(), lit("#")))
        .withColumns(
            season_tags()
            | {"document": from_json(quote_numbers("body", col("mark")), arrays_ddl)}
        )
        .select(
            *metadata_cols,
            "mark",
            explode(create_map(*entity_map_args)).alias("entity", "records"),
        )
        .select(
            *metadata_cols,
            "mark",
            "entity",
            posexplode("records").alias("position", "record"),
        )
        .selectExpr(
            *metadata_cols,
            "entity",
            "bigint(position) AS position",
            f"{unquote_expr} AS record",
        )
    )


def read_responses(landings: DataFrame, feed: Feed) -> DataFrame:
    """Return the :func:`file_records` of a feed's current files."""
    return file_records(current_files(select_landings(landings, feed), feed), feed)

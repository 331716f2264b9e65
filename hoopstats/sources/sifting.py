"""Regex-based fast path that lets clearly valid records skip full parsing and validation.

A record takes the *fast path* if it has all required fields, only declared fields (in any order), and every value in
a common format for its type. This is checked by regex on the raw text. The fast path never rejects a record:
anything it does not match falls back to the rules in :mod:`hoopstats.sources.conform`.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, regexp_extract

from hoopstats.runtime import register_pickle_by_value
from hoopstats.sources.feeds import ENTITY_KEY, Feed, Target
from hoopstats.sources.landings import path_key, season_tags, select_landings

register_pickle_by_value(__name__)

_INTEGER_PATTERN = "(?:0|-?[1-9][0-9]{0,17})"
_TYPE_PATTERNS = {
    "bigint": rf"{_INTEGER_PATTERN}(?:\.0)?",
    "double": rf"{_INTEGER_PATTERN}|-?[0-9]{{1,18}}\.[0-9]+",
    "boolean": "true|false|1|0",
}
# Matches dates that are valid in every year, so excludes February 29.
_DATE_PATTERN = "[1-9][0-9]{3}-(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31)"
_ARRAY_PATTERN = rb'\s*+"(\w+)"\s*+:\s*+\[\s*+(?:\{([^\]]*)\}\s*+)?\]\s*+'
_RECORD_SEPARATOR_PATTERN = rb"\}\s*+,\s*+\{"
_FLAT_OBJECT_PATTERN = rb'\{(?:[^"{}\[\]]++|"(?:[^"\\]++|\\.)*+")*+\}'

_SPLIT_SCHEMA = pa.schema(
    {
        "entity": pa.string(),
        "position": pa.int64(),
        "record": pa.binary(),
        "body": pa.binary(),
    }
)
_SLICE_BYTES = 8 << 20


class _FastPathRule(NamedTuple):
    """The location of a target's records and the patterns they must match to take the fast path."""

    entity: str
    array: bytes
    path_code: str | None
    patterns: list[str]


def split_files(files: DataFrame, feed: Feed) -> DataFrame:
    """Split readable files into rows for :func:`fast_path_records` and :func:`fallback_files`.

    JSON text is stored as binary, which Spark caches without first attempting dictionary encoding.
    """
    files = select_landings(files, feed).withColumns(season_tags())
    metadata_df = files.drop("body")
    metadata_cols = metadata_df.columns
    rules = [
        _FastPathRule(t.entity, t.array.encode(), t.path_code, _fast_path_patterns(t))
        for t in feed.targets
    ]

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = 1 + len(batch) * _SLICE_BYTES // (1 + batch.nbytes)
            yield from (
                _split_batch(batch.slice(start, step), metadata_cols, rules)
                for start in range(0, len(batch), step)
            )

    path_code = (
        path_key(ENTITY_KEY) if any(rule.path_code for rule in rules) else lit("")
    )
    bodies = files.select(
        *metadata_cols, path_code.alias("path_code"), col("body").cast("binary")
    )
    return bodies.mapInArrow(
        split_batches,
        f"{metadata_df.schema.toDDL()}, entity string, position bigint, record binary, body binary",
    )


def fast_path_records(split_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the fast-path records from :func:`split_files` as single-line JSON, with ``game_date`` if present."""
    date_field = feed.targets[0].fields.get("game_date")
    game_date = (
        regexp_extract("record", rf'"{date_field}"\s*:\s*"(.{{10}})', 1)
        if date_field
        else lit(None)
    )
    records = (
        split_df.filter("entity IS NOT NULL")
        .drop("body")
        .withColumn("record", col("record").cast("string"))
    )
    return records.withColumn("game_date", game_date.cast("date"))


def fallback_files(split_df: DataFrame) -> DataFrame:
    """Return the files from :func:`split_files` that need full parsing. Fast-path records are null in ``body``."""
    files = split_df.filter("entity IS NULL").drop(
        "entity", "position", "record", *season_tags()
    )
    return files.withColumn("body", col("body").cast("string"))


def _fast_path_patterns(target: Target) -> list[str]:
    """Build the patterns a fast-path record must match: one for the full record and one per required field."""
    value_patterns = {
        sql_type: f'{pattern}|"(?:{pattern})"'
        for sql_type, pattern in _TYPE_PATTERNS.items()
    }
    value_patterns["string"] = rf'"(?:[^"\\]|\\.)*"|{_INTEGER_PATTERN}'
    value_patterns["date"] = (
        rf'"{_DATE_PATTERN}(?:T[^"\\]*)?"'
        if target.date_has_time
        else f'"{_DATE_PATTERN}"'
    )

    types = target.table.types
    required = {target.fields.get(name) for name in target.table.required} - {None}
    # A field mapped to both a string and a non-string column must match the non-string type.
    strict_types = {
        field: types[name]
        for name, field in target.fields.items()
        if types[name] != "string"
    }
    fields_by_pattern = defaultdict(list)
    for field in target.declared_fields:
        fields_by_pattern[
            value_patterns[strict_types.get(field, "string")]
            + ("" if field in required else "|null")
        ].append(field)
    member_pattern = "|".join(
        rf'"(?:{"|".join(fields)})"\s*:\s*(?:{pattern})'
        for pattern, fields in fields_by_pattern.items()
    )
    return [
        rf"^\{{(?:\s*(?:{member_pattern})\s*(?:,|\}}$))+$",
        *(rf'"{field}"\s*:' for field in sorted(required)),
    ]


def _split_arrays(body: bytes, array_names: set[bytes]) -> dict[bytes, list[bytes]]:
    """Split each array into candidate records. Return ``{}`` unless the body is UTF-8 with exactly these arrays."""
    # Safe to strip: JSON allows raw line breaks only between tokens.
    single_line = body.replace(b"\n", b"").replace(b"\r", b"")
    match = re.fullmatch(
        rb"\s*\{%s\}\s*" % b",".join([_ARRAY_PATTERN] * len(array_names)), single_line
    )
    array_texts = dict(zip(match.groups()[::2], match.groups()[1::2])) if match else {}
    if array_texts.keys() != array_names or not (
        body.isascii() or body.decode(errors="ignore").encode() == body
    ):
        return {}
    return {
        name: (
            []
            if text is None
            else [
                b"{%s}" % fields for fields in re.split(_RECORD_SEPARATOR_PATTERN, text)
            ]
        )
        for name, text in array_texts.items()
    }


def _match_fast_path(candidates: list[bytes], rule: _FastPathRule) -> Iterator[bool]:
    texts = pa.array(candidates, pa.binary())
    return map(
        all,
        zip(
            *(
                pc.match_substring_regex(texts, pattern).to_numpy(False)
                for pattern in rule.patterns
            )
        ),
    )


def _split_batch(
    batch: pa.RecordBatch, metadata_cols: list[str], rules: list[_FastPathRule]
) -> pa.RecordBatch:
    """Return one row per fast-path ``record``, plus one with the remaining ``body`` of each fallback file."""
    bodies = batch["body"].to_pylist()
    array_names = {rule.array for rule in rules}
    splits = [_split_arrays(body, array_names) for body in bodies]
    path_codes = batch["path_code"].to_pylist()
    fast_path_rows = []
    unmatched_by_file = defaultdict(list)
    for rule in rules:
        candidates_by_file = {
            file_idx: split[rule.array]
            for file_idx, split in enumerate(splits)
            if split and rule.path_code in (None, path_codes[file_idx])
        }
        matches = _match_fast_path(
            [
                candidate
                for candidates in candidates_by_file.values()
                for candidate in candidates
            ],
            rule,
        )
        for file_idx, candidates in candidates_by_file.items():
            for position, candidate in enumerate(candidates):
                if next(matches):
                    fast_path_rows.append(
                        (file_idx, rule.entity, position, candidate, None)
                    )
                    candidates[position] = b"null"
                else:
                    unmatched_by_file[file_idx].append(candidate)

    # Splitting inside a string or nested value yields a partial record, so the entire file falls back unchanged.
    unsplit_bodies = {
        file_idx: bodies[file_idx] for file_idx, split in enumerate(splits) if not split
    }
    remaining_bodies = {}
    for file_idx, candidates in unmatched_by_file.items():
        if all(
            re.fullmatch(_FLAT_OBJECT_PATTERN, candidate) for candidate in candidates
        ):
            remaining_bodies[file_idx] = b"{%s}" % b",".join(
                b'"%s":[%s]' % (name, b",".join(splits[file_idx][name]))
                for name in array_names
            )
        else:
            unsplit_bodies[file_idx] = bodies[file_idx]
    rows = [row for row in fast_path_rows if row[0] not in unsplit_bodies]
    rows += [
        (file_idx, None, None, None, body)
        for file_idx, body in (remaining_bodies | unsplit_bodies).items()
    ]

    file_indices, *columns = zip(*rows) if rows else [()] * (1 + len(_SPLIT_SCHEMA))
    metadata_arrays = (
        batch.select(metadata_cols).take(pa.array(file_indices, pa.int64())).columns
    )
    return pa.record_batch(
        [*metadata_arrays, *map(pa.array, columns, _SPLIT_SCHEMA.types)],
        [*metadata_cols, *_SPLIT_SCHEMA.names],
    )

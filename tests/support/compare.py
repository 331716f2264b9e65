"""Helpers for comparing Spark results against DuckDB."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from hoopstats.schemas import TABLES
from hoopstats.sources.feeds import FEEDS


def connect_duckdb(dataset_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with a view for each table and feed in `dataset_dir`."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    connection.sql("SET enable_progress_bar = false")
    for source in (*TABLES, *FEEDS):
        path = Path(dataset_dir) / f"{source.name}.parquet"
        if path.exists():
            connection.sql(
                f"CREATE VIEW {source.name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Return rows sorted by non-float columns first, so floating-point error cannot change the order."""
    is_float = [pa.types.is_floating(field.type) for field in table.schema]
    column_order = sorted(range(len(is_float)), key=is_float.__getitem__)

    def sort_key(row: tuple) -> list:
        return [
            () if row[i] is None else (round(row[i], 6) if is_float[i] else row[i],)
            for i in column_order
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_equal(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-12, abs_tol=1e-9)
    return type(found) is type(expected) and found == expected


def assert_same_rows(found: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns and rows, ignoring row order."""
    assert (
        found.column_names == expected.column_names
    ), f"{found.column_names} != {expected.column_names}"
    assert (
        found.num_rows == expected.num_rows
    ), f"{found.num_rows} rows instead of {expected.num_rows}"
    for found_row, expected_row in zip(_sorted_rows(found), _sorted_rows(expected)):
        assert all(
            map(_values_equal, found_row, expected_row)
        ), f"{found_row} != {expected_row}"

"""Test every query against its reference SQL on sample, very dirty and empty datasets."""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from hoopstats.queries.index import all_queries, expected_sql
from hoopstats.schemas import TABLES
from hoopstats.sources.feeds import FEEDS
from support.compare import assert_same_rows, connect_duckdb
from support.messy import write_messy_dataset
from support.rows import append_parquet_file

QUERIES, SQL = all_queries(), expected_sql()


@pytest.fixture(scope="module")
def folders(samples, tmp_path_factory):
    empty_dir = tmp_path_factory.mktemp("empty")
    for source in (*TABLES, *FEEDS):
        append_parquet_file(empty_dir, source, [])
    messy_dir = write_messy_dataset(tmp_path_factory.mktemp("messy"), seed=1)
    return {"sample": samples / "sf0.01", "messy": messy_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield futures for all selected cases. Planning dominates small queries' runtime, so they run concurrently."""

    def run_query(dataset: str, name: str) -> pa.Table:
        return QUERIES[name](spark, str(folders[dataset])).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["dataset"], case["name"]): pool.submit(run_query, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


def _normalize_quarantined_json(table: pa.Table) -> pa.Table:
    """Serialize quarantined records in canonical form so that equivalent JSON compares equal."""
    normalized = [
        json.dumps(json.loads(record), sort_keys=True)
        for record in table["record"].to_pylist()
    ]
    return table.drop_columns("record").append_column(
        "record", pa.array(normalized, pa.string())
    )


@pytest.mark.parametrize("name", SQL)
@pytest.mark.parametrize("dataset", ["sample", "messy", "empty"])
def test_query_matches_reference_sql(results, folders, dataset, name):
    actual = results[dataset, name].result()
    expected = connect_duckdb(folders[dataset]).sql(SQL[name]).to_arrow_table()
    if name == "quarantine_records":
        actual = _normalize_quarantined_json(actual)
        expected = _normalize_quarantined_json(expected)
    assert_same_rows(actual, expected)
    assert (
        actual.num_rows or dataset == "empty"
    ), "the dataset does not exercise this query"


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in SQL])
@pytest.mark.parametrize("dataset", ["messy", "empty"])
def test_query_without_reference_sql_handles_messy_and_empty_data(
    results, dataset, name
):
    fixed_row_counts = {
        "create_tables": 414,
        "build_models": 27,
        "model_catalog": 27,
        "rebuild_warehouse": 33,
    }
    row_count = results[dataset, name].result().num_rows
    assert (
        row_count == fixed_row_counts[name]
        if name in fixed_row_counts
        else bool(row_count) == (dataset == "messy")
    )


def test_all_reference_sql_belongs_to_a_query():
    assert set(SQL) <= set(QUERIES)

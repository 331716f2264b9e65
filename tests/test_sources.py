"""Test reading landed files, conforming records and staging them. All malformed response bodies are synthetic."""

from __future__ import annotations

import json
import os
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, struct, to_json

from hoopstats.jobs.staging import flatten_seasons
from hoopstats.quality.landed import audit_landed_files
from hoopstats.schemas import PLAYERS, TABLES
from hoopstats.sources.conform import checked, conform
from hoopstats.sources.datasets import Dataset
from hoopstats.sources.feeds import (
    BOX_SCORE_FEED,
    DETAIL,
    DETAIL_FEED,
    FEEDS,
    GAME_LOG_FEED,
    PLAYER_LOG,
)
from hoopstats.sources.json_lines import read_jsonl, write_jsonl
from hoopstats.sources.landings import current_files, read_responses, select_landings
from hoopstats.sources.staging import Staging
from support.compare import assert_same_rows
from support.rows import (
    assert_rows,
    box_file,
    data_files,
    day,
    append_parquet_file,
    make_dataframe,
    collect_tuples,
    log_file,
    log_record,
    timestamp_at,
)

JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.text(max_size=5),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(max_size=3), children, max_size=3),
    max_leaves=6,
)
RECORDS = st.lists(
    st.dictionaries(st.text(max_size=3), JSON_VALUES, max_size=3), max_size=3
)
DOCUMENTS = JSON_VALUES | st.fixed_dictionaries(
    {"LeagueGameLog": JSON_VALUES | RECORDS}, optional={"x": JSON_VALUES}
)
RESPONSE_BODIES = st.builds(
    lambda document, truncate_at, suffix: json.dumps(document)[:truncate_at] + suffix,
    DOCUMENTS,
    st.sampled_from([None, None, None, -1, -2, 20]),
    st.sampled_from(["", "", "", " \n", "x", "]", ",{}", ',"0"]']),
)


def conform_test_records(spark, target, records: list[dict]):
    """Return each record's ``errors`` in input order, along with its typed columns if it is valid."""
    feed = DETAIL_FEED if target is DETAIL else GAME_LOG_FEED
    records_df = read_responses(
        make_dataframe(spark, feed, [log_file(json.dumps({target.array: records}))]),
        feed,
    )
    errors_df = checked(records_df, target).select("position", "errors")
    return errors_df.join(conform(records_df, target), "position", "left").orderBy(
        "position"
    )


def compute_expected_status(body: str) -> tuple:
    try:
        document = json.loads(body)
    except ValueError:
        return "malformed", None
    records = document.get("LeagueGameLog") if isinstance(document, dict) else None
    if not isinstance(records, list) or not all(
        isinstance(record, dict) for record in records
    ):
        return "no_array", None
    return "ok" if records else "empty", len(records)


def get_audit_statuses(spark, bodies: list[str]) -> list[tuple]:
    landings_df = make_dataframe(
        spark,
        GAME_LOG_FEED,
        [log_file(body, hour=hour) for hour, body in enumerate(bodies)],
    )
    return collect_tuples(
        audit_landed_files({GAME_LOG_FEED: landings_df}).orderBy("landed_at"),
        "status",
        "records",
    )


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(bodies=st.lists(RESPONSE_BODIES, min_size=40, max_size=40))
def test_audit_status_matches_strict_json_parser(spark, bodies):
    assert get_audit_statuses(spark, bodies) == [
        compute_expected_status(body) for body in bodies
    ]


def test_nonstandard_json_is_malformed(spark):
    bodies = [
        "{'LeagueGameLog': []}",
        '{"LeagueGameLog": [{"PTS": NaN}]}',
        '{"LeagueGameLog": [{"PTS": 01}]}',
    ]
    assert get_audit_statuses(spark, bodies) == [("malformed", None)] * 3


def test_current_files_returns_latest_readable_box_score_per_game(spark):
    unreadable_file = box_file("007", [], hour=9) | {"body": '{"PlayerStats": []}'}
    latest_file = box_file("007", [3], hour=2, path_date="2024-01-02")
    landings = [
        box_file("007", [1], hour=1),
        box_file("007", [2], hour=2),
        latest_file,
        latest_file,
        unreadable_file,
    ]
    actual_df = current_files(
        make_dataframe(spark, BOX_SCORE_FEED, landings), BOX_SCORE_FEED
    )
    assert_rows(actual_df, "file_id body", ("007", latest_file["body"]))


@pytest.mark.parametrize(
    ("field", "fitting", "misfits"),
    [
        (
            "PTS",
            [
                (12, 12),
                (12.0, 12),
                ("12", 12),
                ("-12.00", -12),
                (3000009414.0, 3000009414),
                (2**63 - 1, 2**63 - 1),
            ],
            [
                12.5,
                "",
                "n/a",
                " 12",
                "12\n",
                True,
                [12],
                2**63,
                1e30,
                1e-30,
                "12.0000000000000000000001",
            ],
        ),
        (
            "FG_PCT",
            [(1, 1.0), (0.412, 0.412), ("1e-3", 0.001)],
            ["NaN", "Infinity", "1e999", "1d", "0x1p3", False],
        ),
        (
            "VIDEO_AVAILABLE",
            [(1, True), ("0", False), (True, True), ("false", False)],
            [2, "yes", "TRUE", ""],
        ),
        (
            "GAME_DATE",
            [("2024-02-29", date(2024, 2, 29))],
            ["2023-02-29", "2024-2-9", "2024", "2024-02-29T00:00", 5],
        ),
        (
            "WL",
            [
                ("", ""),
                (" é\n", " é\n"),
                (7, "7"),
                (True, "true"),
                ({"a": [1]}, '{"a":[1]}'),
            ],
            [],
        ),
    ],
)
def test_conform_casts_valid_values_and_rejects_invalid_values(
    spark, field, fitting, misfits
):
    values = [value for value, _ in fitting] + misfits
    actual_df = conform_test_records(
        spark, PLAYER_LOG, [log_record(day(1)) | {field: value} for value in values]
    )
    expected = [(typed_value, []) for _, typed_value in fitting] + [
        (None, [f"bad:{field}"])
    ] * len(misfits)
    assert collect_tuples(actual_df, field.lower(), "errors") == expected


def test_unquoted_numbers_preserve_precision(spark, warehouse):
    fields = [
        '"PLAYER_ID": 9007199254740993.0',
        '"PLAYER_ID" : 9223372036854775807.0',
        '"PTS": 12.00000000000000001',
        '"TEAM_NAME":22400001.0',
        '"TEAM_NAME": 1.50, "PTS": 1.2e1',
        r'"TEAM_NAME": "A\": 1.50, B"',
    ]
    records = ", ".join(
        f'{{"GAME_ID": "1", "GAME_DATE": "2024-11-01", {field}}}' for field in fields
    )
    landings_df = make_dataframe(
        spark, GAME_LOG_FEED, [log_file(f'{{"LeagueGameLog": [{records}]}}')]
    )
    staging = Staging(warehouse, GAME_LOG_FEED)
    staging.update(landings_df)

    (quarantined_row,) = staging.quarantine().collect()
    assert quarantined_row.errors == ["bad:PTS"] and quarantined_row.record.endswith(
        '"PTS":12.00000000000000001}'
    )
    unstaged_df = conform(read_responses(landings_df, GAME_LOG_FEED), PLAYER_LOG)
    for df in (staging.rows(staging.current(), PLAYER_LOG), unstaged_df):
        assert collect_tuples(
            df.orderBy("position"), "player_id", "team_name", "pts"
        ) == [
            (9007199254740993, None, None),
            (2**63 - 1, None, None),
            (None, "22400001.0", None),
            (None, "1.50", 12),
            (None, 'A": 1.50, B', None),
        ]


def test_all_validation_errors_are_reported_for_a_record(spark):
    actual_df = conform_test_records(
        spark,
        PLAYER_LOG,
        [{"game_id": "1", "GAME_DATE": None, "NOTE": None, "PTS": "x", "AST": 0.5}],
    )
    expected_errors = [
        "bad:AST",
        "bad:PTS",
        "missing:GAME_DATE",
        "missing:GAME_ID",
        "unknown:NOTE",
        "unknown:game_id",
    ]
    assert actual_df.first().errors == expected_errors


def test_detail_record_date_populates_game_date_and_game_ts(spark):
    record = {
        "GAME_ID": "1",
        "PLAYER_ID": 1,
        "PLAYER_NAME": "A",
        "TEAM_ID": 1,
        "TEAM_ABBREVIATION": "A",
    }
    date_fields = [
        {"GAME_DATE": "2024-11-01T19:30:00"},
        {"GAME_DATE": "2024-11-01"},
        {"GAME_DATE": "T1"},
        {"GAME_TS": "x"},
    ]
    actual_df = conform_test_records(
        spark, DETAIL, [record | date_field for date_field in date_fields]
    )
    assert collect_tuples(actual_df, "game_date", "game_ts", "errors") == [
        (day(1), "2024-11-01T19:30:00", []),
        (day(1), "2024-11-01", []),
        (None, None, ["bad:GAME_DATE"]),
        (None, None, ["missing:GAME_DATE", "unknown:GAME_TS"]),
    ]


@pytest.mark.parametrize(
    "target",
    [target for feed in FEEDS for target in feed.targets],
    ids=lambda t: t.table.name,
)
def test_every_table_round_trips_through_json_records(spark, samples, target):
    source_df = (
        Dataset(spark, str(samples / "sf0.001"))
        .read(target.table)
        .select(*target.fields)
    )
    column_by_field = {field: column for column, field in target.fields.items()}
    records_df = source_df.select(
        to_json(
            struct(*(col(c).alias(field) for field, c in column_by_field.items()))
        ).alias("record")
    )
    conformed_df = conform(records_df.withColumn("entity", lit(target.entity)), target)
    assert_same_rows(
        conformed_df.select(*source_df.columns).toArrow(), source_df.toArrow()
    )


def test_staging_preserves_nulls_leading_zeros_and_special_characters(spark, tmp_path):
    record = {
        "GAME_ID": "007",
        "PTS": None,
        "NOTE": 'a "b"\n é\U0001f3c0',
        "path": {"record": [1.5]},
    }
    file = log_file(json.dumps({"LeagueGameLog": [{}, record]}, indent=2), hour=1e-6)
    records_df = read_responses(
        make_dataframe(spark, GAME_LOG_FEED, [file]), GAME_LOG_FEED
    )
    write_jsonl(records_df, str(tmp_path))

    (staged_file,) = data_files(str(tmp_path / "season=2024-25" / "entity=player"))
    assert [
        json.loads(line)["record"] for line in staged_file.read_bytes().splitlines()
    ] == [{}, record]
    staged_df = read_jsonl(spark, str(tmp_path))
    assert_same_rows(
        staged_df.toArrow(), records_df.select(*staged_df.columns).toArrow()
    )


def test_restaging_clears_only_partitions_of_selected_seasons(spark, tmp_path):
    def stage(files, years):
        return flatten_seasons(
            make_dataframe(spark, GAME_LOG_FEED, files),
            GAME_LOG_FEED,
            str(tmp_path),
            years,
        )

    stage(
        [
            log_file([{"N": 1}]),
            log_file([{"N": 2}], entity="T"),
            log_file([{"N": 3}], "2023-24"),
        ],
        None,
    )
    assert_rows(
        stage([log_file([{"N": 4}])], [2024]),
        "season record",
        ("2024-25", '{"N":4}'),
        ("2023-24", '{"N":3}'),
    )


def test_reading_json_directory_matches_landings_table(spark, tmp_path):
    files = [
        box_file("0022300061", [1], hour=3),
        box_file("0022300062", [2]) | {"body": "<html>é</html>"},
    ]
    root = tmp_path / "box_scores" / "with space"
    for file in files:
        path = root / file["path"]
        path.parent.mkdir(parents=True)
        path.write_text(file["body"], "utf-8")
        os.utime(path, (timestamp_at(0).timestamp(), file["landed_at"].timestamp()))
    actual_df = Dataset(spark, str(root)).landings(BOX_SCORE_FEED)
    assert_same_rows(
        actual_df.toArrow(), make_dataframe(spark, BOX_SCORE_FEED, files).toArrow()
    )


def test_select_landings_prunes_raw_files_of_other_seasons(spark, tmp_path):
    paths = [
        tmp_path / log_file([], season)["path"] for season in ("2023-24", "2024-25")
    ]
    for path in paths:
        path.parent.mkdir(parents=True)
        path.write_text("{}")
    landings_df = Dataset(spark, str(tmp_path)).landings(GAME_LOG_FEED)
    paths[0].unlink()
    assert_rows(select_landings(landings_df, GAME_LOG_FEED, [2024]), "body", ("{}",))


def test_export_with_schema_mismatch_is_rejected(spark, samples, tmp_path):
    for table in TABLES:
        Dataset(spark, str(samples / "sf0.001")).require_declared_columns(table)
    append_parquet_file(
        tmp_path,
        PLAYERS,
        make_dataframe(spark, PLAYERS, []).withColumn("to_year", lit(2024)).toArrow(),
    )
    with pytest.raises(
        ValueError, match="players differs from its declaration in to_year"
    ):
        Dataset(spark, str(tmp_path)).require_declared_columns(PLAYERS)

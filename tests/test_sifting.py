"""Test that staging with the fast path for simple records matches full validation. All edge cases are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import expr

from hoopstats.sources import staging
from hoopstats.sources.conform import checked, conform
from hoopstats.sources.feeds import FEEDS, GAME_LOG_FEED, PLAYER_LOG
from hoopstats.sources.landings import read_responses
from hoopstats.sources.quarantine import invalid_records
from support.rows import (
    assert_rows,
    day,
    make_dataframe,
    landing,
    collect_tuples,
    log_file,
    log_record,
)

DEFAULT_JSON_BY_TYPE = {"string": '"a"', "bigint": "1", "date": '"2024-11-01"'}
EDGE_CASE_VALUES = [
    *"null true 0 -0 -0.0 1 2 12.0 12.00 12.50 1e3 1e999 999999999999999999 9223372036854775808".split(),
    *(
        f'"{text}"'
        for text in (
            "",
            "1",
            "01",
            "1.5",
            "1.",
            "true",
            "null",
            " 1",
            r"1\n",
            "é",
            r"é",
            r"\\",
        )
    ),
    *(
        f'"{text}"'
        for text in (
            "2023-02-29",
            "2024-02-29",
            "2024-04-31",
            "0000-01-01",
            "2024-12-31",
            "2024-01-01T1",
        )
    ),
    r'"\"GAME_DATE\": \"2001-01-01"',
]
BOUNDARY_LIKE_VALUES = [
    '"}, {"',
    '"]"',
    '"}"',
    "[1]",
    '{"a": 1}',
    '[{"a": 1}, {"b": 2}]',
]


def record_text(fields: list[tuple[str, str]]) -> str:
    return "{" + ", ".join(f'"{name}": {value}' for name, value in fields) + "}"


def make_edge_case_records(target, values: list[str]) -> str:
    """Build JSON records that try each value per field type and required field, plus missing, unknown and duplicate fields."""
    field_types = {
        field: target.table.types[column]
        for column, field in sorted(target.fields.items(), reverse=True)
    }
    required_fields = (
        target.fields[column]
        for column in target.table.required
        if column in target.fields
    )
    defaults = {
        field: DEFAULT_JSON_BY_TYPE[field_types[field]] for field in required_fields
    }
    tested_fields = [
        *defaults,
        *{sql_type: field for field, sql_type in field_types.items()}.values(),
    ]
    records = [
        [*({field: value} | defaults | {field: value}).items()]
        for field in tested_fields
        for value in values
    ]
    records += [
        [pair for pair in defaults.items() if pair[0] != missing_field]
        for missing_field in defaults
    ]
    records += [[*defaults.items(), (field, "null")] for field in (*defaults, "NOTE")]
    return ",\r\n ".join(
        map(record_text, [[*defaults.items()], [], *records, [*defaults.items()]])
    )


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_staged_and_quarantined_records_match_full_validation(spark, warehouse, feed):
    files = []
    for case_index, values in enumerate(
        [EDGE_CASE_VALUES, *([value] for value in BOUNDARY_LIKE_VALUES)]
    ):
        for path_code in {target.path_code for target in feed.targets}:
            arrays = [
                (t.array, f"[{make_edge_case_records(t, values)}]")
                for t in feed.targets
                if t.path_code == path_code
            ]
            for layout_index, members in enumerate(
                [arrays[::-1], [("status", "200"), *arrays]]
            ):
                partition_path = f"season=2024-25/player_or_team_abbreviation={path_code}/season_type=regular/game_id={case_index}{layout_index}"
                files.append(
                    landing(
                        f"{feed.folder}/{partition_path}/data.json",
                        record_text(members),
                    )
                )
    landings_df = make_dataframe(spark, feed, files)
    staging_area = staging.Staging(warehouse, feed)
    staging_area.update(landings_df)

    records_df = read_responses(landings_df, feed)
    comparisons = [
        (staging_area.rows(staging_area.current(), target), conform(records_df, target))
        for target in feed.targets
    ]
    for actual_df, expected_df in [
        *comparisons,
        (
            staging_area.quarantine(),
            invalid_records(checked(records_df, *feed.targets), feed),
        ),
    ]:
        common_columns = [
            column for column in expected_df.columns if column in actual_df.columns
        ]
        actual_rows = sorted(map(repr, collect_tuples(actual_df, *common_columns)))
        assert actual_rows and actual_rows == sorted(
            map(repr, collect_tuples(expected_df, *common_columns))
        )


def test_only_records_that_miss_fast_path_are_fully_validated(
    spark, warehouse, monkeypatch
):
    validated_positions = []

    def spy_checked(records_df, *targets):
        validated_positions.extend(collect_tuples(records_df, "position"))
        return checked(records_df, *targets)

    monkeypatch.setattr(staging, "checked", spy_checked)
    staging_area = staging.Staging(warehouse, GAME_LOG_FEED)
    staging_area.update(
        make_dataframe(
            spark,
            GAME_LOG_FEED,
            [log_file([log_record(day(1), pts) for pts in (1, "n/a", 2, "3e1")])],
        )
    )
    assert sorted(validated_positions) == [(1,), (3,)]

    points_df = staging_area.rows(staging_area.current(), PLAYER_LOG, columns=["pts"])
    assert "ast" not in points_df.columns
    assert_rows(points_df, "position pts", (0, 1), (2, 2), (3, 30))


def test_invalid_utf8_bytes_are_staged_as_replacement_characters(spark, warehouse):
    landings_df = make_dataframe(
        spark, GAME_LOG_FEED, [log_file([log_record(day(1), WL="?")])]
    )
    staging_area = staging.Staging(warehouse, GAME_LOG_FEED)
    staging_area.update(
        landings_df.withColumn(
            "body", expr("replace(body, '?', CAST(X'E9' AS string))")
        )
    )
    assert_rows(staging_area.rows(staging_area.current(), PLAYER_LOG), "wl", ("�",))

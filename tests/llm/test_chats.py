"""Test tool call linking, ordering, validation and serialisation on synthetic conversations."""

from __future__ import annotations

import json
import re

import pytest
from corpora import executed_plan, table, with_clashing_columns
from pyspark.sql.functions import col

from hoopstats.llm.chats import TOOL_CALLS, format_conversations
from hoopstats.llm.json_schema import parse_json_strict, schema_violations
from hoopstats.runtime import checkpointed
from support.rows import assert_rows, collect_tuples

MESSAGES = f"conv_id string, turn long, role string, text string, tool_calls {TOOL_CALLS}, tool_call_id string"
WEATHER = {
    "type": "object",
    "required": ["city"],
    "additionalProperties": False,
    "properties": {
        "city": {"type": "string", "minLength": 2, "maxLength": 9},
        "days": {"type": ["integer", "null"], "minimum": 1, "maximum": 7},
        "unit": {"enum": ["C", "F", 0]},
        "stops": {
            "type": "array",
            "maxItems": 2,
            "items": {"type": "object", "required": ["at"]},
        },
        "flags": {"additionalProperties": {"type": "boolean"}},
    },
}


def tool_call(
    call_id, *depends_on, name="weather", arguments='{"city": "Oslo"}'
) -> dict:
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(depends_on),
    }


def assistant_message(conv_id, turn, *calls) -> tuple:
    return conv_id, turn, "assistant", None, list(calls), None


def tool_messages(conv_id, turn, *call_ids, text="ok") -> list[tuple]:
    return [(conv_id, turn, "tool", text, None, call_id) for call_id in call_ids]


@pytest.fixture(scope="module")
def tools(spark):
    return table(
        spark,
        "name string, parameters string",
        [("weather", json.dumps(WEATHER))] * 2 + [("any", None)],
    )


@pytest.fixture(scope="module")
def chats(spark, tools):
    non_canonical_json = '{ "stops": [{"z": 1.50, "at": "\\u00e9"}],\n "city": "Oslo" }'
    rows = [
        *[("plain", 0, "user", 'Say "hi"\n', None, None)] * 3,
        assistant_message("plain", 1, tool_call("a", arguments=non_canonical_json)),
        ("plain", 2, "user", "Well?", None, None),
        *tool_messages("plain", 3, "a", "a", text="Rain"),
        assistant_message(
            "diamond",
            0,
            tool_call("d", "b", "c"),
            tool_call("c", "a"),
            tool_call("b", "a"),
            tool_call("a"),
        ),
        assistant_message("diamond", 9, tool_call("e", "d", None)),
        *tool_messages("diamond", 5, *"edcba"),
        assistant_message(
            "cycles",
            0,
            tool_call("a", "b"),
            tool_call("b", "a"),
            tool_call("c", "c"),
            tool_call("d"),
            tool_call("e", "f"),
            tool_call("g", "no"),
        ),
        assistant_message("cycles", 1, tool_call("f")),
        *tool_messages("cycles", 2, *"abcdefg"),
        assistant_message(
            "links",
            0,
            tool_call("lost"),
            tool_call("twice"),
            tool_call("reused"),
            tool_call(None),
            None,
        ),
        assistant_message("links", 2, tool_call("reused")),
        *tool_messages("links", 1, "twice", "reused", "a", None),
        *tool_messages("links", 3, "twice"),
        assistant_message(
            "arguments",
            0,
            tool_call("a", arguments='{"ci'),
            tool_call("b", name="other"),
            tool_call("c", arguments="{}"),
        ),
        assistant_message(
            "arguments",
            1,
            tool_call("d", name="any", arguments="[1]"),
            tool_call("e", arguments=None),
        ),
        *tool_messages("arguments", 2, *"abcde"),
        (None, 1, "user", "b", None, None),
        (None, 1, "user", "a", None, None),
        (None, None, None, None, None, None),
        ("long", 0, "user", "word " * 500_000, None, None),
    ]
    messages_df = checkpointed(table(spark, MESSAGES, rows).repartition(3))
    result = format_conversations(with_clashing_columns(messages_df), tools)
    return {row.conv_id: row for row in result.collect()}


def parse_messages(chat) -> list[dict]:
    return json.loads(chat.json)["messages"]


def test_result_follows_its_call_in_canonical_json(chats):
    assert chats["plain"].json == (
        '{"messages":[{"content":"Say \\"hi\\"\\n","role":"user"},'
        '{"content":"","role":"assistant","tool_calls":'
        '[{"arguments":{"city":"Oslo","stops":[{"at":"é","z":1.5}]},"id":"a","name":"weather"}]},'
        '{"content":"Rain","name":"weather","role":"tool","tool_call_id":"a"},{"content":"Well?","role":"user"}]}'
    )
    assert (
        chats["plain"].n_messages,
        chats["plain"].n_calls,
        chats["plain"].valid,
    ) == (4, 1, True)


def test_output_matches_json_dumps_with_sorted_keys(chats):
    for chat in chats.values():
        assert chat.json == json.dumps(
            json.loads(chat.json),
            sort_keys=True,
            separators=(",", ":"),
            ensure_ascii=False,
        )
    assert len(parse_messages(chats["long"])[0]["content"]) == 2_500_000


def test_calls_and_results_are_topologically_sorted(chats):
    first, *rest = parse_messages(chats["diamond"])
    assert [call["id"] for call in first["tool_calls"]] == list("acbd")
    assert [message.get("tool_call_id") for message in rest] == [*"acbd", None, "e"]
    assert chats["diamond"].errors == []


def test_reports_cycles_and_unknown_dependencies_without_dropping_calls(chats):
    assert chats["cycles"].errors == [
        *(f"{name}: circular dependency" for name in "abce"),
        "g: unknown dependency",
    ]
    assert [
        call["id"] for call in parse_messages(chats["cycles"])[0]["tool_calls"]
    ] == list("degabc")
    assert (chats["cycles"].n_messages, chats["cycles"].valid) == (9, False)


def test_reports_broken_links_and_scopes_ids_per_conversation(chats):
    assert chats["links"].errors == [
        "?: missing id",
        "?: result without call",
        "?: unknown tool",
        "a: result without call",
        "lost: missing result",
        "reused: repeated id",
        "twice: repeated result",
    ]
    assert (chats["links"].n_messages, chats["links"].n_calls) == (7, 6)


def test_validates_arguments_against_tool_schema(chats):
    expected_errors = [
        "a: malformed JSON",
        "b: unknown tool",
        "c: required at $.city",
        "e: malformed JSON",
    ]
    assert chats["arguments"].errors == expected_errors
    assert parse_messages(chats["arguments"])[0]["tool_calls"][0]["arguments"] == '{"ci'


def test_nulls_and_tied_turns_sort_deterministically(chats):
    assert parse_messages(chats[None]) == [
        {"content": ""},
        *({"content": text, "role": "user"} for text in "ab"),
    ]


def test_tool_columns_are_optional_and_long_chats_are_split(spark, tools):
    df = table(
        spark,
        "conv_id long, turn long, role string, text string",
        [(1, n, "user", "hi") for n in range(5)],
    )
    result = format_conversations(df, tools, turns_per_part=2)
    assert_rows(
        result, "part n_messages valid", (0, 2, True), (1, 2, True), (2, 1, True)
    )
    assert format_conversations(df.limit(0), tools.limit(0)).isEmpty()


def test_splits_skewed_turns_but_deduplicates_identical_messages(spark, tools):
    skewed = [
        assistant_message("flood", 0, tool_call("a")),
        *(row for turn in range(600) for row in tool_messages("flood", turn, "a")),
    ]
    duplicates = [("copies", 0, "user", "hi", None, None)] * 600
    result = format_conversations(
        table(spark, MESSAGES, skewed + duplicates), tools, max_part_size=100
    ).collect()
    parts = [chat for chat in result if chat.conv_id == "flood"]
    assert sum(chat.n_messages for chat in parts) == 601
    assert all(
        chat.n_messages < 150 and "crowded turns" in chat.errors for chat in parts
    )
    assert [
        (chat.n_messages, chat.valid) for chat in result if chat.conv_id == "copies"
    ] == [(1, True)]


def test_plan_uses_hash_join_and_no_python_udfs(spark, tools):
    df = table(
        spark,
        MESSAGES,
        [assistant_message("a", 0, tool_call("a")), *tool_messages("a", 1, "a")],
    )
    plan = executed_plan(format_conversations(df, tools))
    assert "ShuffledHashJoin" in plan and not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", plan
    )


def test_validates_schema_keywords_at_each_nesting_level(spark):
    cases = {
        '{"city": "Oslo", "days": 7.0, "unit": 0, "stops": [], "flags": {"a.b": true}}': [],
        '{"city": "Oslo", "days": null}': [],
        '{"city": null, "days": 1.5}': ["type at $.city", "type at $.days"],
        '{"city": 12, "days": "3"}': ["type at $.city", "type at $.days"],
        '{"city": "A", "days": 8}': ["minLength at $.city", "maximum at $.days"],
        '{"city": "Llanfairpwll", "days": 0}': [
            "maxLength at $.city",
            "minimum at $.days",
        ],
        '{"city": "Oslo", "unit": "0", "wind": 1}': [
            "enum at $.unit",
            "not allowed at $.wind",
        ],
        '{"city": "Oslo", "flags": {"x": 1}}': ["type at $.flags.x"],
        '{"city": "Oslo", "stops": [{"at": 1}, {}, 3]}': [
            "maxItems at $.stops",
            "required at $.stops[1].at",
            "type at $.stops[2]",
        ],
        "[]": ["type at $"],
        "null": ["type at $"],
        '{"city": "Oslo", "city": "Bergen"}': ["malformed JSON"],
        '{"city": "Oslo"} and more': ["malformed JSON"],
        "": ["malformed JSON"],
    }
    df = table(
        spark,
        "text string, schema string",
        [(text, json.dumps(WEATHER)) for text in cases] + [("1", "{")],
    )
    actual = dict(
        collect_tuples(
            df.select(
                "text", schema_violations(col("text"), parse_json_strict(col("schema")))
            )
        )
    )
    assert actual == cases | {"1": ["malformed schema"]}

"""Tests for tool call formatting and validation. All chat turns and tool calls are synthetic."""

import json
import random

import pytest

from tillworks.llm.json_values import (
    to_canonical_json,
    matches_schema,
    parse_json,
    require_supported_schema,
)
from tillworks.llm.tool_calls import TOOL_CALLS_SCHEMA, format_conversations
from tillworks.operators.rows import create_literal_df

MESSAGE_SCHEMA = f"conv_id long, turn long, role string, text string, tool_calls {TOOL_CALLS_SCHEMA}, tool_call_id string"
TOOLS = {
    "add": {
        "type": "object",
        "properties": {"x": {"type": "integer"}},
        "required": ["x"],
    }
}


def assistant_message(conv_id, turn, *calls):
    return conv_id, turn, "assistant", None, list(calls), None


def tool_message(conv_id, turn, call_id, text="done"):
    return conv_id, turn, "tool", text, None, call_id


def call(call_id, arguments='{"x": 1}', name="add"):
    return call_id, name, arguments


def call_with_reference(call_id, referenced_id):
    return call(call_id, json.dumps({"x": {"$ref": referenced_id}}))


def collect_conversations(spark, rows, **options):
    shuffled = random.Random(0).sample(rows, len(rows))
    messages_df = (
        create_literal_df(spark, shuffled, MESSAGE_SCHEMA)
        .repartition(3)
        .selectExpr("*", "1 AS json", "2 AS number")
    )
    return {
        (row.conv_id, row.part): row
        for row in format_conversations(messages_df, TOOLS, **options).collect()
    }


def test_calls_and_results_are_linked_ordered_and_serialized_canonically(spark):
    rows = [
        (1, 0, "user", 'Añade "uno"\x1f', None, None),
        assistant_message(
            1, 1, call_with_reference("b", "a"), call("a", '{ "y": 1e0, "x": 2.0 }')
        ),
        tool_message(1, 2, "b", "second"),
        (1, 3, "user", "And?", None, None),
        tool_message(1, 4, "a", "first"),
    ]

    (row,) = collect_conversations(spark, rows).values()

    assert (row.n_messages, row.n_calls, row.faults) == (5, 2, [])
    assert row.json == (
        '{"messages":[{"content":"Añade \\"uno\\"\\u001f","role":"user"},'
        '{"content":null,"role":"assistant","tool_calls":[{"arguments":{"x":2,"y":1},"id":"a","name":"add"},'
        '{"arguments":{"x":{"$ref":"a"}},"id":"b","name":"add"}]},'
        '{"content":"first","role":"tool","tool_call_id":"a"},{"content":"second","role":"tool","tool_call_id":"b"},'
        '{"content":"And?","role":"user"}]}'
    )


def test_reports_each_validation_error_without_dropping_messages(spark):
    def make_calls_with_results(conv_id, *calls):
        return [
            assistant_message(conv_id, 0, *calls),
            *(
                tool_message(conv_id, 1, call_id)
                for call_id in {call[0] for call in calls}
            ),
        ]

    cases = {
        "unknown_tool": make_calls_with_results(0, call("a", name="other")),
        "malformed_arguments": make_calls_with_results(1, call("a", '{"x": NaN}')),
        "invalid_arguments": make_calls_with_results(2, call("a", '{"x": true}')),
        "circular_reference": make_calls_with_results(
            3, call_with_reference("a", "b"), call_with_reference("b", "a")
        ),
        "unresolved_reference": [
            *make_calls_with_results(4, call_with_reference("a", "late")),
            assistant_message(4, 5, call("late")),
            tool_message(4, 6, "late"),
        ],
        "repeated_call_id": make_calls_with_results(5, call("a"), call("a")),
        "missing_result": [assistant_message(6, 0, call("a"))],
        "repeated_result": [
            *make_calls_with_results(7, call("a")),
            tool_message(7, 1, "a"),
        ],
        "orphan_result": [tool_message(8, 0, "a")],
        None: [
            *make_calls_with_results(9, call("a")),
            assistant_message(9, 5, call_with_reference("b", "a")),
            tool_message(9, 6, "b"),
        ],
    }

    result = collect_conversations(
        spark, [row for rows in cases.values() for row in rows]
    )

    for conv_id, (error_code, rows) in enumerate(cases.items()):
        assert result[conv_id, 0].faults == ([error_code] if error_code else [])
        assert (
            len(json.loads(result[conv_id, 0].json)["messages"])
            == result[conv_id, 0].n_messages
            == len(rows)
        )


def test_splitting_long_conversation_keeps_results_with_their_calls(
    spark, many_partitions
):
    rows = [(1, turn, "user", str(turn), None, None) for turn in range(1, 250)]

    result = collect_conversations(
        spark,
        [assistant_message(1, 0, call("a")), *rows, tool_message(1, 250, "a")],
        part_messages=100,
    )

    parts = [
        [message["content"] for message in json.loads(result[1, part].json)["messages"]]
        for part in range(3)
    ]
    assert list(map(len, parts)) == [101, 100, 50]
    assert sum(parts, []) == [None, "done", *map(str, range(1, 250))]


def test_handles_edge_case_rows(spark):
    rows = [
        (None, None, None, None, None, None),
        (None, 5, "user", "x" * 10**6, [], None),
    ]
    rows += [(2, 0, "user", "", None, None)] * 2 + [
        assistant_message(3, 0, None, call(None)),
        tool_message(3, 1, None),
    ]

    result = collect_conversations(spark, rows)

    assert [
        message["role"] for message in json.loads(result[None, 0].json)["messages"]
    ] == ["user", None]
    assert len(result[None, 0].json) > 10**6
    assert result[2, 0].n_messages == 2
    assert result[3, 0].faults == ["missing_result", "orphan_result", "unknown_tool"]
    assert collect_conversations(spark, []) == {}


def test_conversations_without_tool_columns_round_trip(spark, typical):
    messages_df = spark.read.parquet(f"{typical}/conversations.parquet")

    rows = sorted(format_conversations(messages_df, {}).collect())

    round_tripped = [
        (row.conv_id, message["role"], message["content"])
        for row in rows
        for message in json.loads(row.json)["messages"]
    ]
    assert round_tripped == [
        (row.conv_id, row.role, row.text) for row in sorted(messages_df.collect())
    ]


@pytest.mark.parametrize(
    ("schema", "good", "bad"),
    [
        ({"type": ["integer", "null"]}, "3.0", "false"),
        ({"enum": [1.0, "a"]}, "1", "true"),
        ({"minimum": 1, "maximum": 2}, '"text"', "2.5"),
        ({"minLength": 2, "pattern": "^a"}, '"ab"', '"ba"'),
        ({"items": {"type": "string"}, "maxItems": 2}, '["a"]', '["a", 1]'),
        (
            {"properties": {"a": True}, "additionalProperties": False},
            '{"a": 1}',
            '{"b": 1}',
        ),
        (
            {"anyOf": [{"const": 0}, {"required": ["a"], "type": "object"}]},
            '{"a": null}',
            "{}",
        ),
    ],
)
def test_json_schema_validation(schema, good, bad):
    require_supported_schema(schema)

    assert matches_schema(parse_json(good), schema) and not matches_schema(
        parse_json(bad), schema
    )
    assert to_canonical_json(
        parse_json(to_canonical_json(parse_json(good)))
    ) == to_canonical_json(parse_json(good))


@pytest.mark.parametrize(
    "text", ["", "1e999", '"\\ud800"', "[" * 200 + "]" * 200, "[" * 10**5], ids=range(5)
)
def test_rejects_json_without_canonical_form(text):
    with pytest.raises(ValueError):
        parse_json(text)


def test_rejects_unsupported_schema_keyword():
    with pytest.raises(ValueError, match="oneOf"):
        require_supported_schema({"properties": {"a": {"oneOf": []}}})

"""Tests for linking, ordering, validating and serialising tool calls in hand-written conversations.

All turns, tools and results in this file are synthetic.
"""

import json

import pytest
from pyspark.sql.functions import col, lit

from cartlift.llm.chat import CALLS_TYPE, format_conversations, link_tool_calls
from cartlift.llm.json_schema import find_violations

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
LOG_SCHEMA = f"{TURNS_SCHEMA}, tool_calls {CALLS_TYPE}, tool_call_id string"
TOOLS = {
    "any": {},
    "book": {
        "type": "object",
        "required": ["city"],
        "additionalProperties": False,
        "properties": {
            "city": {"type": "string", "minLength": 2, "pattern": "^[A-Z]"},
            "nights": {"type": ["integer", "null"], "minimum": 1, "maximum": 30},
            "tags": {"additionalProperties": {"type": "boolean"}},
            "rooms": {
                "type": "array",
                "maxItems": 2,
                "items": {
                    "required": ["beds"],
                    "properties": {"beds": {"enum": [1, "twin"]}},
                },
            },
        },
    },
}


def make_message(turn, role, text, conv_id=1):
    return (conv_id, turn, role, text, None, None)


def calls(turn, *tool_calls, text=None, conv_id=1):
    return (conv_id, turn, "assistant", text, list(tool_calls), None)


def call(call_id, *depends_on, name="any", arguments="{}"):
    return (call_id, name, arguments, list(depends_on))


def make_tool_response(turn, call_id, text="done", conv_id=1):
    return (conv_id, turn, "tool", text, None, call_id)


def collect_formatted_chats(spark, rows, **options):
    return format_conversations(
        spark.createDataFrame(rows, LOG_SCHEMA), TOOLS, **options
    ).collect()


def summarize_messages(row):
    return [
        (
            f"call {x['tool_call']['id']}"
            if "tool_call" in x
            else x.get("tool_call_id", x["content"])
        )
        for x in json.loads(row.chat)["messages"]
    ]


def test_formats_conversation_as_canonical_json(spark):
    arguments = '{ "z": [1.50, {"b": null, "a": "\\u00e9"}],\n "a": 2.0 }'
    rows = [make_tool_response(0, "c"), make_message(1, "user", 'Hi "you"\n')]
    (row,) = collect_formatted_chats(
        spark, [*rows, calls(2, call("c", arguments=arguments))]
    )
    assert row[:5] == (1, 0, 3, 1, [])
    assert row.chat == (
        '{"messages":[{"content":"Hi \\"you\\"\\n","role":"user"},'
        '{"role":"assistant","tool_call":'
        '{"arguments":{"a":2,"z":[1.5,{"a":"é","b":null}]},"id":"c","name":"any"}},'
        '{"content":"done","name":"any","role":"tool","tool_call_id":"c"}]}'
    )


def test_orders_calls_by_dependency_and_results_after_calls(spark):
    diamond_calls = [
        call("d", "b", "c"),
        call("c", "a", "old"),
        call("b", "a"),
        call("a"),
        call("free"),
    ]
    rows = [
        calls(0, call("old")),
        calls(1, *diamond_calls, text="Wait"),
        make_message(2, "user", "Well?"),
    ]
    rows += [
        make_tool_response(3 + n, call_id)
        for n, call_id in enumerate(["b", "free", "old", "d", "a", "c"])
    ]
    (row,) = collect_formatted_chats(spark, rows)
    expected_steps = [
        step
        for call_id in ["a", "free", "c", "b", "d"]
        for step in (f"call {call_id}", call_id)
    ]
    assert (
        summarize_messages(row) == ["call old", "old", "Wait", *expected_steps, "Well?"]
        and row.problems == []
    )


def test_orders_large_fan_out_after_shared_dependency(spark):
    dependent_calls = [call(f"c{n}", "root") for n in range(5000)]
    (row,) = collect_formatted_chats(
        spark, [calls(0, *dependent_calls, call("root"))], max_messages=10_000
    )
    assert summarize_messages(row) == [
        "call root",
        *(f"call c{n}" for n in range(5000)),
    ]
    assert row.problems == ["missing_result"]


def test_reports_broken_links_without_dropping_messages(spark):
    cases = {
        "missing_result": [calls(0, call("a"))],
        "orphan_result": [make_tool_response(0, "a"), make_tool_response(1, None)],
        "repeated_result": [
            calls(0, call("a")),
            make_tool_response(1, "a"),
            make_tool_response(1, "a"),
        ],
        "repeated_call_id": [
            calls(0, call("a")),
            calls(2, call("a")),
            make_tool_response(3, "a"),
        ],
        "unmet_dependency": [calls(0, call("a", "b")), calls(1, call("b"))]
        + [make_tool_response(2, "a"), make_tool_response(3, "b")],
        "dependency_cycle": [calls(0, call("a", "a")), make_tool_response(1, "a")],
        "missing_call_id missing_result unknown_tool": [calls(0, (None,) * 4, None)],
    }
    rows = [
        (conv_id, *row[1:])
        for conv_id, case in enumerate(cases.values())
        for row in case
    ]
    actual = {
        " ".join(row.problems): row.n_messages
        for row in collect_formatted_chats(spark, rows)
    }
    assert actual == {problems: len(case) for problems, case in cases.items()}


def test_validates_arguments_against_tool_schema(spark):
    cases = {
        '{"city": "Oslo", "nights": 30.0, "rooms": [{"beds": 1}, {"beds": "twin"}]}': [],
        '{"city": "Oslo", "nights": null, "tags": {"sea": true}}': [],
        '{"nights": 31}': ["book:$.city:required", "book:$.nights:maximum"],
        '{"city": null, "nights": "99"}': ["book:$.city:type", "book:$.nights:type"],
        '{"city": "o"}': ["book:$.city:minLength", "book:$.city:pattern"],
        '{"city": "Oslo", "nights": 0.5}': [
            "book:$.nights:minimum",
            "book:$.nights:type",
        ],
        '{"city": "Oslo", "City": 1}': ["book:$:additionalProperties"],
        '{"city": "Oslo", "tags": {"sea": 1}}': ["book:$.tags.*:type"],
        '{"city": "Oslo", "rooms": [{}, {"beds": "1"}, 3]}': [
            "book:$.rooms:maxItems",
            "book:$.rooms[].beds:enum",
            "book:$.rooms[].beds:required",
        ],
        "[1]": ["book:$:type"],
        None: ["book:$.city:required"],
        '{"city": "Os': ["malformed_arguments"],
        '{"city": "Oslo"} and more': ["malformed_arguments"],
        '{"city": "Oslo", "city": "Rome"}': ["malformed_arguments"],
        "": ["malformed_arguments"],
    }
    tool_calls = [
        call(str(n), name="book", arguments=arguments)
        for n, arguments in enumerate(cases)
    ]
    log_df = spark.createDataFrame(
        [
            calls(0, *tool_calls),
            *(make_tool_response(1, tool_call[0]) for tool_call in tool_calls),
        ],
        LOG_SCHEMA,
    )
    rows = link_tool_calls(log_df, TOOLS).filter("is_call").orderBy("place").collect()
    assert [sorted(row.problems) for row in rows] == list(cases.values())
    assert json.loads(rows[-4].message)["tool_call"]["arguments"] == '{"city": "Os'


def test_handles_nulls_ties_duplicates_and_long_text_without_tool_columns(spark):
    long_text = "word " * 400_000
    rows = [(None, None, None, None), (None, 1, "user", "b"), (None, 1, "user", "a")]
    rows += [(None, 1, "user", "a"), (None, 0, "user", ""), (2, 0, "user", long_text)]
    log_df = spark.createDataFrame(rows, TURNS_SCHEMA)
    log_df = log_df.withColumns(
        {name: lit(0) for name in ("message", "place", "part", "call_id")}
    )
    actual = {
        row.conv_id: summarize_messages(row)
        for row in format_conversations(log_df, {}).collect()
    }
    assert actual == {None: ["", "a", "a", "b", None], 2: [long_text]}


def test_splits_long_conversation_into_ordered_parts(spark):
    rows = [make_message(turn, "user", str(turn)) for turn in range(2500)] + [
        make_message(0, "user", "x", 2)
    ]
    parts = sorted(collect_formatted_chats(spark, rows))
    assert [row[:3] for row in parts] == [
        (1, 0, 1000),
        (1, 1, 1000),
        (1, 2, 500),
        (2, 0, 1),
    ]
    assert [text for row in parts for text in summarize_messages(row)] == [
        *map(str, range(2500)),
        "x",
    ]


def test_empty_log_returns_no_rows_and_unsupported_schema_keyword_raises(spark):
    assert collect_formatted_chats(spark, []) == []
    with pytest.raises(ValueError, match="oneOf"):
        find_violations(col("value"), {"items": {"oneOf": []}})

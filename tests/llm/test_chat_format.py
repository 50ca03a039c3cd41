"""Tests for tool-call linking and JSON Schema validation. All turns, calls and results are synthetic."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql.functions import array_sort, parse_json

from carelens.llm.chat_format import format_chats
from carelens.llm.json_schema import find_violations
from tests.llm.corpus import EDGE_CASE_TEXTS, with_passthrough_columns

ORDER = {
    "type": "object",
    "properties": {
        "item": {"type": "string", "minLength": 2, "pattern": "^[a-z]+$"},
        "count": {"type": ["integer", "null"], "minimum": 1, "maximum": 9},
        "unit.name": {"enum": ["kg", 1]},
        "notes": {
            "type": "array",
            "maxItems": 2,
            "items": {"type": "object", "required": ["by"]},
        },
    },
    "required": ["item"],
    "additionalProperties": False,
}
TOOLS = {"order": ORDER, "any": {}}
CALL_COLUMNS = "conv_id bigint, turn bigint, call_id string, tool string, arguments string, needs array<string>"


def collect_formatted_chats(spark, messages=(), calls=(), results=(), **options):
    tables = (
        spark.createDataFrame(
            list(messages), "conv_id bigint, turn bigint, role string, text string"
        ),
        spark.createDataFrame(list(calls), CALL_COLUMNS),
        spark.createDataFrame(
            list(results), "conv_id bigint, call_id string, content string"
        ),
    )
    formatted_df = format_chats(
        *(with_passthrough_columns(table, "conv", "step", "json") for table in tables),
        TOOLS,
        **options,
    )
    return formatted_df.orderBy("conv_id", "first_turn", "first_step", "part").collect()


def test_validates_each_schema_keyword(spark):
    cases = {
        '{"item": "tea", "count": 2.0, "unit.name": 1, "notes": [{"by": null}]}': [],
        '{"item": "tea", "count": null}': [],
        "[]": ["$: type"],
        "null": ["$: type"],
        '{"extra": 1}': ["$.item: required", "$: additionalProperties"],
        '{"item": 12, "count": "3"}': ["$.count: type", "$.item: type"],
        '{"item": "T", "count": 0.5}': [
            "$.count: minimum",
            "$.count: type",
            "$.item: minLength",
            "$.item: pattern",
        ],
        '{"item": "tea", "count": 10, "unit.name": "1"}': [
            "$.count: maximum",
            "$.unit.name: enum",
        ],
        '{"item": "tea", "notes": [{}, {}, 3]}': [
            "$.notes: maxItems",
            "$.notes[].by: required",
            "$.notes[]: type",
        ],
    }
    df = spark.createDataFrame([(text,) for text in cases], "text string")
    assert (
        dict(
            df.select(
                "text", array_sort(find_violations(parse_json("text"), ORDER))
            ).collect()
        )
        == cases
    )
    with pytest.raises(ValueError, match="oneOf"):
        find_violations(parse_json("text"), {"items": {"oneOf": []}})


def test_formats_conversation_with_tool_calls(spark):
    (row,) = collect_formatted_chats(
        spark,
        [(1, 2, "assistant", "Done."), (1, 0, "user", 'Say "é"\n')],
        [
            (1, 1, "a", "order", '{ "item": "tea",\n"count": 2.0 }', ["b"]),
            (1, 1, "b", "any", '{"z":{"y":1,"x":[]}}', []),
        ],
        [(1, "a", "ordered"), (1, "b", "found")],
    )
    assert row.chat == (
        '[{"content":"Say \\"é\\"\\n","role":"user"},'
        '{"role":"assistant","tool_call":{"arguments":{"z":{"x":[],"y":1}},"id":"b","name":"any"}},'
        '{"content":"found","name":"any","role":"tool","tool_call_id":"b"},'
        '{"role":"assistant","tool_call":{"arguments":{"count":2,"item":"tea"},"id":"a","name":"order"}},'
        '{"content":"ordered","name":"order","role":"tool","tool_call_id":"a"},'
        '{"content":"Done.","role":"assistant"}]'
    )
    assert (row.n_messages, row.n_calls, row.problems) == (6, 2, [])


def test_orders_calls_after_their_dependency_results(spark):
    rng, calls = random.Random(12), []
    for conv_id in range(30):
        ids = [f"c{number}" for number in rng.sample(range(99), 6)]
        calls += [
            (
                conv_id,
                n // 4,
                ids[n],
                "any",
                "{}",
                rng.sample(ids[:n], rng.randint(0, n)),
            )
            for n in range(6)
        ]
    rows = collect_formatted_chats(
        spark, calls=calls, results=[(call[0], call[2], "ok") for call in calls]
    )
    for conv_id, _, call_id, _, _, dependencies in calls:
        events = [
            (m["role"], m.get("tool_call_id") or m["tool_call"]["id"])
            for m in json.loads(rows[conv_id].chat)
        ]
        call_index = events.index(("assistant", call_id))
        assert all(
            events.index(("tool", dep)) < call_index for dep in dependencies
        ) and call_index < events.index(("tool", call_id))
    assert not any(row.problems for row in rows)


def test_reports_all_problems_without_dropping_messages(spark):
    calls = [
        (1, 0, None, "any", "{}", None),
        (1, 0, "twice", "any", "1", None),
        (1, 1, "twice", "any", "2", None),
        (1, 0, "stray", None, "{}", None),
        (1, 0, "cut", "order", '{"item', None),
        (1, 0, "wrong", "order", "{}", None),
        (1, 0, "early", "any", "{}", ["late"]),
        (1, None, "late", "any", "{}", ["nobody", None]),
        (1, 0, "hen", "any", "{}", ["egg"]),
        (1, 0, "egg", "any", "{}", ["hen"]),
        (1, 0, "echo", "any", None, None),
    ]
    results = [
        *((1, call[2], "ok") for call in calls),
        (1, "echo", None),
        (1, "orphan", "ok"),
        (2, "hen", "ok"),
    ]
    rows = collect_formatted_chats(spark, calls=calls * 2, results=results)
    assert {(row.conv_id, *problem) for row in rows for problem in row.problems} == {
        (1, None, "missing_id"),
        (1, None, "no_result"),
        (1, None, "no_call"),
        (1, "twice", "repeated_id"),
        (1, "stray", "unknown_tool"),
        (1, "cut", "malformed_arguments"),
        (1, "wrong", "$.item: required"),
        (1, "early", "unmet_dependency"),
        (1, "late", "unmet_dependency"),
        (1, "hen", "cyclic_dependency"),
        (1, "egg", "cyclic_dependency"),
        (1, "echo", "malformed_arguments"),
        (1, "echo", "several_results"),
        (1, "orphan", "no_call"),
        (2, "hen", "no_call"),
    }
    assert sum(len(json.loads(row.chat)) for row in rows) == len(calls) + len(
        set(results)
    )


def test_splitting_long_and_tied_conversations_preserves_messages_and_order(spark):
    long_chat = [(1, turn, "user", str(turn)) for turn in range(-25, 200)]
    tied_chat = [(2, index % 2, "user", str(index)) for index in range(400)]
    edge_cases = [(None, None, None, text) for text in EDGE_CASE_TEXTS]
    rows = collect_formatted_chats(
        spark,
        [*long_chat, *tied_chat, *edge_cases, *edge_cases],
        segment_turns=10,
        segment_messages=40,
    )
    texts_by_conv = {1: [], 2: [], None: []}
    for row in rows:
        texts_by_conv[row.conv_id] += [
            message["content"] for message in json.loads(row.chat)
        ]
    assert max(row.n_messages for row in rows) <= 40
    assert texts_by_conv[1] == [message[3] for message in long_chat]
    assert [int(text) % 2 for text in texts_by_conv[2]] == [0] * 200 + [
        1
    ] * 200 and len(set(texts_by_conv[2])) == 400
    assert sorted(texts_by_conv[None], key=repr) == sorted(EDGE_CASE_TEXTS, key=repr)


def test_empty_input_returns_no_rows(spark):
    assert collect_formatted_chats(spark) == []

"""Tests for linking, ordering, validating and serialising tool calls. All chats are synthetic."""

import json
from functools import cache
from random import Random

import pytest

from labelmend.core.frames import create_small_df
from labelmend.llm import json_values
from labelmend.llm.call_order import compute_topological_levels
from labelmend.llm.tables import workspace
from labelmend.llm.tool_calls import format_chats, link_calls

ADD_TOOL_SCHEMA = {
    "type": "object",
    "properties": {
        "a": {"type": "integer", "minimum": 0},
        "b": {"type": "array", "items": {"enum": [1, "x"]}, "maxItems": 2},
        "c": {"anyOf": [{"type": "null"}, {"type": "string", "pattern": "^é"}]},
    },
    "required": ["a"],
    "additionalProperties": False,
}
VALID_ARGUMENTS = '{"a": 1}'


def build_conversations(spark, messages, calls, results, **options):
    def create_df(rows, schema):
        conflicting_schema = f"conv_id long, {schema}, id int, level int"
        return create_small_df(
            spark, [(*row, 0, 0) for row in rows], conflicting_schema
        )

    call_schema = "turn long, call_id string, name string, arguments string, depends_on array<string>"
    calls_df = create_df(calls, call_schema)
    linked_df = link_calls(
        calls_df,
        create_df(results, "call_id string, content string"),
        {"add": ADD_TOOL_SCHEMA},
    )
    chats_df = format_chats(
        create_df(messages, "turn long, role string, text string"), linked_df, **options
    )
    return {(row.conv_id, row.part): row for row in chats_df.collect()}


def test_equal_values_have_same_canonical_json():
    texts = [
        '{"b": [1.0, 25e-1], "a": "\\u00e9\\n"}',
        '{ "a":"é\\u000a","b":[1,2.50] }',
    ]
    actual = {json_values.canonical(json_values.parse_json(text)) for text in texts}
    assert actual == {'{"a":"é\\n","b":[1,2.5]}'}


@pytest.mark.parametrize(
    "text",
    ["", "{", '{"a":1,"a":2}', "NaN", "1e999", '"\\ud800"', "[" * 10**5],
    ids=len,
)
def test_rejects_malformed_or_ambiguous_json(text):
    with pytest.raises(ValueError):
        json_values.parse_json(text)


@pytest.mark.parametrize(
    "text, expected",
    [
        ('{"a": 2.0, "b": [1, "x"], "c": "été"}', []),
        ('{"a": true}', ["$.a:type"]),
        ('{"a": -1, "d": 0}', ["$.a:minimum", "$.d:unexpected"]),
        (
            '{"b": [true, 1, 1], "c": "e"}',
            ["$.a:required", "$.b:maxItems", "$.b[0]:enum", "$.c:anyOf"],
        ),
        ("[]", ["$:type"]),
    ],
)
def test_reports_schema_violations(text, expected):
    assert (
        list(json_values.iter_violations(json_values.parse_json(text), ADD_TOOL_SCHEMA))
        == expected
    )


def test_rejects_unsupported_schema_keyword():
    with pytest.raises(ValueError, match="oneOf"):
        json_values.require_supported_schema({"properties": {"a": {"oneOf": []}}})


def test_topological_levels_equal_longest_paths_in_small_and_large_graphs(spark):
    rng = Random(0)
    dependencies = {n: rng.sample(range(n // 10 * 10), 2) for n in range(10, 40)}
    dependencies |= {40: [41], 41: [40, 3], 42: [41], 43: [43]}

    @cache
    def expected_level(node):
        if node >= 40:
            return None
        return max(
            (
                expected_level(dependency) + 1
                for dependency in dependencies.get(node, ())
            ),
            default=0,
        )

    edges = [
        (g, f"{g}/{n}", f"{g}/{m}")
        for g in (1, 2, 2)
        for n in dependencies
        for m in dependencies[n]
    ]
    edges_df = create_small_df(spark, edges, "graph long, node string, needs string")
    with workspace(spark) as materialize:
        actual = compute_topological_levels(
            edges_df, materialize, graph_limit=100
        ).collect()
    assert sorted(actual) == sorted(
        (f"{g}/{n}", expected_level(n)) for g in (1, 2) for n in dependencies
    )


def test_links_and_orders_calls_and_reports_errors(spark):
    messages = [
        (1, 1, "assistant", "3"),
        (1, 0, "user", "1+2?"),
        (None, None, None, None),
    ]
    calls = [
        (1, 1, "a", "add", '{"c": null, "a": 2.0}', ["z"]),
        *[(1, 1, "z", "add", VALID_ARGUMENTS, None)] * 2,
        (2, 0, "loop", "add", VALID_ARGUMENTS, ["loop"]),
        (2, 0, "early", "add", VALID_ARGUMENTS, ["late"]),
        (2, 1, "late", "add", VALID_ARGUMENTS, ["early", None]),
        (2, 1, "z", "sub", "{", []),
        (2, 1, "twice", "add", VALID_ARGUMENTS, []),
        (2, 2, "twice", "add", VALID_ARGUMENTS, []),
        (2, None, None, "add", "{}", ["nothing"]),
    ]
    results = [(1, "a", "3"), (1, "z", "1"), (2, "stray", "x"), (2, "twice", "x")]
    results += [(2, call_id, None) for call_id in ("loop", "early", "late", "twice")]
    chats = build_conversations(spark, messages, calls, results)

    assert chats[1, 0][2:] == (
        '{"messages":[{"content":"1+2?","role":"user"},'
        '{"arguments":{"a":1},"depends_on":[],"id":"z","name":"add","role":"tool_call"},'
        '{"content":"1","id":"z","role":"tool_result"},'
        '{"arguments":{"a":2,"c":null},"depends_on":["z"],'
        '"id":"a","name":"add","role":"tool_call"},'
        '{"content":"3","id":"a","role":"tool_result"},'
        '{"content":"3","role":"assistant"}]}',
        *(2, 2, 0),
    )
    assert chats[None, 0].json == '{"messages":[{"content":null,"role":null}]}'
    entries = json.loads(chats[2, 0].json)["messages"]
    assert {entry["id"]: entry["errors"] for entry in entries if "errors" in entry} == {
        "loop": ["cycle"],
        "early": ["unmet_dependency"],
        "z": ["missing_result", "unknown_tool", "invalid_json"],
        "twice": ["conflicting_calls", "conflicting_results"],
        "stray": ["missing_call"],
        None: ["missing_id", "missing_result", "unmet_dependency", "$.a:required"],
    }


def test_duplicate_call_id_keeps_all_distinct_calls_and_results(spark):
    calls = [
        *[(1, 1, "x", "add", VALID_ARGUMENTS, [])] * 2,
        (1, 2, "x", "add", '{"a": -1}', ["x"]),
        (1, 0, "early", "add", VALID_ARGUMENTS, ["x"]),
        (1, 2, "after", "add", VALID_ARGUMENTS, ["x"]),
        (1, 3, "later", "add", VALID_ARGUMENTS, ["x"]),
    ]
    results = [
        (1, "x", "9"),
        (1, "x", "2"),
        (1, "x", "2"),
        (1, "after", "5"),
        (1, "after", "6"),
    ]
    results += [(1, "early", "0"), (1, "later", "7")]
    chat = build_conversations(spark, [], calls, results)[1, 0]
    conflict_errors = ["conflicting_calls", "conflicting_results"]
    assert chat.n_calls == 5
    assert [
        (
            entry["id"],
            entry.get("arguments", entry.get("content")),
            entry.get("errors", []),
        )
        for entry in json.loads(chat.json)["messages"]
    ] == [
        ("early", {"a": 1}, ["unmet_dependency"]),
        ("early", "0", []),
        ("x", {"a": 1}, conflict_errors),
        ("x", {"a": -1}, [*conflict_errors, "$.a:minimum"]),
        ("after", {"a": 1}, ["conflicting_results"]),
        ("after", "5", ["conflicting_results"]),
        ("after", "6", ["conflicting_results"]),
        ("later", {"a": 1}, []),
        ("later", "7", []),
        ("x", "2", conflict_errors),
        ("x", "9", conflict_errors),
    ]


def test_skewed_call_ids_keep_all_calls_in_dependency_order(spark):
    expected = [(call_id, n) for call_id in ("z", "a") for n in range(300)]
    calls = [
        (1, 0, call_id, "add", f'{{"a": {n}}}', ["z"] * (call_id == "a"))
        for call_id, n in expected
    ]
    chats = build_conversations(
        spark, [], calls * 2, [(1, call_id, str(n)) for call_id, n in expected] * 2
    )
    assert sum(part.n_calls for part in chats.values()) == len(expected)
    entries = [
        entry
        for key in sorted(chats)
        for entry in json.loads(chats[key].json)["messages"]
    ]
    actual_calls = [
        (entry["id"], entry["arguments"]["a"]) for entry in entries if "name" in entry
    ]
    actual_results = [
        (entry["id"], int(entry["content"])) for entry in entries if "content" in entry
    ]
    assert sorted(actual_calls) == sorted(actual_results) == sorted(expected)
    assert [call_id for call_id, _ in actual_calls] == [
        call_id for call_id, _ in expected
    ]
    assert all(
        entry["errors"] == ["conflicting_calls", "conflicting_results"]
        for entry in entries
    )


def test_splits_long_conversation_into_bounded_parts(spark):
    texts = ["", "x" * 500_000, *map(str, range(23)), *["again"] * 20]
    messages = [(None, min(turn, 25), "user", text) for turn, text in enumerate(texts)]
    chats = build_conversations(
        spark, [*reversed(messages), (1, 0, "user", "hi")], [], [], entries_per_part=10
    )
    assert set(chats) == {(1, 0), *((None, part) for part in range(5))}
    parts = [json.loads(chats[None, part].json)["messages"] for part in range(5)]
    assert list(map(len, parts)) == [10, 10, 10, 10, 5]
    assert [entry["content"] for part in parts for entry in part] == texts


def test_empty_input_returns_no_chats(spark):
    assert build_conversations(spark, [], [], []) == {}

"""Test tool call linking, ordering, validation and transcript serialization. All turns and tools are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from stayrank.llm import jobs
from stayrank.llm.json_values import (
    canonical,
    check_schema_supported,
    parse,
    iter_violations,
)
from stayrank.llm.tool_calls import (
    TOOL_CALLS_TYPE,
    link_tool_calls,
    toposort_calls,
    build_transcripts,
)
from stayrank.operators.frames import create_small_df
from tests.llm import corpus
from tests.support import grouped, get_executed_plan, query_rows

TURNS_SCHEMA = f"conv_id bigint, turn bigint, role string, text string, tool_calls {TOOL_CALLS_TYPE}, tool_call_id string"
SEARCH_TOOL_SCHEMA = {
    "type": "object",
    "required": ["query"],
    "additionalProperties": False,
    "properties": {
        "query": {"type": "string", "minLength": 1},
        "limit": {"type": ["integer", "null"], "maximum": 10},
        "kinds": {"type": "array", "items": {"enum": ["flat", 1]}, "maxItems": 2},
    },
}
TOOL_SCHEMAS = {"search": SEARCH_TOOL_SCHEMA, "book": {}}


def call(call_id, *depends_on, name="book", arguments="{}"):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(depends_on),
    }


def make_tool_call_turn(conv_id, turn, *calls):
    return conv_id, turn, "assistant", None, list(calls), None


def make_tool_result_turn(conv_id, turn, call_id, text="done"):
    return conv_id, turn, "tool", text, None, call_id


def make_message_turn(conv_id, turn, text, role="user"):
    return conv_id, turn, role, text, None, None


ROWS = [
    make_message_turn(1, 0, 'A "flat"\nin Zürich\x1f'),
    make_tool_call_turn(
        1,
        1,
        call("b", "a"),
        call(
            "a", name="search", arguments='{ "query": "Z\\u00fcrich", "limit": 3.0e0 }'
        ),
    ),
    *[make_tool_result_turn(1, 2, "b")] * 2,
    make_message_turn(1, 3, "Booked.", "assistant"),
    make_tool_result_turn(1, 4, "a", "one hit"),
    make_tool_result_turn(2, 0, "a", "early"),
    make_tool_call_turn(
        2,
        1,
        call("a", "later", "gone"),
        call("x", "y"),
        call("y", "x"),
        call("lost", name="fly", arguments="{"),
    ),
    make_tool_call_turn(
        2, 2, call("later", "a"), call("a"), None, dict.fromkeys(call(None))
    ),
    *[make_tool_result_turn(2, 3, call_id) for call_id in ("a", "x", "y", "later")],
    make_tool_result_turn(2, 4, "stray"),
    make_tool_result_turn(2, 5, None),
    make_message_turn(None, None, "last"),
    make_message_turn(None, 5, None, None),
    make_message_turn(None, 7, ""),
    make_message_turn(None, 7, "x" * 300_000),
]


@pytest.fixture(
    scope="module", params=[2**20, 100_000, 0], ids=["whole", "mixed", "across tasks"]
)
def linked(request, cluster_like):
    return link_tool_calls(
        corpus.with_conflicting_columns(
            create_small_df(cluster_like, ROWS, TURNS_SCHEMA)
        ),
        TOOL_SCHEMAS,
        request.param,
    )


def test_valid_conversation_serializes_to_canonical_json(linked):
    (row,) = build_transcripts(linked).filter("conv_id = 1").collect()
    assert (row.n_events, row.n_calls, row.problems, row.valid) == (6, 2, [], True)
    assert row.json == (
        '{"events":[{"content":"A \\"flat\\"\\nin Zürich\\u001f","role":"user","type":"message"},'
        '{"arguments":{"limit":3,"query":"Zürich"},"depends_on":[],"id":"a","name":"search","type":"call"},'
        '{"call_id":"a","content":"one hit","type":"result"},'
        '{"arguments":{},"depends_on":["a"],"id":"b","name":"book","type":"call"},'
        '{"call_id":"b","content":"done","type":"result"},'
        '{"content":"Booked.","role":"assistant","type":"message"}]}'
    )


def test_reports_all_validation_errors_without_dropping_events(linked):
    actual = (
        linked.filter("conv_id = 2")
        .select(F.inline("events"))
        .select("kind", "call_id", "problems")
        .collect()
    )
    assert [tuple(row) for row in actual] == [
        ("call", "a", ["dependency on a later call", "unknown dependency"]),
        ("result", "a", []),
        ("result", "a", ["repeated id"]),
        ("call", "lost", ["unknown tool", "unreadable arguments", "no result"]),
        ("call", "x", ["circular dependency"]),
        ("result", "x", []),
        ("call", "y", ["circular dependency"]),
        ("result", "y", []),
        ("call", "a", ["repeated id"]),
        ("call", "later", []),
        ("result", "later", []),
        ("call", None, ["unknown tool", "unreadable arguments", "no result"]),
        ("result", "stray", ["no call"]),
        ("result", None, ["no call"]),
    ]


def test_event_order_is_deterministic_with_nulls_and_ties(spark, linked):
    transcripts = build_transcripts(linked).orderBy("conv_id").collect()
    reversed_df = link_tool_calls(
        create_small_df(spark, ROWS[::-1], TURNS_SCHEMA), TOOL_SCHEMAS
    )
    assert build_transcripts(reversed_df).orderBy("conv_id").collect() == transcripts
    assert all(canonical(json.loads(row.json)) == row.json for row in transcripts)
    first, *tied, last = [
        event["content"] for event in json.loads(transcripts[0].json)["events"]
    ]
    assert (first, sorted(tied), last) == (None, ["", "x" * 300_000], "last")


def test_oversized_conversation_is_split_across_partitions_and_parts(cluster_like):
    turns_df = cluster_like.range(20000).selectExpr(
        "1 AS conv_id", "id AS turn", "'user' AS role", "string(id) AS text"
    )
    linked_df = link_tool_calls(turns_df, {}, part_bytes=20_000)
    events_df = linked_df.select(F.inline("events"))
    assert (
        events_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 5000
    )
    parts = build_transcripts(linked_df).orderBy("part").collect()
    assert (
        parts
        == build_transcripts(
            link_tool_calls(turns_df, {}, whole_bytes=2**30, part_bytes=20_000)
        ).collect()
    )
    assert max(len(row.json) for row in parts) < 21_000
    assert [
        int(event["content"])
        for row in parts
        for event in json.loads(row.json)["events"]
    ] == list(range(20000))


def test_single_task_and_distributed_linking_match_on_random_conversations(spark):
    rng = random.Random(2)
    call_ids = [*"abcdef", None]
    rows = []
    for _ in range(400):
        turn_key = rng.randrange(20), rng.choice([*range(8), None])
        calls = [
            call(rng.choice(call_ids), *rng.sample(call_ids, rng.randrange(3)))
            for _ in range(rng.randrange(3))
        ]
        turn = rng.choice(
            [
                make_tool_call_turn(*turn_key, *calls),
                make_tool_result_turn(*turn_key, rng.choice(call_ids)),
                make_message_turn(*turn_key, "Grüezi"),
            ]
        )
        rows += [turn] * rng.randint(1, 2)
    turns_df = create_small_df(spark, rows, TURNS_SCHEMA)
    single_task_df, distributed_df = (
        link_tool_calls(turns_df, TOOL_SCHEMAS, threshold_bytes).orderBy(
            "conv_id", "part"
        )
        for threshold_bytes in (2**20, 0)
    )
    assert single_task_df.collect() == distributed_df.collect()


def test_shuffles_small_conversations_once(spark, tiny_dir):
    assert (
        get_executed_plan(jobs.chat_transcripts(spark, tiny_dir)).count("Exchange") == 1
    )


def test_toposort_orders_calls_after_their_dependencies():
    rng = random.Random(1)
    calls = [
        call(str(i), *map(str, rng.sample(range(i), min(i, 3)))) for i in range(200)
    ]
    rng.shuffle(calls)
    sorted_indexes, unresolved = toposort_calls(calls)
    rank_by_id = {calls[index]["id"]: rank for rank, index in enumerate(sorted_indexes)}
    assert not unresolved and all(
        rank_by_id[dependency] < rank_by_id[tool_call["id"]]
        for tool_call in calls
        for dependency in tool_call["depends_on"]
    )


@pytest.mark.parametrize(
    ("arguments", "expected"),
    [
        ('{"query": "a", "limit": null, "kinds": ["flat", 1.0]}', []),
        ("[]", ["type at $"]),
        (
            '{"limit": true, "other": 1}',
            ["required at $.query", "type at $.limit", "unexpected at $.other"],
        ),
        ('{"query": "", "limit": 11}', ["maximum at $.limit", "minLength at $.query"]),
        (
            '{"query": "a", "kinds": [1, true, 1]}',
            ["maxItems at $.kinds", "enum at $.kinds[1]"],
        ),
    ],
)
def test_validates_arguments_against_schema(arguments, expected):
    assert list(iter_violations(parse(arguments), SEARCH_TOOL_SCHEMA)) == expected


@pytest.mark.parametrize(
    "text", [None, "NaN", "1e999", '{"a":1,"a":2}', '"\\ud800"', "[" * 99 + "]" * 99]
)
def test_parse_rejects_invalid_or_ambiguous_json(text):
    with pytest.raises(ValueError):
        parse(text)


def test_rejects_schema_with_unsupported_keyword():
    with pytest.raises(ValueError, match="oneOf"):
        check_schema_supported({"properties": {"a": {"oneOf": []}}})


def test_empty_input_returns_no_rows(spark):
    assert (
        build_transcripts(
            link_tool_calls(create_small_df(spark, [], TURNS_SCHEMA), TOOL_SCHEMAS)
        ).collect()
        == []
    )


def test_sample_turns_round_trip_through_transcripts(spark, sample_dir):
    expected = grouped(
        query_rows(
            sample_dir, "SELECT conv_id, role, text FROM conversations ORDER BY turn"
        ),
        0,
    )
    actual = {
        row.conv_id: json.loads(row.json)["events"]
        for row in jobs.chat_transcripts(spark, sample_dir).collect()
    }
    assert {
        conv_id: [(conv_id, event["role"], event["content"]) for event in events]
        for conv_id, events in actual.items()
    } == expected

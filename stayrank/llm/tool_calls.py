"""Format tool-use conversations as canonical JSON, placing each tool result directly after its call.

A turn has ``conv_id``, ``turn``, ``role`` and ``text``. It may also have ``tool_calls``, whose arguments are JSON
strings and which may depend on other calls; a turn with the role ``tool`` is the result for its ``tool_call_id``.
Turns are expanded into *events*: messages, calls and results. A normal-sized conversation is shuffled once and
hash-joined within a task. A larger one is joined and numbered across partitions, so no task loads all of it.
"""

import heapq
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from stayrank.llm.json_values import (
    canonical,
    check_schema_supported,
    parse,
    iter_violations,
)
from stayrank.operators.frames import summarise, union_by_name
from stayrank.operators.ordering import Fold, with_preceding_aggregates
from stayrank.operators.skew import lookup_join
from stayrank.sources.scratch import materialize

TOOL_CALLS_TYPE = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"

_TURN_COLUMNS = {
    "role": "string",
    "text": "string",
    "tool_calls": TOOL_CALLS_TYPE,
    "tool_call_id": "string",
}
_EVENTS_TYPE = "array<struct<kind: string, call_id: string, json: string, needs: array<string>, problems: array<string>>>"
_LINKED_EVENT_TYPE = "struct<position: bigint, kind: string, call_id: string, json: string, problems: array<string>>"
_PARTS_TYPE = f"array<struct<part: bigint, events: array<{_LINKED_EVENT_TYPE}>>>"
_COUNTERPART = {"call": "result", "result": "call"}
# Estimated size of a turn, excluding its content.
_TURN_OVERHEAD_BYTES = 64

# Maps each tool name to the JSON schema of its arguments.
Tools = Mapping[str, Mapping]


def link_tool_calls(
    turns: DataFrame, tools: Tools, whole_bytes: int = 2**20, part_bytes: int = 2**22
) -> DataFrame:
    """Return ``events`` per ``conv_id``, with a 0-based ``position``, ``kind``, ``call_id``, ``json`` and ``problems``.

    Turn order is preserved, calls within a turn are sorted after their dependencies, and each result follows its call
    regardless of where it was logged. A conversation with more than ``part_bytes`` of JSON is split into rows with
    increasing ``part`` numbers to bound the row size.

    Invalid events are kept, with their validation errors listed in ``problems``: ``unknown tool``, ``unreadable
    arguments`` (kept as raw text), a violated schema keyword, ``circular dependency``, ``unknown dependency``,
    ``dependency on a later call``, ``repeated id`` (the first call and the first result are the linked pair),
    ``no result`` or ``no call``. A null call id never matches.

    Rows are deduplicated. Null turn numbers sort last, and ties on turn number are broken by a content hash.
    Rows with a null ``conv_id`` form one conversation. A null role or text is written as null, except that a
    turn with calls and no text produces no message. Other columns are ignored.

    Conversations up to ``whole_bytes`` are processed in a single task. This threshold does not affect the output.
    """
    for schema in tools.values():
        check_schema_supported(schema)
    turns = _with_turn_keys(turns)
    sizes = summarise(
        turns,
        ["conversation"],
        size=f"sum(octet_length(to_json(content)) + {_TURN_OVERHEAD_BYTES})",
    )
    oversized = materialize(
        sizes.where(f"size > {whole_bytes}").select("conversation"),
        "long-conversations",
    )
    if oversized.isEmpty():
        return _link_per_conversation(turns, tools, part_bytes)
    normal_turns, oversized_turns = (
        lookup_join(turns, oversized, ["conversation"], how)
        for how in ("left_anti", "left_semi")
    )
    return _link_per_conversation(normal_turns, tools, part_bytes).union(
        _link_across_tasks(oversized_turns, tools, part_bytes)
    )


def build_transcripts(linked: DataFrame) -> DataFrame:
    """Serialise each row returned by ``link_tool_calls`` as one canonical JSON document.

    The output columns are ``conv_id``, ``part``, ``n_events``, ``n_calls``, ``problems``, ``json`` and ``valid``.
    """
    parts = linked.selectExpr(
        "conv_id",
        "part",
        "bigint(size(events)) AS n_events",
        "bigint(size(filter(events.kind, kind -> kind = 'call'))) AS n_calls",
        "sort_array(array_distinct(flatten(events.problems))) AS problems",
        """concat('{"events":[', array_join(events.json, ','), ']}') AS json""",
    )
    return parts.withColumn("valid", F.size("problems") == 0)


def toposort_calls(calls: list[dict]) -> tuple[list[int], list[int]]:
    """Sort one turn's calls topologically, breaking ties by input order (Kahn, 1962).

    Returns the indices of the sorted calls and the indices of calls blocked by a dependency cycle.
    """
    first_index_by_id = {
        call["id"]: index for index, call in reversed(list(enumerate(calls)))
    }
    in_degree = [0] * len(calls)
    dependants = defaultdict(list)
    for index, call in enumerate(calls):
        for dep_id in first_index_by_id.keys() & _dependencies(call):
            in_degree[index] += 1
            dependants[first_index_by_id[dep_id]].append(index)
    ready = [index for index, count in enumerate(in_degree) if not count]
    ordered = []
    while ready:
        ordered.append(heapq.heappop(ready))
        for index in dependants[ordered[-1]]:
            in_degree[index] -= 1
            if not in_degree[index]:
                heapq.heappush(ready, index)
    return ordered, [index for index, count in enumerate(in_degree) if count]


def _with_turn_keys(turns: DataFrame) -> DataFrame:
    """Select ``conversation`` (a null-safe struct join key), ``turn``, the tie-breaker ``tie`` and ``content``."""
    input_columns = {name.lower() for name in turns.columns}
    content = [
        (F.col(name) if name in input_columns else F.lit(None)).cast(dtype)
        for name, dtype in _TURN_COLUMNS.items()
    ]
    content = F.struct(
        *[column.alias(name) for name, column in zip(_TURN_COLUMNS, content)]
    )
    keys = (
        F.struct("conv_id").alias("conversation"),
        "turn",
        F.xxhash64(F.to_json(content)).alias("tie"),
    )
    return turns.select(*keys, content.alias("content"))


def _apply_generator_udf(
    generator_fn: Callable[..., Iterator[dict]], column: Column, array_type: str
) -> Column:
    """Apply ``generator_fn`` to each value of ``column`` in an Arrow UDF, collecting its output into an array."""
    arrow_type = to_arrow_type(DataType.fromDDL(array_type))

    @F.arrow_udf(array_type)
    def collect_items(batch: pa.Array) -> pa.Array:
        return pa.array(
            [list(generator_fn(value.as_py())) for value in batch], arrow_type
        )

    return collect_items(column)


def _link_per_conversation(
    turns: DataFrame, tools: Tools, part_bytes: int
) -> DataFrame:
    def iter_parts(sorted_turns: list[dict]) -> Iterator[dict]:
        for part, events in groupby(
            _iter_linked_events(tools, sorted_turns),
            lambda event: event["offset"] // part_bytes,
        ):
            yield {"part": part, "events": list(events)}

    sorted_turns_expr = "sort_array(collect_list(struct(turn IS NULL AS unnumbered, turn, tie, content)))"
    conversations = summarise(
        turns, [F.col("conversation.conv_id").alias("conv_id")], log=sorted_turns_expr
    )
    return conversations.select(
        "conv_id", F.inline(_apply_generator_udf(iter_parts, F.col("log"), _PARTS_TYPE))
    )


def _iter_linked_events(tools: Tools, sorted_turns: list[dict]) -> Iterator[dict]:
    """Yield one conversation's linked events, using a hash table of the first call and result for each id."""
    events = [
        event
        for turn, _ in groupby(sorted_turns)
        for event in _iter_turn_events(tools, **turn["content"])
    ]
    first_indices = {}
    for index, event in enumerate(events):
        if event["call_id"] is not None:
            first_indices.setdefault((event["kind"], event["call_id"]), index)

    def sort_key(index: int) -> tuple[int, bool]:
        is_result = events[index]["kind"] == "result"
        return (
            first_indices.get(("call", events[index]["call_id"]), index)
            if is_result
            else index
        ), is_result

    offset = 0
    for position, index in enumerate(sorted(range(len(events)), key=sort_key)):
        event = events[index]
        problems = [
            *event["problems"],
            *_iter_link_problems(event, index, first_indices),
        ]
        yield event | {"position": position, "offset": offset, "problems": problems}
        offset += len(event["json"].encode())


def _iter_link_problems(
    event: dict, index: int, first_indices: Mapping[tuple[str, str], int]
) -> Iterator[str]:
    kind, call_id = event["kind"], event["call_id"]
    if any(
        first_indices.get(("call", dep_id), index) > index for dep_id in event["needs"]
    ):
        yield "dependency on a later call"
    if any(("call", dep_id) not in first_indices for dep_id in event["needs"]):
        yield "unknown dependency"
    if first_indices.get((kind, call_id), index) != index:
        yield "repeated id"
    elif kind in _COUNTERPART and (_COUNTERPART[kind], call_id) not in first_indices:
        yield f"no {_COUNTERPART[kind]}"


def _link_across_tasks(turns: DataFrame, tools: Tools, part_bytes: int) -> DataFrame:
    events = _explode_events(turns, tools)
    linkable = events.where("call_id IS NOT NULL")
    calls = summarise(
        linkable.where("kind = 'call'"), ["link"], call_place="min(place)"
    )
    results = summarise(
        linkable.where("kind = 'result'"), ["link"], result_place="min(place)"
    )
    links = materialize(
        calls.join(results.hint("shuffle_hash"), "link", "full"), "call-links"
    )

    problem_expr = """CASE WHEN place <> IF(kind = 'call', call_place, result_place) THEN 'repeated id'
                      WHEN kind = 'call' AND result_place IS NULL THEN 'no result'
                      WHEN kind = 'result' AND call_place IS NULL THEN 'no call' END"""
    linked = lookup_join(events.where("kind <> 'message'"), links, ["link"], "left")
    unmet_deps = materialize(
        _find_unmet_dependencies(events, links), "unmet-dependencies"
    )
    linked = lookup_join(
        linked, unmet_deps, ["conversation", "place"], "left", even_keys=True
    ).withColumns(
        {
            "problems": F.expr(
                f"array_compact(concat(problems, coalesce(unmet, array()), array({problem_expr})))"
            ),
            "follows": F.expr("IF(kind = 'result', call_place, NULL)"),
        }
    )
    ranked = union_by_name([events.where("kind = 'message'"), linked]).selectExpr(
        "conversation.conv_id",
        "struct(coalesce(follows, place) AS anchor, kind = 'result' AS answers, place) AS rank",
        *("kind", "call_id", "json", "problems"),
    )
    running_aggs = {"position": Fold.count(), "offset": Fold.sum("octet_length(json)")}
    numbered = with_preceding_aggregates(ranked, ["conv_id"], ["rank"], **running_aggs)
    sorted_events_expr = (
        "sort_array(collect_list(struct(position, kind, call_id, json, problems)))"
    )
    return summarise(
        numbered,
        ["conv_id", F.expr(f"`offset` DIV {part_bytes} AS part")],
        events=sorted_events_expr,
    )


def _explode_events(turns: DataFrame, tools: Tools) -> DataFrame:
    """Deduplicate turns and explode them into events, with a log-order key ``place`` and a join key ``link``."""
    turn_events = _apply_generator_udf(
        lambda content: _iter_turn_events(tools, **content),
        F.col("content"),
        _EVENTS_TYPE,
    )
    events = turns.distinct().select(
        "conversation", "turn", "tie", F.posexplode(turn_events).alias("step", "event")
    )
    sort_key_expr = "struct(turn IS NULL AS unnumbered, turn, tie, step) AS place"
    events = events.selectExpr("conversation", "turn", "tie", sort_key_expr, "event.*")
    return materialize(
        events.withColumn("link", _call_join_key("call_id")), "chat-events"
    )


def _call_join_key(call_id_col: str) -> Column:
    return F.struct("conversation", F.col(call_id_col).alias("call_id"))


def _find_unmet_dependencies(events: DataFrame, links: DataFrame) -> DataFrame:
    """Find cross-turn dependencies that refer to an unknown or later call."""
    dependencies = events.select(
        "conversation", "turn", "tie", "place", F.explode("needs").alias("needed")
    )
    joined = lookup_join(
        dependencies.withColumn("link", _call_join_key("needed")),
        links,
        ["link"],
        "left",
    )
    problem_expr = (
        "IF(call_place IS NULL, 'unknown dependency', 'dependency on a later call')"
    )
    unmet_deps = joined.where("call_place IS NULL OR call_place > place")
    return summarise(
        unmet_deps,
        ["conversation", "place"],
        unmet=f"sort_array(collect_set({problem_expr}))",
    )


def _iter_turn_events(
    tools: Tools, role, text, tool_calls, tool_call_id
) -> Iterator[dict]:
    calls = [call for call in tool_calls or () if call]
    if role == "tool":
        yield _make_event(
            "result", {"call_id": tool_call_id, "content": text}, tool_call_id
        )
    elif text or not calls:
        yield _make_event("message", {"role": role, "content": text})
    ordered, blocked = toposort_calls(calls)
    turn_call_ids = {call["id"] for call in calls}
    for step, call in enumerate(calls[index] for index in ordered + blocked):
        arguments, problems = _validate_arguments(call, tools)
        problems += ["circular dependency"] * (step >= len(ordered))
        fields = call | {
            "arguments": arguments,
            "depends_on": sorted(_dependencies(call)),
        }
        yield _make_event(
            "call",
            fields,
            call["id"],
            sorted(_dependencies(call) - turn_call_ids),
            problems,
        )


def _make_event(
    kind: str, fields: dict, call_id: str | None = None, dependencies=(), problems=()
) -> dict:
    json = canonical(fields | {"type": kind})
    return {
        "kind": kind,
        "call_id": call_id,
        "json": json,
        "needs": dependencies,
        "problems": problems,
    }


def _dependencies(call: dict) -> set[str]:
    return set(call["depends_on"] or ()) - {None}


def _validate_arguments(call: dict, tools: Tools) -> tuple[object, list[str]]:
    problems = [] if call["name"] in tools else ["unknown tool"]
    try:
        arguments = parse(call["arguments"])
    except ValueError:
        return call["arguments"], [*problems, "unreadable arguments"]
    return arguments, [
        *problems,
        *iter_violations(arguments, tools.get(call["name"], True)),
    ]

"""Serialise tool-use conversations as canonical JSON using only built-in Spark expressions.

A conversation log consists of three tables:

- messages: `conv_id`, `turn`, `role`, `text`;
- calls: `conv_id`, `turn`, `call_id`, `tool`, `arguments` (JSON text), `needs` (the ids of the calls
  it depends on);
- results: `conv_id`, `call_id`, `content`.

Events within a turn are in topological order: the message, then the calls with no dependencies in that
turn, their results, the calls that depend on those results, and so on.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    expr,
    lit,
    struct,
    to_json,
    try_parse_json,
    when,
)

from carelens.functions import named_exprs
from carelens.llm.call_order import compute_call_depths
from carelens.llm.json_schema import Schema, find_violations
from carelens.operators.lookups import join_lookup
from carelens.session import materialize

SEGMENT_TURNS = 64
SEGMENT_MESSAGES = 1024

_NULL_TURN_SORT_KEY = 2**63 - 1
_CYCLE_DEPTH = 2**29
# Wrap the id in a struct to make the join key null-safe.
_CONVERSATION_EXPR = "struct(conv_id) AS conv"
_TURN_EXPR = f"coalesce(CAST(turn AS bigint), {_NULL_TURN_SORT_KEY}) AS turn"
_CALL_KEYS = ["conv", "call_id"]
# Included in join salts so that even exact duplicate rows are spread across partitions.
_PARTITION_ID_EXPR = "spark_partition_id()"


def format_chats(
    messages: DataFrame,
    calls: DataFrame,
    results: DataFrame,
    tools: Mapping[str, Schema],
    *,
    segment_turns: int = SEGMENT_TURNS,
    segment_messages: int = SEGMENT_MESSAGES,
) -> DataFrame:
    """Return one row per conversation segment, with a JSON array of messages in `chat` and any `problems`.

    The JSON is compact and has sorted keys, including within tool arguments. A segment spans up to
    `segment_turns` turns, so most conversations have only one. Segments with more than `segment_messages`
    input rows are split by turn, step and hash. Sort by `first_turn`, `first_step` and `part` to order a
    conversation's segments. `n_messages` and `n_calls` are per-segment counts.

    Invalid rows are never dropped. Instead, `problems` pairs a `call_id` with `missing_id`,
    `repeated_id`, `unknown_tool`, `malformed_arguments` (the arguments are kept as a string), a tool
    schema violation, `unmet_dependency` (on an unknown or later call), `cyclic_dependency` (such
    calls sort last in their turn), `no_result`, `several_results` or `no_call`.

    Identical rows are deduplicated. Null roles and texts are serialised as null. Rows without a turn and
    results without a call sort last in their conversation, and rows without a `conv_id` form one separate
    conversation. Ties are broken by call id and then by JSON. Other columns are ignored.

    Args:
        tools: Mapping from tool name to the JSON Schema of its arguments.
    """
    message_events = messages.selectExpr(
        _CONVERSATION_EXPR, _TURN_EXPR, "string(role) AS role", "string(text) AS text"
    ).select(
        "conv",
        "turn",
        lit(0).alias("step"),
        _to_canonical_json(role=col("role"), content=col("text")).alias("json"),
    )
    events = message_events.unionByName(
        _build_tool_events(calls, results, tools), allowMissingColumns=True
    )
    return _serialize_segments(events, segment_turns, segment_messages)


def _build_tool_events(
    calls: DataFrame, results: DataFrame, tools: Mapping[str, Schema]
) -> DataFrame:
    """Build one event per call or result, with its turn, step, JSON and validation problems."""
    calls = calls.selectExpr(
        _CONVERSATION_EXPR,
        _TURN_EXPR,
        *(f"string({name}) AS {name}" for name in ("call_id", "tool", "arguments")),
        "CAST(needs AS array<string>) AS needs",
    )
    results = results.selectExpr(
        _CONVERSATION_EXPR, "string(call_id) AS call_id", "string(content) AS content"
    )
    events = _union_by_name(
        calls.withColumn("is_call", lit(True)),
        results.withColumn("is_call", lit(False)),
    )
    # The build side has one row per call id, so a hot key cannot cause join fan-out.
    call_summary = materialize(_summarize_call_ids(calls, results)).hint("shuffle_hash")
    joined = join_lookup(
        events,
        call_summary,
        _CALL_KEYS,
        "left",
        spread_by=f"turn, arguments, content, {_PARTITION_ID_EXPR}",
    )
    joined = joined.withColumn("parsed", try_parse_json("arguments"))

    is_call = col("is_call")
    tool = col("tool")
    parsed = col("parsed")
    schema_violations = [
        when(tool == name, find_violations(parsed, schema))
        for name, schema in tools.items()
    ]
    call_problems = _labels(
        missing_id="call_id IS NULL",
        repeated_id="calls_differ",
        malformed_arguments="parsed IS NULL",
        unmet_dependency="unmet",
        cyclic_dependency=f"depth = {_CYCLE_DEPTH}",
        no_result="results_differ IS NULL",
        several_results="results_differ",
    )
    call_problems = concat(
        call_problems, coalesce(*schema_violations, array(lit("unknown_tool")))
    )
    tool_call = _sorted_struct(
        id=col("call_id"),
        name=tool,
        arguments=expr("coalesce(parsed, arguments::variant)"),
    )
    call_json = _to_canonical_json(role=lit("assistant"), tool_call=tool_call)
    result_json = _to_canonical_json(
        role=lit("tool"),
        tool_call_id=col("call_id"),
        name=col("called_tool"),
        content=col("content"),
    )
    return joined.select(
        "conv",
        coalesce("turn", "called_in", lit(_NULL_TURN_SORT_KEY)).alias("turn"),
        expr("2 * coalesce(depth, 0) + IF(is_call, 1, 2)").alias("step"),
        when(is_call, call_json).otherwise(result_json).alias("json"),
        "call_id",
        when(is_call, call_problems)
        .otherwise(_labels(no_call="called_in IS NULL"))
        .alias("problems"),
    )


def _summarize_call_ids(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Summarise each call id: its first call, whether its calls or results conflict, and its dependency status.

    Arguments and result contents are compared by hash only.
    """
    calls, results = (df.where("call_id IS NOT NULL") for df in (calls, results))
    call_hash = "xxhash64(to_json(struct(turn, tool, arguments, needs))) AS call_hash"
    calls = materialize(
        calls.selectExpr(*_CALL_KEYS, "turn", "tool", "needs", call_hash)
    )
    first_turns = calls.groupBy("conv", col("call_id").alias("need")).agg(
        F.min("turn").alias("made_in")
    )
    deps = calls.selectExpr(*_CALL_KEYS, "turn", "explode(needs) AS need")
    deps = materialize(
        join_lookup(
            deps,
            first_turns,
            ["conv", "need"],
            "left",
            spread_by=f"call_id, {_PARTITION_ID_EXPR}",
        )
    )
    depths = compute_call_depths(deps.where("made_in = turn").drop("made_in"))
    combined = _union_by_name(
        calls.selectExpr(*_CALL_KEYS, "struct(turn, tool) AS call", "call_hash"),
        results.selectExpr(*_CALL_KEYS, "xxhash64(content) AS result_hash"),
        deps.where("made_in IS NULL OR made_in > turn").selectExpr(
            *_CALL_KEYS, "true AS unmet"
        ),
        depths.selectExpr(*_CALL_KEYS, f"coalesce(depth, {_CYCLE_DEPTH}) AS depth"),
    )
    return combined.groupBy(*_CALL_KEYS).agg(
        *named_exprs(
            called_in="min(call).turn",
            called_tool="min(call).tool",
            calls_differ="min(call_hash) < max(call_hash)",
            results_differ="min(result_hash) < max(result_hash)",
            unmet="any(unmet)",
            depth="max(depth)",
        )
    )


def _serialize_segments(
    events: DataFrame, segment_turns: int, segment_messages: int
) -> DataFrame:
    """Group events into segments of bounded size and serialise them. The text is shuffled only once."""
    events = events.selectExpr(
        "*",
        f"turn div {segment_turns} - IF(turn % {segment_turns} < 0, 1, 0) AS segment",
    )
    part_counts = events.groupBy("conv", "segment").agg(
        *named_exprs(parts=f"ceil(count(*) / {segment_messages})")
    )
    oversized = materialize(part_counts.where("parts > 1"))
    bucketed = join_lookup(
        events, oversized, ["conv", "segment"], "left", spread_by="json"
    ).selectExpr(
        "conv",
        "segment",
        "IF(parts IS NULL, NULL, struct(turn, step)) AS moment",
        "IF(parts IS NULL, 0, pmod(xxhash64(json), parts)) AS part",
        "struct(turn, step, call_id, json, coalesce(problems, array()) AS problems) AS event",
    )
    segments = bucketed.groupBy("conv", "segment", "moment", "part").agg(
        *named_exprs(events="sort_array(collect_set(event))")
    )
    return segments.selectExpr(
        "conv.conv_id",
        "events[0].turn AS first_turn",
        "events[0].step AS first_step",
        "part",
        "size(events) AS n_messages",
        "size(filter(events, e -> e.step % 2 = 1)) AS n_calls",
        "concat('[', array_join(events.json, ','), ']') AS chat",
        "flatten(transform(events, e -> transform(e.problems, problem -> struct(e.call_id, problem)))) AS problems",
    )


def _to_canonical_json(**fields: Column) -> Column:
    return to_json(_sorted_struct(**fields), {"ignoreNullFields": "false"})


def _sorted_struct(**fields: Column) -> Column:
    return struct(*(fields[name].alias(name) for name in sorted(fields)))


def _labels(**conditions: str) -> Column:
    """Return an array of the names of the SQL conditions that evaluate to true."""
    return array_compact(
        array(
            *(when(expr(condition), label) for label, condition in conditions.items())
        )
    )


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )

"""The topological order of the calls within each turn, by Kahn's algorithm in built-in expressions.

A call waits while it has an edge to a call that it needs. In each step the edges to calls that do not
wait are removed. Edges that never go lie on or behind a cycle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from carelens.functions import named_exprs
from carelens.operators.lookups import join_lookup
from carelens.session import materialize

MAX_TURN_EDGES = 2**11

_TURN_KEYS = ["conv", "turn"]
# From an array `edges`: the calls that wait for ever, followed by those that each step sets free.
_TOPOLOGICAL_LAYERS_SQL = """aggregate(
    array_distinct(edges.call_id),
    struct(edges, CAST(array() AS array<array<string>>) AS layers),
    (state, step) -> aggregate(
        array_except(state.edges.need, state.edges.call_id),
        state.edges,
        (rest, ready) -> filter(rest, edge -> edge.need != ready),
        rest -> named_struct(
            'edges', rest,
            'layers', concat(state.layers, array(array_except(state.edges.call_id, rest.call_id)))
        )
    ),
    state -> concat(array(array_distinct(state.edges.call_id)), state.layers)
)"""


def compute_call_depths(
    edges: DataFrame, turn_edges: int = MAX_TURN_EDGES
) -> DataFrame:
    """One row per `conv`, `turn` and `call_id` that has a `need`, with the `depth` of its longest chain of needs.

    The depth is null on or behind a cycle. No column of `edges` may be null, and repeats count once.

    Args:
        turn_edges: A turn with at most this many edges is ordered within one row, however long its
            chains. Larger ones stay distributed and take a pass per step. The result is the same.
    """
    large = materialize(
        edges.groupBy(*_TURN_KEYS).count().where(f"count > {turn_edges}")
    )
    if large.isEmpty():
        return _compute_depths_in_row(edges)
    of_small, of_large = (
        join_lookup(edges, large, _TURN_KEYS, how, spread_by="call_id, need")
        for how in ("anti", "semi")
    )
    return _compute_depths_in_row(of_small).unionByName(
        _compute_depths_iteratively(of_large)
    )


def _compute_depths_in_row(edges: DataFrame) -> DataFrame:
    turns = edges.groupBy(*_TURN_KEYS).agg(
        *named_exprs(edges="collect_set(struct(call_id, need))")
    )
    layers = turns.selectExpr(
        *_TURN_KEYS, f"posexplode({_TOPOLOGICAL_LAYERS_SQL}) AS (depth, calls)"
    )
    return layers.selectExpr(
        *_TURN_KEYS, "explode(calls) AS call_id", "nullif(depth, 0) AS depth"
    )


def _compute_depths_iteratively(edges: DataFrame) -> DataFrame:
    """Step through all turns at once, over ever fewer edges. A call's depth is the number of steps that it waits."""
    edges = materialize(edges.distinct())
    waits, before, count = [], None, edges.count()
    while count not in (0, before):
        waits.append(
            edges.selectExpr(*_TURN_KEYS, "call_id", f"{len(waits) + 1} AS step")
        )
        waiting = edges.selectExpr(*_TURN_KEYS, "call_id AS need")
        edges = materialize(
            join_lookup(
                edges, waiting, [*_TURN_KEYS, "need"], "semi", spread_by="call_id"
            )
        )
        before, count = count, edges.count()
    steps = reduce(
        DataFrame.union, waits, edges.selectExpr(*_TURN_KEYS, "call_id", "0 AS step")
    )
    return steps.groupBy(*_TURN_KEYS, "call_id").agg(
        *named_exprs(depth="IF(min(step) = 0, NULL, max(step))")
    )

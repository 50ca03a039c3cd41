"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from carelens.functions import named_exprs
from carelens.operators.lookups import join_lookup
from carelens.session import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph with edges in integer columns `a` and `b`.

    Returns each `node` and its `component`, identified by one of that component's nodes. Nodes with
    only self-loops are excluded. Each iteration maps every node to the minimum-hash node among
    itself and its neighbours. This shrinks the graph by a roughly constant factor regardless of
    topology, so even a long chain takes a logarithmic number of iterations.
    """
    contractions = []
    edges = _simplify_edges(edges)
    while not edges.isEmpty():
        representatives = materialize(
            _find_min_hash_neighbours(edges, seed=len(contractions))
        )
        contractions.append(representatives)
        edges = _simplify_edges(
            _relabel(
                _relabel(edges, representatives, "a", other="b"),
                representatives,
                "b",
                other="a",
            )
        )

    labels = (
        contractions.pop() if contractions else _find_min_hash_neighbours(edges, seed=0)
    )
    for representatives in reversed(contractions):
        labels = materialize(_relabel(representatives, labels, "leader", other="node"))
    return labels.selectExpr("node", "leader AS component")


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, deduplicate edges, and materialize the result to truncate lineage."""
    return materialize(
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's representative (`leader`): the minimum-hash node among itself and its neighbours."""
    candidates = edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, choice)")
    return candidates.groupBy("node").agg(
        *named_exprs(leader=f"min_by(choice, xxhash64({seed}, choice))")
    )


def _relabel(
    pairs: DataFrame, representatives: DataFrame, column: str, other: str
) -> DataFrame:
    """Replace the node in `column` with its representative, if it has one."""
    lookup = representatives.selectExpr(f"node AS {column}", "leader AS _new")
    joined = join_lookup(pairs, lookup, column, "left", spread_by=other)
    return joined.selectExpr(other, f"coalesce(_new, {column}) AS {column}")

"""Tests for call depths against a brute-force dependency traversal. All calls are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from carelens.llm.call_order import MAX_TURN_EDGES, compute_call_depths

EDGE_COLUMNS = "conv bigint, turn bigint, call_id string, need string"


def brute_force_depths(edges: list[tuple]) -> dict[tuple, int | None]:
    dependencies = defaultdict(set)
    for conv, turn, call_id, dependency_id in edges:
        dependencies[conv, turn, call_id].add((conv, turn, dependency_id))

    def compute_depth(call: tuple, path: tuple) -> int | None:
        if call in path:
            return None
        depths = [
            compute_depth(dependency, (*path, call))
            for dependency in dependencies.get(call, ())
        ]
        return None if None in depths else max(depths, default=-1) + 1

    return {call: compute_depth(call, ()) for call in dependencies}


@pytest.mark.parametrize(
    "turn_edges", [0, 6, MAX_TURN_EDGES], ids=["by passes", "mixed", "within rows"]
)
def test_depths_match_brute_force_with_cycles_and_duplicates(spark, turn_edges):
    rng, edges = random.Random(16), []
    for index in range(120):
        ids = rng.sample("abcdefgh", 6)
        pairs = [
            sorted(rng.sample(range(6), 2), reverse=rng.random() < 0.9)
            for _ in range(rng.randint(1, 11))
        ]
        edges += [
            (*divmod(index, 3), ids[call], ids[dependency])
            for call, dependency in pairs
        ]
    edges += [(0, 0, "self", "self"), *edges[:20]]
    expected = brute_force_depths(edges)
    rows = compute_call_depths(
        spark.createDataFrame(edges, EDGE_COLUMNS), turn_edges
    ).collect()
    assert {None, 1, 4} <= set(expected.values())
    assert (
        len(rows) == len(expected) and {row[:3]: row.depth for row in rows} == expected
    )


def test_long_dependency_chain_runs_few_spark_jobs(spark):
    edges_df = spark.range(1, 1001).selectExpr(
        "0 AS conv", "0 AS turn", "string(id) AS call_id", "string(id - 1) AS need"
    )
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    baseline_job_id = max(get_job_ids(), default=0)
    assert {
        int(row.call_id): row.depth for row in compute_call_depths(edges_df).collect()
    } == {n: n for n in range(1, 1001)}
    assert max(get_job_ids()) - baseline_job_id < 12


def test_empty_input_returns_no_rows(spark):
    assert compute_call_depths(spark.createDataFrame([], EDGE_COLUMNS)).collect() == []

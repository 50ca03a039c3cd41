"""Test SimHash grouping against reference fingerprints and brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections.abc import Iterable
from itertools import combinations

import pytest

from carelens.llm.simhash import drop_near_duplicates, group_near_duplicates
from carelens.llm.vantage_tree import link_fingerprints
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    mutate_text,
    make_docs_df,
    preserves_passthrough_columns,
    assign_doc_ids,
    reference_simhash,
    generate_text,
    with_passthrough_columns,
)
from tests.support import get_final_plan, settings


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


@pytest.mark.parametrize(("radius", "shard_size"), [(3, 40), (3, 10_000), (6, 300)])
def test_vantage_tree_components_match_brute_force(spark, radius, shard_size):
    rng = random.Random(3)
    points = [rng.getrandbits(64) for _ in range(500)]
    for _ in range(1500):
        base_point = rng.choice(points[:1] if rng.random() < 0.3 else points)
        points.append(
            base_point
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, radius + 1)))
        )
    points = sorted({point - 2**63 for point in points})
    fingerprints_df = spark.createDataFrame(
        [(point,) for point in points], "fingerprint bigint"
    )
    edges = link_fingerprints(fingerprints_df, radius, shard_size).collect()
    reference_edges = [
        pair for pair in combinations(points, 2) if hamming_distance(*pair) <= radius
    ]
    assert reference_components(points, edges) == reference_components(
        points, reference_edges
    )


def test_groups_match_brute_force(spark):
    rng = random.Random(4)
    originals = [generate_text(rng, 400) for _ in range(8)]
    near_duplicates = [
        mutate_text(rng, rng.choice(originals), rng.randrange(6)) for _ in range(80)
    ]
    docs = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            "ONE",
            "one\ttwo",
            generate_text(rng, 70_000),
            *near_duplicates,
        ]
    )
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in docs}
    groups = reference_components(
        fingerprints,
        [
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if hamming_distance(fingerprints[a], fingerprints[b]) <= 3
        ],
    )
    rows = group_near_duplicates(make_docs_df(spark, docs), shard_size=16).collect()
    assert len(set(groups.values())) < len(set(fingerprints.values()))
    assert sorted(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows
    ) == sorted(
        (doc_id, fingerprints[doc_id], groups[doc_id]) for doc_id in fingerprints
    )


def test_keeps_one_row_per_group_with_duplicate_ids_null_ids_and_column_collisions(
    spark,
):
    docs = [(5, "a b"), (5, "a b"), (5, "c d"), (9, None), (8, "")]
    docs += [(None, "A B"), (None, "e"), (None, "e"), (None, "f")]
    rows = drop_near_duplicates(
        with_passthrough_columns(make_docs_df(spark, docs), "fingerprint")
    ).collect()
    actual = sorted((row.text, row.doc_id) for row in rows)
    assert actual == [("", 8), ("a b", 5), ("c d", 5), ("e", None), ("f", None)]
    assert preserves_passthrough_columns(rows) and rows[0].fingerprint == "fingerprint"


@pytest.mark.parametrize("repeats", [1, 50])
def test_dedup_shuffles_texts_once_and_preaggregates_duplicate_rows(spark, repeats):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_final_plan(
            drop_near_duplicates(
                make_docs_df(spark, [(1, "a"), (2, "a"), *[(3, "b")] * repeats])
            )
        )
    assert "Exchange" not in plan[: plan.index("Join")], plan
    assert plan.count("Exchange hashpartitioning(identity") == 2, plan
    assert ("partial_first(row" in plan) == (repeats > 1), plan


def test_output_columns_overwrite_input_columns_with_same_name(spark):
    docs_df = with_passthrough_columns(
        make_docs_df(spark, [(2, "a"), (1, "a"), (None, "a"), (None, "b")]),
        "fingerprint",
        "component_id",
    )
    rows = group_near_duplicates(docs_df).collect()
    assert {(row.doc_id, row.component_id) for row in rows} == {
        (1, 1),
        (2, 1),
        (None, 1),
        (None, None),
    }
    assert preserves_passthrough_columns(rows)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_docs_df(spark, [])).collect() == []

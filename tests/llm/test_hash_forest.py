"""Tests for nearest neighbour search against a brute-force reference."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from carelens.llm.hash_forest import (
    ForestSearchConfig,
    HashForest,
    find_nearest_neighbours,
)
from tests.llm.corpus import with_passthrough_columns

SCHEMA = "vec_id bigint, embedding array<float>"


def generate_vectors(kind: str) -> np.ndarray:
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(4000, 32))
    if kind == "uneven lengths":
        vectors *= rng.lognormal(size=(4000, 1))
    if kind == "a third are copies":
        vectors[::3] = vectors[0]
    return vectors.astype(np.float32).astype(float)


@pytest.mark.parametrize(
    "kind", ["no structure", "uneven lengths", "a third are copies"]
)
def test_recall_scores_and_order(spark, kind):
    vectors = generate_vectors(kind)
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    rows_by_query = defaultdict(list)
    neighbours_df = find_nearest_neighbours(
        df, df.where("vec_id % 10 = 0"), shard_rows=2500, block_queries=300
    )
    for row in sorted(neighbours_df.collect()):
        rows_by_query[row.query_id].append(row)

    hits = 0
    for query_id in range(0, len(vectors), 10):
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        scores[query_id] = -np.inf
        ids = [row.vec_id for row in rows_by_query[query_id]]
        assert [row.rank for row in rows_by_query[query_id]] == list(range(1, 21))
        assert [row.score for row in rows_by_query[query_id]] == scores[ids].tolist()
        assert ids == sorted(set(ids), key=lambda vec_id: (-scores[vec_id], vec_id))
        hits += np.isin(np.argsort(-scores, kind="stable")[:20], ids).sum()
    assert hits / (20 * len(rows_by_query)) >= 0.9


def test_clustered_vectors_need_few_candidates():
    rng = np.random.default_rng(9)
    vectors = np.repeat(rng.normal(size=(200, 32)), 50, axis=0) + 0.2 * rng.normal(
        size=(10_000, 32)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    candidates = list(
        HashForest(vectors, trees=16, seed=0).candidates(vectors[::50], per_tree=21)
    )
    assert np.mean([len(indices) for indices in candidates]) < 500
    assert all(
        np.sum(indices // 50 == cluster) >= 45
        for cluster, indices in enumerate(candidates)
    )


@pytest.mark.parametrize(
    ("trees", "per_tree"), [(1, 1), (2, 5), (7, 40), (8, 299), (8, 1000)]
)
def test_candidates_match_bit_by_bit_prefix_search(trees, per_tree):
    vectors = generate_vectors("a third are copies")[:300]
    forest = HashForest(vectors, trees, seed=0)
    queries = vectors[:20]
    hashes = forest._hash(
        queries / np.abs(queries).max(axis=1, keepdims=True), np.zeros(len(queries))
    )
    for query_hashes, candidates in zip(
        hashes.T, forest.candidates(queries, per_tree), strict=True
    ):
        prefix_masks = (
            (forest._hashes ^ query_hashes[:, None]) <= 2**suffix_bits - 1
            for suffix_bits in range(65)
        )
        expected_mask = next(
            mask
            for mask in prefix_masks
            if 2 * np.sum(mask.sum(axis=1) >= min(per_tree, 300)) >= trees
        )
        assert candidates.tolist() == np.unique(forest._rows[expected_mask]).tolist()


def test_ranking_uses_double_precision(spark):
    rng = np.random.default_rng(10)
    vectors = rng.normal(size=16) + 1e-7 * rng.normal(size=(200, 16))
    df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), "vec_id bigint, embedding array<double>"
    )
    neighbours_df = find_nearest_neighbours(
        df, df.where("vec_id = 0"), ForestSearchConfig(trees=4, target_recall=1)
    )
    scores = np.cumsum(vectors[1:] * vectors[0], axis=1)[:, -1]
    assert [row.vec_id for row in sorted(neighbours_df.collect())] == (
        1 + np.argsort(-scores)[:20]
    ).tolist()


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, 5.0]),
        (2, [9.0, 0.0]),
        (4, [-1.0, 0.0]),
    ]
    df = spark.createDataFrame(
        [*valid_rows, (None, [1.0, 1.0]), (5, [1.0]), *enumerate(invalid_vectors, 10)],
        SCHEMA,
    )
    df = with_passthrough_columns(df, "score", "rank", "vector")
    actual = find_nearest_neighbours(
        df, df.where("vec_id NOT IN (2, 3, 4)"), ForestSearchConfig(trees=4)
    ).collect()
    assert sorted(actual) == [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)]


def test_empty_input_returns_no_rows(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert find_nearest_neighbours(df, df).collect() == []

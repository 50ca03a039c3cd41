"""Exact Hamming-distance self-join of 64-bit fingerprints using a vantage-point tree (Yianilos, SODA 1993).

Each node splits fingerprints by a threshold on their distance from its vantage point. By the triangle
inequality, a query farther than the search radius from that boundary has no match on the other side.
The top of the tree is fitted on a sample and partitions the fingerprints into shards. Each fingerprint
is indexed in one shard and also queries other shards that its search radius overlaps. Each task then
builds the rest of the tree over its own shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from carelens.llm.arrays import mix64
from carelens.llm.sampling import sample_by_hash
from carelens.session import shuffle_partitions

SHARD_SIZE = 2**18
MAX_SAMPLE = 2**20

_SAMPLE_PER_SHARD = 128
_MIN_SHARD_SIZE = 2**12
_VANTAGE_TRIALS = 8
_LEAF_SIZE = 64
_COMPARISON_BATCH_SIZE = 2**17
_QUERY_BATCH_SIZE = 2**19


class _SplitNode(NamedTuple):
    """An internal tree node. Fingerprints within Hamming distance `boundary` of `vantage` are inside."""

    vantage: np.uint64
    boundary: int

    def margins(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return each fingerprint's signed distance from the boundary, which is zero or negative inside."""
        return (
            np.bitwise_count(fingerprints ^ self.vantage).astype(np.int16)
            - self.boundary
        )


def link_fingerprints(
    fingerprints: DataFrame, radius: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return edges `a`, `b` with the same connected components as all pairs within Hamming distance `radius`.

    Every matching pair is found, but each task returns only a spanning forest of its pairs, so a dense
    cluster produces about as many edges as it has members.

    Args:
        fingerprints: Distinct values in a bigint column `fingerprint`. The input is scanned three times.
        shard_size: Approximate number of fingerprints indexed per task. At most `MAX_SAMPLE` are sampled
            to choose the shard boundaries, which does not affect the result.
    """
    spark = fingerprints.sparkSession
    total_rows = fingerprints.count()
    min_shards = min(
        2 * spark.sparkContext.defaultParallelism, total_rows // _MIN_SHARD_SIZE
    )
    num_shards = max(total_rows // shard_size + 1, min_shards)
    sample_size = min(_SAMPLE_PER_SHARD * (num_shards - 1), MAX_SAMPLE)
    sample = sample_by_hash(
        fingerprints, "fingerprint", sample_size, total_rows
    ).toArrow()
    tree = _fit_partition_tree(_to_uint64(sample["fingerprint"]), num_shards)

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _route_to_shards(tree, _to_uint64(batch["fingerprint"]), radius)

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members, queries in _iter_shard_batches(batches):
            yield _build_spanning_edges(members, queries, radius)

    routed_df = fingerprints.mapInArrow(
        route_batches, "shard bigint, visitor boolean, fingerprint bigint"
    )
    partitioned_df = routed_df.repartition(
        max(num_shards, shuffle_partitions(spark)), "shard"
    ).sortWithinPartitions("shard", "visitor")
    return partitioned_df.mapInArrow(search_shards, "a bigint, b bigint")


def _choose_split(points: np.ndarray) -> _SplitNode:
    """Return the most balanced split among a few vantage points. Points are distinct, so neither side is empty."""
    candidates = []
    for vantage in points[
        np.argsort(mix64(points[:: len(points) // 64 + 1]))[:_VANTAGE_TRIALS]
    ]:
        inside_counts = np.cumsum(np.bincount(np.bitwise_count(points ^ vantage)))[:-1]
        imbalance = np.abs(2 * inside_counts - len(points))
        candidates.append(
            (imbalance.min(), _SplitNode(vantage, int(imbalance.argmin())))
        )
    return min(candidates)[1]


def _fit_partition_tree(
    sample: np.ndarray, num_shards: int
) -> dict[int, tuple[_SplitNode, int]]:
    """Map each internal node id to its split and inside child id. The outside child has the next id; leaves are shards."""
    tree: dict[int, tuple[_SplitNode, int]] = {}
    stack = [(0, sample)]
    while stack:
        node, points = stack.pop()
        if len(points) > max(1.5 * len(sample) / num_shards, 1):
            split, child = tree[node] = _choose_split(points), 2 * len(tree) + 1
            is_inside = split.margins(points) <= 0
            stack += [(child, points[is_inside]), (child + 1, points[~is_inside])]
    return tree


def _route_to_shards(
    tree: dict[int, tuple[_SplitNode, int]], fingerprints: np.ndarray, radius: int
) -> Iterator[pa.RecordBatch]:
    """Route each fingerprint to its own shard, and a query-only copy (`visitor`) to others that may hold matches.

    A pair only needs to be compared once, so at the node that separates it only the inside point is replicated.
    """
    stack = [(0, fingerprints, np.zeros(len(fingerprints), bool))]
    while stack:
        node, points, is_query_only = stack.pop()
        if len(points) == 0:
            continue
        if node not in tree:
            shard_ids = np.full(len(points), node)
            yield pa.record_batch(
                {
                    "shard": shard_ids,
                    "visitor": is_query_only,
                    "fingerprint": points.view(np.int64),
                }
            )
            continue
        split, child = tree[node]
        margins = split.margins(points)
        inside_mask = margins <= np.where(is_query_only, radius, 0)
        outside_mask = margins > -radius
        stack.append((child, points[inside_mask], is_query_only[inside_mask]))
        stack.append(
            (
                child + 1,
                points[outside_mask],
                (is_query_only | (margins <= 0))[outside_mask],
            )
        )


def _iter_shard_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each shard's members with bounded batches of all its rows. Input must be sorted by shard, members first."""
    current_shard_id, members, queries = None, [], []
    for batch in batches:
        shard_ids = batch["shard"].to_numpy()
        points = _to_uint64(batch["fingerprint"])
        is_query_only = batch["visitor"].to_numpy(zero_copy_only=False)
        for shard_id in np.unique(shard_ids):
            in_shard = shard_ids == shard_id
            is_buffer_full = (
                is_query_only[in_shard].all()
                and sum(map(len, queries)) >= _QUERY_BATCH_SIZE
            )
            if queries and (shard_id != current_shard_id or is_buffer_full):
                yield np.concatenate(members), np.concatenate(queries)
                queries = []
            if shard_id != current_shard_id:
                current_shard_id, members = shard_id, []
            members.append(points[in_shard & ~is_query_only])
            queries.append(points[in_shard])
    if queries:
        yield np.concatenate(members), np.concatenate(queries)


def _build_spanning_edges(
    members: np.ndarray, queries: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Return an edge from each non-root fingerprint to the minimum fingerprint in its connected component."""
    nodes = np.union1d(members, queries)
    parents = np.arange(len(nodes))
    for left, right in _find_pairs_within_radius(members, queries, radius):
        _union_sets(
            parents, np.searchsorted(nodes, left), np.searchsorted(nodes, right)
        )
    non_roots = np.flatnonzero(parents != np.arange(len(nodes)))
    return pa.record_batch(
        {
            "a": nodes[non_roots].view(np.int64),
            "b": nodes[_find_roots(parents, non_roots)].view(np.int64),
        }
    )


def _find_pairs_within_radius(
    members: np.ndarray, queries: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Build the tree over `members` while traversing it with all queries, and yield the matches at each leaf."""
    stack = [(members, queries)]
    while stack:
        points, queries = stack.pop()
        if (
            len(points) > _LEAF_SIZE
            and len(points) * len(queries) > _COMPARISON_BATCH_SIZE
        ):
            split = _choose_split(points)
            is_inside = split.margins(points) <= 0
            margins = split.margins(queries)
            stack += [
                (points[is_inside], queries[margins <= radius]),
                (points[~is_inside], queries[margins > -radius]),
            ]
            continue
        batch_size = _COMPARISON_BATCH_SIZE // len(points) + 1
        for start in range(0, len(queries), batch_size):
            query_batch = queries[start : start + batch_size]
            matches = np.flatnonzero(
                np.bitwise_count(points[:, None] ^ query_batch) <= radius
            )
            if len(matches):
                yield points[matches // len(query_batch)], query_batch[
                    matches % len(query_batch)
                ]


def _union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of each pair in a union-find forest."""
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parents[nodes]
    while not np.array_equal(ancestors := parents[roots], roots):
        roots = parents[nodes] = ancestors
    return roots


def _to_uint64(fingerprints: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return fingerprints.to_numpy().view(np.uint64)

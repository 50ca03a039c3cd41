"""Approximate maximum inner product search with an LSH forest (Bawa, Condie and Ganesan, WWW 2005).

Each tree is a sorted array of 64-bit hashes, one bit per random hyperplane, so vectors with a common
prefix are adjacent. A query starts at its longest prefix match in any tree, then ascends all trees
synchronously until there are enough candidates, which are scored exactly.

Vectors are hash-partitioned by id into shards and queries into blocks, and each task searches one shard
for one block. Duplicate vectors are therefore distributed evenly, and no task holds more than one shard
and one block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import FloatType

from carelens.llm.arrays import concat_ranges
from carelens.llm.columns import column
from carelens.operators.numbering import top_per_group
from carelens.session import materialize, shuffle_partitions

SHARD_ROWS = 2**15
BLOCK_QUERIES = 2**13

_HASH_BITS = 64
_LOW_BIT_MASKS = np.array([2**count - 1 for count in range(_HASH_BITS + 1)], np.uint64)
_MIN_BLOCK_QUERIES = 2**10
_QUERY_BATCH_SIZE = 2**10
_ROW_BATCH_SIZE = 2**10


@dataclass(frozen=True)
class ForestSearchConfig:
    """Parameters for searching a shard.

    Attributes:
        k: Number of neighbours to return per query.
        trees: Number of trees. More trees reach the same recall with fewer candidates, but cost more to hash.
        target_recall: Each task widens its search until its sample queries reach this recall against
            brute force, so the number of candidates adapts to the difficulty of the data.
        trial_queries: Maximum number of queries sampled per task to measure recall.
    """

    k: int = 20
    trees: int = 128
    target_recall: float = 0.95
    trial_queries: int = 48
    seed: int = 0


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    config: ForestSearchConfig = ForestSearchConfig(),
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    shard_rows: int = SHARD_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return approximate nearest neighbours: `query_id`, 1-based `rank`, `vec_id` and exact inner product `score`.

    A query never matches a row with the same id or a vector of a different dimension. Ties are broken by
    the smaller id. If there are at most `k` candidates, all are returned. Rows are skipped if their id
    or vector is null, or the vector is zero or contains a null or non-finite value. Rows are deduplicated
    by id, keeping the lexicographically smallest vector. Other columns are ignored.
    """
    spark = vectors.sparkSession
    vectors, queries = (
        materialize(_prepare_vectors(df, id_column, vector_column))
        for df in (vectors, queries)
    )
    num_shards = vectors.count() // shard_rows + 1
    num_queries = queries.count()
    min_blocks = min(
        spark.sparkContext.defaultParallelism // num_shards,
        num_queries // _MIN_BLOCK_QUERIES,
    )
    num_blocks = max(num_queries // block_queries + 1, min_blocks)
    num_partitions = max(
        min(num_shards * num_blocks, 16 * shuffle_partitions(spark)),
        shuffle_partitions(spark),
    )

    def group_by_tile(df: DataFrame, shard: str, block: str) -> GroupedData:
        bucketed = df.selectExpr(
            f"{shard} AS shard",
            f"{block} AS block",
            "size(vector) AS width",
            "id",
            "vector",
        )
        return bucketed.repartition(num_partitions, "shard", "block", "width").groupBy(
            "shard", "block", "width"
        )

    vector_groups = group_by_tile(
        vectors,
        shard=_hash_bucket_expr(num_shards),
        block=_explode_buckets_expr(num_blocks),
    )
    query_groups = group_by_tile(
        queries,
        shard=_explode_buckets_expr(num_shards),
        block=_hash_bucket_expr(num_blocks),
    )
    candidates = vector_groups.cogroup(query_groups).applyInArrow(
        lambda left, right: _search_tile(config, left, right),
        "query_id bigint, vec_id bigint, score double",
    )
    ranked = top_per_group(
        candidates, "query_id", "score DESC, vec_id", config.k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


class HashForest:
    """An LSH forest index over the vectors of one shard.

    Vectors are augmented with an extra coordinate that equalises their norms, so a larger inner product
    means a smaller angle (Neyshabur and Srebro, ICML 2015).
    """

    def __init__(self, vectors: np.ndarray, trees: int, seed: int) -> None:
        shape = (trees, vectors.shape[1] + 1, _HASH_BITS)
        self._planes = np.random.default_rng(seed).standard_normal(shape, np.float32)
        scaled = vectors / np.abs(vectors).max()
        squared_norms = (scaled**2).sum(axis=1)
        self._hashes = self._hash(scaled, np.sqrt(squared_norms.max() - squared_norms))
        self._rows = np.stack(
            [np.argsort(tree).astype(np.int32) for tree in self._hashes]
        )
        self._hashes.sort(axis=1)

    def candidates(self, queries: np.ndarray, per_tree: int) -> Iterator[np.ndarray]:
        """Yield each query's candidate rows, using the longest prefix at which half the trees match `per_tree` rows.

        Unlike a threshold on the total count, this is robust to a few trees hitting a large group of duplicates.
        """
        trees, num_rows = self._rows.shape
        for offset in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = queries[offset : offset + _QUERY_BATCH_SIZE]
            hashes = self._hash(
                batch / np.abs(batch).max(axis=1, keepdims=True), np.zeros(len(batch))
            )
            starts, ends = self._climb(hashes, min(per_tree, num_rows))
            for start, end in zip(starts.T, ends.T):
                is_candidate = np.zeros(num_rows, bool)
                is_candidate[
                    self._rows.ravel()[
                        concat_ranges(num_rows * np.arange(trees) + start, end - start)
                    ]
                ] = True
                yield np.flatnonzero(is_candidate)

    def _hash(self, vectors: np.ndarray, extra_coordinate: np.ndarray) -> np.ndarray:
        augmented = np.column_stack([vectors, extra_coordinate]).astype(np.float32)
        hashes = np.empty((len(self._planes), len(augmented)), np.uint64)
        for tree, planes in enumerate(self._planes):
            hashes[tree] = np.packbits(augmented @ planes > 0).view(">u8")
        return hashes

    def _climb(
        self, hashes: np.ndarray, per_tree: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's index range in each tree, widened synchronously from its longest prefix match."""
        starts = np.stack(
            [
                np.searchsorted(tree, query_hashes)
                for tree, query_hashes in zip(self._hashes, hashes)
            ]
        )
        ends = starts.copy()
        active = np.arange(hashes.shape[1])
        while len(active):
            suffix_mask = self._next_level(
                hashes[:, active], starts[:, active], ends[:, active], per_tree
            )
            for i, (tree, query_hashes) in enumerate(
                zip(self._hashes, hashes[:, active])
            ):
                starts[i, active] = np.searchsorted(tree, query_hashes & ~suffix_mask)
                ends[i, active] = np.searchsorted(
                    tree, query_hashes | suffix_mask, "right"
                )
            num_satisfied = (ends[:, active] - starts[:, active] >= per_tree).sum(
                axis=0
            )
            active = active[2 * num_satisfied < len(hashes)]
        return starts, ends

    def _next_level(
        self, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, per_tree: int
    ) -> np.ndarray:
        """Return each query's suffix mask for the longest prefix at which half the trees could match `per_tree` rows.

        At least half of the rows a tree still needs must come from one side of its current range. The
        hashes at that distance therefore determine how many levels can safely be skipped.
        """
        deficit = per_tree - (ends - starts)
        last = self._hashes.shape[1] - 1
        distance = (deficit + 1) // 2
        mismatch = np.where(deficit > 0, _LOW_BIT_MASKS[-1], _LOW_BIT_MASKS[0])
        for probe in (starts - distance, ends - 1 + distance):
            diff_bits = (
                np.take_along_axis(self._hashes, probe.clip(0, last), axis=1) ^ hashes
            )
            np.minimum(
                mismatch, diff_bits, out=mismatch, where=(probe >= 0) & (probe <= last)
            )
        median_index = (len(hashes) - 1) // 2
        return _LOW_BIT_MASKS[
            np.searchsorted(
                _LOW_BIT_MASKS,
                np.partition(mismatch, median_index, axis=0)[median_index],
            )
        ]


class _Shard:
    """A shard's vectors, sorted by id, and their LSH forest index."""

    def __init__(self, vector_table: pa.Table, config: ForestSearchConfig) -> None:
        self._ids, self._vectors = _extract_ids_and_vectors(vector_table)
        self._forest = HashForest(self._vectors, config.trees, config.seed)
        self._search = config
        self._rounded = _rounded(self._vectors)

    def nearest(
        self, ids: np.ndarray, queries: np.ndarray, per_tree: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each query's top `k` ids and scores, retrying with a wider search if fewer are found."""
        results = list(
            map(self._best, ids, queries, self._forest.candidates(queries, per_tree))
        )
        k = self._search.k
        incomplete = [
            i for i, (neighbours, _) in enumerate(results) if len(neighbours) < k
        ]
        if incomplete and per_tree <= k:
            for i, retry_result in zip(
                incomplete, self.nearest(ids[incomplete], queries[incomplete], k + 1)
            ):
                results[i] = retry_result
        return results

    def calibrate(self, ids: np.ndarray, queries: np.ndarray) -> int:
        """Return the rows per tree needed to reach the target recall on an evenly spaced sample of queries."""
        sample = slice(None, None, -(-len(ids) // self._search.trial_queries))
        ids, queries, all_rows = ids[sample], queries[sample], np.arange(len(self._ids))
        ground_truth = [
            self._best(query_id, query, all_rows)[0]
            for query_id, query in zip(ids, queries)
        ]
        min_hits = self._search.target_recall * sum(map(len, ground_truth))
        per_tree = 2
        while per_tree < len(all_rows):
            results = self.nearest(ids, queries, per_tree)
            if (
                sum(
                    np.isin(exact, approx).sum()
                    for exact, (approx, _) in zip(ground_truth, results)
                )
                >= min_hits
            ):
                break
            per_tree *= 2
        return per_tree

    def _best(
        self, query_id: int, query: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = rows[self._ids[rows] != query_id]
        k = self._search.k
        if len(rows) > k:
            rows = self._contenders(_rounded(query), rows)
        # Sum left to right so that scores are bit-identical across machines and match SQL.
        scores = np.cumsum(self._vectors[rows] * query, axis=1)[:, -1]
        top_k = np.argsort(-scores, kind="stable")[:k]
        return self._ids[rows[top_k]], scores[top_k]

    def _contenders(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the candidates that could be in the top `k`, allowing for worst-case float32 rounding error."""
        batches = (
            rows[start : start + _ROW_BATCH_SIZE]
            for start in range(0, len(rows), _ROW_BATCH_SIZE)
        )
        approx_scores = np.concatenate(
            [self._rounded.take(batch, axis=0) @ query for batch in batches]
        )
        error_bound = (len(query) + 2) * np.finfo(np.float32).eps * np.abs(query).sum()
        return rows[
            approx_scores
            >= np.partition(approx_scores, -self._search.k)[-self._search.k]
            - 2 * error_bound
        ]


def _rounded(values: np.ndarray) -> np.ndarray:
    """Scale the values into [-1, 1] by their maximum absolute value and cast to float32."""
    return (values / np.abs(values).max()).astype(np.float32)


def _search_tile(
    config: ForestSearchConfig, vector_table: pa.Table, query_table: pa.Table
) -> pa.Table:
    if vector_table.num_rows == 0 or query_table.num_rows == 0:
        return pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        ).empty_table()
    shard, (ids, queries) = _Shard(vector_table, config), _extract_ids_and_vectors(
        query_table
    )
    neighbours, scores = zip(
        *shard.nearest(ids, queries, shard.calibrate(ids, queries))
    )
    query_ids = np.repeat(ids, list(map(len, neighbours)))
    return pa.table(
        {
            "query_id": query_ids,
            "vec_id": np.concatenate(neighbours),
            "score": np.concatenate(scores),
        }
    )


def _extract_ids_and_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.sort_by("id")
    values = table["vector"].combine_chunks().flatten().to_numpy()
    return table["id"].to_numpy(), values.astype(np.float64).reshape(table.num_rows, -1)


def _hash_bucket_expr(num_buckets: int) -> str:
    return f"CAST(pmod(xxhash64(id), {num_buckets}) AS int)"


def _explode_buckets_expr(num_buckets: int) -> str:
    return f"explode(sequence(0, {num_buckets - 1}))"


def _prepare_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    df = df.select(
        column(id_column).cast("bigint").alias("id"),
        column(vector_column).alias("vector"),
    )
    if df.schema["vector"].dataType.elementType != FloatType():
        df = df.withColumn("vector", col("vector").cast("array<double>"))
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid_df = df.where(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )
    return valid_df.groupBy("id").agg(F.min("vector").alias("vector"))

"""Consecutive row numbering without shuffling a whole table or group into a single partition.

Rows are split into ordered buckets and numbered within each. Adding the row count of all preceding
buckets gives the global row number. The bucket count depends on the session's shuffle partition
count, not on the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import count, expr, row_number, spark_partition_id

from carelens.session import materialize, shuffle_partitions

_BUCKETS_PER_PARTITION = 8


def number_rows(
    df: DataFrame, unique_id: str, output_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive numbers from `after` + 1 as `output_col`. Numbering is deterministic for a given set of ids."""
    bucketed = _with_hash_buckets(df, unique_id, seed=0)
    return bucketed.select(
        _position(bucketed, ["_hash", unique_id], after).alias(output_col), *df.columns
    )


def rank_rows(df: DataFrame, order_by: Sequence[Column], rank_col: str) -> DataFrame:
    """Add each row's 1-based global rank as `rank_col`. `order_by` must not produce ties."""
    # Range boundaries are resampled on every evaluation, so materialize to keep the buckets stable.
    bucketed = materialize(
        df.repartitionByRange(*order_by).withColumn("_bucket", spark_partition_id())
    )
    return bucketed.select(*df.columns, _position(bucketed, order_by).alias(rank_col))


def top_per_group(
    df: DataFrame, group_col: str, order_by: str, limit: int, rank_col: str
) -> DataFrame:
    """Return the first `limit` rows per group by the SQL ordering `order_by`, with their rank in `rank_col`.

    Spark also applies the rank limit before the shuffle, so each task emits at most `limit` rows per group.
    """
    ranked = df.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {group_col} ORDER BY {order_by}) AS {rank_col}",
    )
    return ranked.where(f"{rank_col} <= {limit}")


def stratified_sample(
    df: DataFrame, strata: Sequence[str], unique_id: str, one_in: int, seed: int
) -> DataFrame:
    """Sample exactly ceil(n / `one_in`) of each stratum's n rows, and add their `sample_weight`.

    Rows with the smallest hashes of seed and id are selected, so the result is independent of row
    order and partitioning. Buckets beyond a stratum's quota are pruned before their rows are numbered.
    """
    bucketed = _with_hash_buckets(df, unique_id, seed)
    stratum_window = f"PARTITION BY {', '.join(strata)}"
    candidate_buckets = (
        bucketed.groupBy(*strata, "_bucket")
        .agg(count("*").alias("_size"))
        .selectExpr(
            "*",
            f"sum(_size) OVER ({stratum_window} ORDER BY _bucket) - _size AS _before",
            f"sum(_size) OVER ({stratum_window}) AS _total",
        )
        .selectExpr("*", f"(_total + {one_in - 1}) div {one_in} AS _quota")
        .where("_before < _quota")
    )
    position_sql = f"_before + row_number() OVER ({stratum_window}, _bucket ORDER BY _hash, {unique_id})"
    return (
        bucketed.join(candidate_buckets, [*strata, "_bucket"])
        .selectExpr("*", f"{position_sql} AS _position")
        .where("_position <= _quota")
        .selectExpr(*df.columns, "_total / _quota AS sample_weight")
    )


def _with_hash_buckets(df: DataFrame, unique_id: str, seed: int) -> DataFrame:
    """Add `_hash` and its leading bits as `_bucket`, so the global order is independent of the bucket count."""
    bucket_bits = (
        _BUCKETS_PER_PARTITION * shuffle_partitions(df.sparkSession) - 1
    ).bit_length()
    id_hash = f"shiftrightunsigned(xxhash64({seed}L, {unique_id}), 1)"
    return df.selectExpr(
        "*",
        f"{id_hash} AS _hash",
        f"CAST(shiftright({id_hash}, {63 - bucket_bits}) AS int) AS _bucket",
    )


def _position(
    bucketed: DataFrame, order_by: Sequence[Column | str], after: int = 0
) -> Column:
    """Return a column of global row numbers. Triggers a Spark job that collects one count per bucket."""
    bucket_sizes = dict(bucketed.groupBy("_bucket").count().collect())
    bucket_offsets = accumulate(
        (bucket_sizes.get(bucket, 0) for bucket in range(max(bucket_sizes, default=0))),
        initial=after,
    )
    # A single string literal is much cheaper to plan than thousands of separate literals.
    offset = expr(
        f"CAST(split('{','.join(map(str, bucket_offsets))}', ',') AS array<bigint>)[_bucket]"
    )
    return offset + row_number().over(Window.partitionBy("_bucket").orderBy(*order_by))

"""Salting of content hashes to prevent partition skew from heavily duplicated rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id, xxhash64

from carelens.session import materialize


def add_salted_row_hash(
    df: DataFrame, weight: Column, limit: int
) -> tuple[DataFrame, int]:
    """Salt `row_hash` if it is skewed, and return the rows and their total weight.

    Duplicate rows share a hash, so grouping by it would send them all to one task. If the extra copies of
    any hash weigh more than `limit`, every hash is salted with its row's position. Positions can change
    between evaluations, so the salted rows are materialized. Otherwise the rows are returned unchanged.
    """
    hash_weights_df = df.groupBy("row_hash").agg(
        F.sum(weight).alias("weight"), F.max(weight).alias("single")
    )
    total_weight, max_duplicate_weight = hash_weights_df.selectExpr(
        "coalesce(sum(weight), 0)", "coalesce(max(weight - single), 0)"
    ).first()
    if max_duplicate_weight > limit:
        df = materialize(
            df.withColumn(
                "row_hash", xxhash64("row_hash", monotonically_increasing_id())
            )
        )
    return df, total_weight

"""Broadcast and partitioning decisions based on size estimates, without executing the DataFrame."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from carelens.session import shuffle_partitions

# Sorting and aggregating this many narrow rows takes a few hundred MB per task.
ROWS_PER_TASK = 500_000

_MIN_BYTES_PER_TASK = 2**18
_BYTES_PER_ROW_GROUP = 2**27


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for `df`, which is derived from its input file sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether `rows` are within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def get_shuffle_task_count(spark: SparkSession, row_count: float) -> int | None:
    """Return the task count needed to stay within `ROWS_PER_TASK`, or None if the session defaults suffice.

    Default shuffles have a fixed partition limit and are coalesced by compressed size, a poor proxy for memory use.
    """
    num_tasks = math.ceil(row_count / ROWS_PER_TASK)
    return (
        num_tasks
        if num_tasks
        > min(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
        else None
    )


def repartition_by_keys(
    df: DataFrame, num_partitions: int | None, *keys: str
) -> DataFrame:
    """Repartition by `keys` to size the shuffle that a downstream step needs. Without a count, leave it to Spark."""
    return df.repartition(num_partitions, *keys) if num_partitions else df


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition an input that has too few row groups to use all cores. Call before expensive per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    num_tasks = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    needs_repartition = (
        num_tasks > 1 + size_bytes // _BYTES_PER_ROW_GROUP
        and num_tasks > len(df.inputFiles())
    )
    return df.repartition(num_tasks) if needs_repartition else df

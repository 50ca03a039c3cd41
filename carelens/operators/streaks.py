"""Streak detection (gaps and islands) for sequences that may be too long for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from carelens.functions import named_exprs
from carelens.operators.sizes import repartition_by_keys


def find_streaks(
    events_df: DataFrame,
    group_key: str,
    min_length: int,
    num_partitions: int | None = None,
) -> DataFrame:
    """Find each group's maximal streaks of at least `min_length` hits, ordering events by `second` and `event_id`.

    `events_df` has the `group_key` column, `event_id`, `second` and `is_hit`. The result has one row
    per streak: the `group_key` column, `first_id`, `first_second`, `last_second`, `length`, and
    `is_open`, which is true if no event follows the streak.

    Events are range-partitioned about evenly, so a large group spans many partitions. Streaks are first
    found within each partition. Those with a miss on both sides are final, which leaves at most two
    segments per partition to merge across the group. A task holds about one partition in memory, so
    `num_partitions` should scale with the event count; by default Spark chooses it.
    """
    keys = (group_key, "second", "event_id")
    ranged_df = (
        events_df.repartitionByRange(num_partitions, *keys)
        if num_partitions
        else events_df.repartitionByRange(*keys)
    )
    event_segments_df = ranged_df.selectExpr(
        "*",
        "spark_partition_id() AS block",
        "NOT is_hit AS follows_miss",
        "CAST(is_hit AS bigint) AS length",
        "IF(is_hit, event_id, NULL) AS first_id",
        "IF(is_hit, second, NULL) AS first_second",
        "IF(is_hit, second, NULL) AS last_second",
    )
    segments_df = (
        _merge_streak_segments(
            event_segments_df, [group_key, "block"], "second, event_id", num_partitions
        )
        .withColumnRenamed("run", "piece")
        .selectExpr("*", "follows_miss AND NOT reaches_end AS is_settled")
        .where(f"NOT is_settled OR length >= {min_length}")
        .selectExpr("*", "IF(is_settled, first_id, NULL) AS settled_id")
    )
    streaks_df = _merge_streak_segments(
        segments_df, [group_key, "settled_id"], "block, piece", num_partitions
    )
    return streaks_df.where(f"length >= {min_length}").selectExpr(
        group_key,
        "first_id",
        "first_second",
        "last_second",
        "length",
        "reaches_end AND settled_id IS NULL AS is_open",
    )


def _merge_streak_segments(
    df: DataFrame, keys: Sequence[str], order_by: str, num_partitions: int | None
) -> DataFrame:
    """Merge consecutive segments with the same `keys` unless a miss separates them."""
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {order_by}"
    numbered_df = repartition_by_keys(df, num_partitions, *keys).selectExpr(
        "*",
        f"count_if(follows_miss) OVER ({window} ROWS UNBOUNDED PRECEDING) AS run",
        f"row_number() OVER ({window}) AS position",
        f"lead(length) OVER ({window}) IS NULL AS is_last",
    )
    return numbered_df.groupBy(*keys, "run").agg(
        *named_exprs(
            follows_miss="max(follows_miss)",
            length="sum(length)",
            first_id="min_by(first_id, IF(length > 0, position, NULL))",
            first_second="min(first_second)",
            last_second="max(last_second)",
            reaches_end="max(is_last)",
        )
    )

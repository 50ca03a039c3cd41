"""Sweep-line operators that find interval overlaps, peak concurrency and gaps without pairwise joins.

Every operator takes half-open intervals [`opens`, `closes`) in seconds. Equal times are aggregated
before any window function, so window size depends on the distinct times rather than the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from carelens.functions import named_exprs
from carelens.functions.dates import SECONDS_PER_DAY


def count_overlaps(intervals: DataFrame, group_col: str) -> DataFrame:
    """For each distinct (group, opens, closes), return the `overlap_count` of other intervals in its group.

    The count is the number of intervals that start before this one ends, minus those that have
    ended by its start, minus one for itself. Both running counts are computed per day and offset by
    the group's totals from prior days, so intervals may be of any length.
    """
    interval_counts = intervals.groupBy(group_col, "opens", "closes").count()
    endpoints = interval_counts.selectExpr(
        "*", "stack(2, opens, count, 0L, closes, 0L, count) AS (second, opened, closed)"
    ).selectExpr("*", f"second div {SECONDS_PER_DAY} AS day")

    # Sort ends before starts within the same second so back-to-back intervals do not overlap.
    intraday_window = f"OVER (PARTITION BY {group_col}, day ORDER BY second, opened ROWS UNBOUNDED PRECEDING)"
    running_counts = endpoints.selectExpr(
        "*",
        f"sum(opened) {intraday_window} AS opened_today",
        f"sum(closed) {intraday_window} AS closed_today",
    )

    cross_day_window = f"OVER (PARTITION BY {group_col} ORDER BY day)"
    day_offsets = (
        endpoints.groupBy(group_col, "day")
        .agg(*named_exprs(opened="sum(opened)", closed="sum(closed)"))
        .selectExpr(
            group_col,
            "day",
            f"sum(opened) {cross_day_window} - opened AS opened_earlier",
            f"sum(closed) {cross_day_window} - closed AS closed_earlier",
        )
    )
    signed_count_sql = "IF(closed > 0, opened_earlier + opened_today, -(closed_earlier + closed_today))"
    by_interval = running_counts.join(day_offsets, [group_col, "day"]).groupBy(
        group_col, "opens", "closes"
    )
    return by_interval.agg(*named_exprs(overlap_count=f"sum({signed_count_sql}) - 1"))


def compute_peak_concurrency(
    intervals: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return each group's `interval_count`, maximum concurrency (`peak_count`) and earliest `peak_second`.

    Times are seconds since midnight of the group's day. No interval starts after that day, so later
    end times cannot affect the peak and are clamped to the end of the day.
    """
    endpoints = intervals.selectExpr(
        *group_cols,
        f"stack(2, opens, 1, least(closes, {SECONDS_PER_DAY}), -1) AS (second, step)",
    )
    deltas = endpoints.groupBy(*group_cols, "second").agg(
        *named_exprs(step="sum(step)", opened="count_if(step > 0)")
    )
    concurrency = deltas.selectExpr(
        "*",
        f"sum(step) OVER (PARTITION BY {', '.join(group_cols)} ORDER BY second) AS load",
    )
    return concurrency.groupBy(*group_cols).agg(
        *named_exprs(
            interval_count="sum(opened)",
            peak_count="max(load)",
            peak_second="max_by(second, struct(load, -second))",
        )
    )


def with_gaps(intervals: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add `gap_seconds`, the uncovered time just before each interval. Expects one row per group and `opens`."""
    preceding_window = f"PARTITION BY {', '.join(group_cols)} ORDER BY opens ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return intervals.selectExpr(
        "*",
        f"greatest(opens - max(closes) OVER ({preceding_window}), 0) AS gap_seconds",
    )

"""Exact percentiles for low-cardinality values, such as wait times in days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def cumulative_histogram(
    df: DataFrame, group_columns: Sequence[str], value_column: str
) -> DataFrame:
    """Return one row per group and distinct value, with its `count`, `at_or_below` and the group's `total`.

    Aggregating first limits each window partition to the group's distinct values, regardless of its row count.
    """
    return accumulate_counts(
        df.groupBy(*group_columns, value_column).count(), group_columns, value_column
    )


def accumulate_counts(
    histogram_df: DataFrame, group_columns: Sequence[str], value_column: str
) -> DataFrame:
    """Add the cumulative count `at_or_below` and the group `total` to a histogram with a `count` per group and value."""
    partition_clause = f"PARTITION BY {', '.join(group_columns)}"
    return histogram_df.selectExpr(
        "*",
        f"sum(count) OVER ({partition_clause} ORDER BY {value_column}) AS at_or_below",
        f"sum(count) OVER ({partition_clause}) AS total",
    )


def percentile_sql(value_column: str, percent: int) -> str:
    """Return a SQL aggregate for the nearest-rank percentile of a cumulative histogram."""
    return f"min(IF(100 * at_or_below >= {percent} * total, {value_column}, NULL))"

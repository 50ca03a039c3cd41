"""No-shows by weekday and two-hour bucket. Night hours are clamped to the first or last bucket."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions import named_exprs
from carelens.functions.bands import HOUR_BUCKETS
from carelens.functions.dates import DAY_NAMES, label_at
from carelens.functions.measures import NO_SHOW_MEASURES, measure_columns
from carelens.functions.ratios import percent_label
from carelens.operators.numbering import top_per_group
from carelens.plans.calendar import DEFAULT_AS_OF
from carelens.plans.visits import START_HOUR, get_detail_visits
from carelens.sources.extract import read_inputs

_CELL_KEYS = ("day_name", "hour_bucket")


def aggregate_heatmap_cells(visits: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate no-show counts and rate per group and cell. `day_index` and `bucket_index` give the display order."""
    index_cols = named_exprs(
        day_index="weekday(appointment_date)",
        bucket_index=HOUR_BUCKETS.index(START_HOUR),
    )
    label_cols = named_exprs(
        day_name=label_at("day_index", DAY_NAMES),
        hour_bucket=label_at("bucket_index", HOUR_BUCKETS.labels),
    )
    return (
        visits.groupBy(*group_cols, *index_cols)
        .agg(*measure_columns(*NO_SHOW_MEASURES))
        .select("*", *label_cols)
    )


def no_show_heatmap(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the no-show rate and its display label for each weekday and hour bucket that has appointments."""
    cells = aggregate_heatmap_cells(
        get_detail_visits(read_inputs(spark, source_dir), as_of)
    )
    label_expr = percent_label("no_show_count", "appt_count", places=0)
    return cells.selectExpr(
        *_CELL_KEYS, *NO_SHOW_MEASURES, f"{label_expr} AS rate_label"
    )


def heatmap_matrix(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Pivot the heatmap to one row per weekday (Monday = 1) and one column per hour bucket. Empty cells are null."""
    return (
        aggregate_heatmap_cells(
            get_detail_visits(read_inputs(spark, source_dir), as_of)
        )
        .groupBy("day_name", *named_exprs(sort_position="day_index + 1"))
        .pivot("hour_bucket", list(HOUR_BUCKETS.labels))
        .agg(F.max("no_show_rate"))
        .withColumnsRenamed(
            {label: f"rate_{label.replace('-', '_')}" for label in HOUR_BUCKETS.labels}
        )
    )


def heatmap_cell_share(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each hour bucket's share of its weekday's appointments, regardless of status."""
    return (
        aggregate_heatmap_cells(
            get_detail_visits(read_inputs(spark, source_dir), as_of)
        )
        .selectExpr(
            *_CELL_KEYS,
            "appt_count",
            "sum(appt_count) OVER (PARTITION BY day_name) AS day_count",
        )
        .selectExpr("*", "appt_count / day_count AS cell_share")
    )


def clinic_no_show_hotspots(
    spark: SparkSession,
    source_dir: str,
    as_of: date = DEFAULT_AS_OF,
    top: int = 3,
    min_appointments: int = 10,
) -> DataFrame:
    """Return each clinic's top cells by no-show rate, among those with a no-show and at least `min_appointments`."""
    cells = aggregate_heatmap_cells(
        get_detail_visits(read_inputs(spark, source_dir), as_of), "clinic_id"
    )
    eligible = cells.where(f"appt_count >= {min_appointments} AND no_show_count > 0")
    order_by = "no_show_rate DESC, appt_count DESC, day_index, bucket_index"
    ranked = top_per_group(eligible, "clinic_id", order_by, top, "rate_rank")
    return ranked.selectExpr("clinic_id", "rate_rank", *_CELL_KEYS, *NO_SHOW_MEASURES)

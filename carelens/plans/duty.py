"""Provider shifts and booked slots as spans on a shared timeline, split into non-overlapping segments per week.

A span is the half-open interval [`opens`, `closes`) in microseconds of wall-clock time. Overlaps are resolved
with a sweep line (running counts of starts and ends per provider and week) rather than a pairwise join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelens.functions import named_exprs
from carelens.functions.dates import (
    SECONDS_PER_DAY,
    MICROS_PER_SECOND,
    timeline_micro,
    timeline_second,
)
from carelens.plans.visits import IS_SLOT, current_visits
from carelens.schemas import APPOINTMENTS, PROVIDER_ROSTERS
from carelens.sources.extract import read_source

MINUTE = f"{60 * MICROS_PER_SECOND}L"
HOUR = f"(60 * {MINUTE})"
DAY = f"{SECONDS_PER_DAY * MICROS_PER_SECOND}L"
WEEK = f"(7 * {DAY})"
BOOKED_MINUTES = ("booked_mins", "delivered_mins", "no_show_mins")
IS_FREE = "on_duty AND NOT is_booked"


def read_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read shifts with a positive duration as spans with their provider and clinic ids."""
    span_columns = named_exprs(
        is_shift="true",
        opens=timeline_micro("opens_at"),
        closes=timeline_micro("closes_at"),
    )
    shifts_df = read_source(spark, source_dir, PROVIDER_ROSTERS).where(
        "closes_at > opens_at"
    )
    return shifts_df.select("provider_id", "clinic_id", *span_columns)


def read_slots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read appointments that occupy a time slot as spans with their ids and `BOOKED_MINUTES` columns."""
    start = (
        f"{timeline_second('appointment_date', 'start_second')} * {MICROS_PER_SECOND}"
    )
    span_columns = named_exprs(
        is_shift="false",
        opens=start,
        closes=f"{start} + duration_mins * {MINUTE}",
        booked_mins="duration_mins",
        delivered_mins="IF(is_completed, duration_mins, 0)",
        no_show_mins="IF(is_no_show, duration_mins, 0)",
    )
    slots_df = current_visits(read_source(spark, source_dir, APPOINTMENTS)).where(
        IS_SLOT
    )
    return slots_df.select("appointment_id", "provider_id", "clinic_id", *span_columns)


def read_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the union of slots and shifts, distinguished by `is_shift`."""
    return read_slots(spark, source_dir).unionByName(
        read_shifts(spark, source_dir), allowMissingColumns=True
    )


def build_weekly_span_events(spans_df: DataFrame) -> DataFrame:
    """Emit a start event (`step` 1) and an end event (`step` -1) per span and `week`, with `moment` clipped to the week."""
    weeks_expr = f"explode(sequence({_week_start_sql('opens')}, {_week_start_sql('closes - 1')}, {WEEK})) AS week"
    events_expr = f"stack(2, greatest(opens, week), 1, least(closes, week + {WEEK}), -1) AS (moment, step)"
    return spans_df.selectExpr("*", weeks_expr).selectExpr("*", events_expr)


def split_into_segments(spans_df: DataFrame) -> DataFrame:
    """Split each provider's weeks at every span boundary, and flag the segments with `on_duty` and `is_booked`.

    All of a slot's minutes are attributed to its first segment. A week's last segment has a null `closes`.
    """
    minute_aggs = {
        name: f"sum(IF(moment = opens AND NOT is_shift, {name}, 0))"
        for name in BOOKED_MINUTES
    }
    delta_aggs = named_exprs(
        shifts="sum(IF(is_shift, step, 0))",
        slots="sum(IF(is_shift, 0, step))",
        **minute_aggs,
    )
    boundaries_df = (
        build_weekly_span_events(spans_df)
        .groupBy("provider_id", "week", "moment")
        .agg(*delta_aggs)
    )
    week_window = "OVER (PARTITION BY provider_id, week ORDER BY moment)"
    segment_columns = named_exprs(
        opens="moment",
        closes=f"lead(moment) {week_window}",
        on_duty=f"sum(shifts) {week_window} > 0",
        is_booked=f"sum(slots) {week_window} > 0",
    )
    return boundaries_df.select(
        "provider_id", "week", *segment_columns, *BOOKED_MINUTES
    )


def minutes_where_sql(condition: str) -> str:
    """Return a SQL aggregate for the total duration, in whole minutes, of segments matching `condition`."""
    return f"sum(IF({condition}, closes - opens, 0)) div {MINUTE}"


def _week_start_sql(time_expr: str) -> str:
    """Return SQL that truncates a time to the start of its week (Monday). The epoch is a Thursday."""
    return f"{time_expr} - pmod({time_expr} + 3 * {DAY}, {WEEK})"

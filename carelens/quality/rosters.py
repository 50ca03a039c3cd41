"""Roster audits: bookings outside a provider's shifts, and overlapping shifts at different clinics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carelens.functions import named_exprs
from carelens.functions.dates import date_literal, timeline_timestamp
from carelens.operators.lookups import join_lookup
from carelens.plans.calendar import DEFAULT_AS_OF
from carelens.plans.duty import (
    DAY,
    MINUTE,
    read_shifts,
    read_slots,
    split_into_segments,
    build_weekly_span_events,
)
from carelens.session import materialize


def off_roster_bookings(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return bookings that fall partly or entirely outside their provider's shifts, regardless of clinic.

    Bookings after `as_of` need a shift or rescheduling. Earlier ones indicate overtime or roster gaps.
    Canceled and rescheduled visits are excluded. `uncovered_mins` is rounded up, so it is never 0.

    Covered time is the cumulative on-duty time at a booking's end minus that at its start,
    which avoids a range join between bookings and shifts.
    """
    slots = materialize(read_slots(spark, source_dir))
    spans = slots.unionByName(read_shifts(spark, source_dir), allowMissingColumns=True)
    window = "OVER (PARTITION BY provider_id, week ORDER BY opens ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    duty_exprs = named_exprs(
        moment="opens",
        duty_before=f"coalesce(sum(IF(on_duty, closes - opens, 0)) {window}, 0)",
    )
    cumulative_duty = split_into_segments(spans).select(
        "provider_id", "week", *duty_exprs
    )
    endpoints = join_lookup(
        build_weekly_span_events(slots),
        cumulative_duty,
        ["provider_id", "week", "moment"],
    )
    bookings = endpoints.groupBy(
        "appointment_id", "provider_id", "clinic_id", "opens", "booked_mins"
    ).agg(*named_exprs(covered="-sum(step * duty_before)"))
    starts_at = timeline_timestamp("opens", "MICROSECOND")
    output_exprs = named_exprs(
        starts_at=starts_at,
        duration_mins="booked_mins",
        uncovered_mins=f"int(booked_mins - covered div {MINUTE})",
        is_wholly_uncovered="covered = 0",
        is_upcoming=f"CAST({starts_at} AS date) > {date_literal(as_of)}",
    )
    return bookings.select(
        "appointment_id", "provider_id", "clinic_id", *output_exprs
    ).where("uncovered_mins > 0")


def roster_clinic_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the weeks (starting Monday) in which a provider is rostered at multiple clinics at once.

    Each row has the overlap in whole minutes, the first conflict's start, and the peak concurrent clinic count.
    Duplicate or overlapping shifts at the same clinic are not conflicts, nor are back-to-back shifts.
    """
    events = build_weekly_span_events(read_shifts(spark, source_dir)).groupBy(
        "provider_id", "week", "clinic_id", "moment"
    )
    active_shifts = (
        "sum(step) OVER (PARTITION BY provider_id, week, clinic_id ORDER BY moment)"
    )
    clinic_deltas = events.agg(*named_exprs(step="sum(step)")).selectExpr(
        "*", f"int({active_shifts} > 0) - int({active_shifts} - step > 0) AS arrives"
    )
    window = "OVER (PARTITION BY provider_id, week ORDER BY moment)"
    segment_exprs = named_exprs(
        opens="moment",
        closes=f"lead(moment) {window}",
        clinics=f"sum(arrives) {window}",
    )
    net_deltas = clinic_deltas.groupBy("provider_id", "week", "moment").agg(
        *named_exprs(arrives="sum(arrives)")
    )
    conflicts = net_deltas.select("provider_id", "week", *segment_exprs).where(
        "clinics > 1"
    )
    weekly_conflicts = conflicts.groupBy("provider_id", "week").agg(
        *named_exprs(
            conflict_mins=f"sum(closes - opens) div {MINUTE}",
            first_conflict_at=timeline_timestamp("min(opens)", "MICROSECOND"),
            peak_clinics="max(clinics)",
        )
    )
    week_start = f"date_from_unix_date(week div {DAY}) AS week_start"
    return weekly_conflicts.selectExpr(
        "provider_id", week_start, "* EXCEPT (provider_id, week)"
    )

"""Schedule utilization analysis.

A slot is an appointment with a positive duration that was not canceled or rescheduled. Slots are
half-open intervals in wall-clock time and may span midnight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelens.functions import named_exprs
from carelens.functions.bands import NOTICE_BANDS
from carelens.functions.dates import clock_text, timeline_second, timeline_timestamp
from carelens.functions.ratios import ratio
from carelens.operators.intervals import (
    compute_peak_concurrency,
    count_overlaps,
    with_gaps,
)
from carelens.operators.lookups import join_lookup
from carelens.plans.visits import (
    IS_SLOT,
    compact_versions,
    current_visits,
    shared_visits,
)
from carelens.schemas import APPOINTMENT_TYPES, APPOINTMENTS
from carelens.sources.extract import read_source


def get_day_slots(visits: DataFrame) -> DataFrame:
    """Filter visits to slots and add `opens` and `closes` in seconds since midnight of the appointment date."""
    return _with_slot_bounds(visits.where(IS_SLOT), "start_second")


def provider_double_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each provider's overlapping slots and their overlap counts, across clinics and days."""
    appointments = read_source(spark, source_dir, APPOINTMENTS)
    start_expr = timeline_second("appointment_date", "start_second")
    visits = shared_visits(
        appointments, "provider_id", "appointment_date", "start_second", "duration_mins"
    )
    slots = _with_slot_bounds(visits.where(IS_SLOT), start_expr)
    overlaps = count_overlaps(slots, "provider_id").where("overlap_count > 0")
    all_versions = _with_slot_bounds(compact_versions(appointments), start_expr)
    return join_lookup(
        slots, overlaps, ["provider_id", "opens", "closes"], origin=all_versions
    ).select(
        "appointment_id",
        "provider_id",
        *named_exprs(
            starts_at=timeline_timestamp("opens"), ends_at=timeline_timestamp("closes")
        ),
        "overlap_count",
    )


def provider_day_efficiency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute booked, completed, no-show and idle minutes per provider and day.

    Overlapping slots each count in full toward booked minutes. Idle time is the gaps left after merging them.
    """
    day_keys = ("provider_id", "appointment_date")
    agg_exprs = {
        "slot_count": "count(*)",
        "booked_mins": "sum(duration_mins)",
        "completed_mins": "sum(IF(is_completed, duration_mins, 0))",
        "no_show_mins": "sum(IF(is_no_show, duration_mins, 0))",
    }
    slots = get_day_slots(current_visits(read_source(spark, source_dir, APPOINTMENTS)))
    slots_by_start = slots.groupBy(*day_keys, "opens").agg(
        *named_exprs(closes="max(closes)", **agg_exprs)
    )
    return (
        with_gaps(slots_by_start, day_keys)
        .groupBy(*day_keys)
        .agg(
            *named_exprs(
                **{name: f"sum({name})" for name in agg_exprs},
                idle_mins="sum(gap_seconds) div 60",
            )
        )
        .selectExpr("*", "completed_mins / booked_mins AS minute_utilization")
    )


def clinic_peak_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the peak number of concurrent slots per clinic and day, and the time it is first reached."""
    day_keys = ("clinic_id", "appointment_date")
    peaks = compute_peak_concurrency(
        get_day_slots(current_visits(read_source(spark, source_dir, APPOINTMENTS))),
        day_keys,
    )
    output_columns = named_exprs(
        slot_count="interval_count",
        peak_count="peak_count",
        peak_time=clock_text("peak_second"),
    )
    return peaks.select(*day_keys, *output_columns)


def duration_against_default(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each clinic's booked durations with the default for the appointment type.

    Non-positive durations are counted as invalid and excluded from the comparison.
    """
    appointments = read_source(spark, source_dir, APPOINTMENTS)
    default_durations = read_source(spark, source_dir, APPOINTMENT_TYPES).selectExpr(
        "appt_type_id", "default_duration_mins"
    )
    return (
        join_lookup(
            current_visits(appointments),
            default_durations,
            "appt_type_id",
            origin=appointments,
        )
        .selectExpr(
            "*",
            "IF(duration_mins > 0, CAST(duration_mins AS bigint) - default_duration_mins, NULL) AS extra",
        )
        .groupBy("clinic_id", "appt_type_id", "default_duration_mins")
        .agg(
            *named_exprs(
                appt_count="count(*)",
                invalid_count="count_if(extra IS NULL)",
                shorter_count="count_if(extra < 0)",
                longer_count="count_if(extra > 0)",
                avg_extra_mins=ratio("sum(extra)", "count(extra)"),
            )
        )
    )


def freed_slot_refill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the refill rate of slots freed by a cancellation or reschedule, by clinic and notice period.

    Notice is the number of days from recording the change to the visit. A freed slot is refilled by a
    booking for the same provider and start time made on or after the day it was freed. Each booking refills
    one slot: the earliest freed that is still open, with same-day ties broken by lowest clinic ID, then
    shortest duration.
    """
    slot_keys = "provider_id, appointment_date, start_second"
    visits = current_visits(read_source(spark, source_dir, APPOINTMENTS)).where(
        "duration_mins > 0"
    )
    grouped_events = visits.selectExpr(
        "*", "is_canceled OR is_rescheduled AS is_freed"
    ).groupBy(
        *slot_keys.split(", "),
        "is_freed",
        "clinic_id",
        "duration_mins",
        *named_exprs(day="IF(is_freed, CAST(created_at AS date), booked_date)"),
    )
    # In reverse chronological order, the peak running excess of freed slots over bookings is the number left unfilled.
    desc_window = f"PARTITION BY {slot_keys} ORDER BY day DESC, is_freed, clinic_id DESC, duration_mins DESC"
    running_totals = named_exprs(
        excess=f"sum(IF(is_freed, count, -count)) OVER ({desc_window})",
        freed_later=f"sum(IF(is_freed, count, 0)) OVER ({desc_window}) - count",
    )
    unfilled_count_expr = f"least(count, greatest(0, max(excess) OVER (PARTITION BY {slot_keys}) - freed_later))"
    return (
        grouped_events.count()
        .select("*", *running_totals)
        .select("*", *named_exprs(still_open=unfilled_count_expr))
        .where("is_freed")
        .groupBy(
            "clinic_id",
            *named_exprs(notice=NOTICE_BANDS.label("datediff(appointment_date, day)")),
        )
        .agg(
            *named_exprs(
                freed_count="sum(count)",
                refilled_count="sum(count - still_open)",
                refill_rate="sum(count - still_open) / sum(count)",
                lost_mins="sum(still_open * duration_mins)",
            )
        )
    )


def _with_slot_bounds(df: DataFrame, start_expr: str) -> DataFrame:
    return df.selectExpr(
        "*",
        f"CAST({start_expr} AS bigint) AS opens",
        f"{start_expr} + duration_mins * 60L AS closes",
    )

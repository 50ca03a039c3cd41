"""Patient-level attendance analysis: history, no-show streaks, return visits and reschedules.

Placeholder IDs such as the walk-in patient can heavily skew the data. Window functions therefore
run over daily aggregates rather than individual appointments, and the results are joined back to
the appointments on patient and day.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from carelens.functions import named_exprs
from carelens.functions.dates import timeline_second, timeline_timestamp
from carelens.functions.measures import measure_columns
from carelens.functions.status import CANCELED, COMPLETED, NO_SHOW, outcome_flags
from carelens.operators.lookups import HotKeys, join_lookup, salt_sql
from carelens.operators.numbering import top_per_group
from carelens.operators.sizes import repartition_by_keys, get_shuffle_task_count
from carelens.operators.streaks import find_streaks
from carelens.operators.versions import latest
from carelens.plans.calendar import DEFAULT_AS_OF, Calendar
from carelens.plans.visits import WAS_DUE, current_visits, shared_visits
from carelens.schemas import APPOINTMENTS, PATIENTS
from carelens.sources.extract import read_source

_PRECEDING_ROWS = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def patient_attendance_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the patient's attendance history as of the booking date for each appointment.

    Only appointments strictly before the earlier of the booking date and the appointment date are
    counted, so the result can be used as model features without data leakage.
    """
    appointments = read_source(spark, source_dir, APPOINTMENTS)
    cutoff = "least(booked_date, appointment_date) AS day"
    visits = shared_visits(
        appointments, "patient_id", "booked_date", "appointment_date"
    ).selectExpr("*", cutoff)

    # Unpivot each visit into two events: one on its appointment date and one on its history cutoff date.
    unpivot_dates = (
        "stack(2, appointment_date, true, day, false) AS (marked_day, took_place)"
    )
    hot_keys = HotKeys(
        appointments.selectExpr("*", cutoff).selectExpr("patient_id", unpivot_dates),
        "patient_id, marked_day",
    )
    salt = salt_sql("appointment_id", hot_keys.salts("patient_id, marked_day") or "1")
    events = visits.selectExpr("*", unpivot_dates).selectExpr("*", f"{salt} AS piece")
    count_exprs = {
        "visits": "count_if(took_place)",
        "completed": "count_if(took_place AND is_completed)",
        "no_shows": "count_if(took_place AND is_no_show)",
        "askers": "count_if(NOT took_place)",
    }
    # Repartition first: few events share a key, so map-side aggregation would hold them all in memory.
    salted_keys = ("patient_id", "marked_day", "piece")
    partial_counts = (
        repartition_by_keys(events, hot_keys.tasks, *salted_keys)
        .groupBy(*salted_keys)
        .agg(*named_exprs(**count_exprs))
    )
    by_patient = (
        partial_counts.repartition(hot_keys.tasks, "patient_id")
        if hot_keys.tasks
        else partial_counts.repartition("patient_id")
    )
    sum_columns = named_exprs(**{name: f"sum({name})" for name in count_exprs})
    daily_counts = by_patient.groupBy("patient_id", *named_exprs(day="marked_day")).agg(
        *sum_columns
    )
    prior_window = f"OVER (PARTITION BY patient_id ORDER BY day {_PRECEDING_ROWS})"
    history_exprs = {
        "prior_count": f"coalesce(sum(visits) {prior_window}, 0)",
        "prior_completed": f"coalesce(sum(completed) {prior_window}, 0)",
        "prior_no_shows": f"coalesce(sum(no_shows) {prior_window}, 0)",
        "last_no_show_date": f"max(IF(no_shows > 0, day, NULL)) {prior_window}",
    }
    history = daily_counts.select(
        "patient_id", "day", "askers", *named_exprs(**history_exprs)
    ).where("askers > 0")
    joined = join_lookup(
        visits,
        history,
        ["patient_id", "day"],
        origin=appointments.selectExpr("*", cutoff),
    )
    return joined.selectExpr("appointment_id", "patient_id", *history_exprs)


def patient_no_show_streaks(
    spark: SparkSession, source_dir: str, min_length: int = 2
) -> DataFrame:
    """Find streaks of consecutive no-shows per patient and flag those that are still open.

    Only a completed visit ends a streak. Other statuses neither extend nor end it.
    """
    appointments = read_source(spark, source_dir, APPOINTMENTS)
    due_visits = current_visits(appointments).where(WAS_DUE)
    start_expr = timeline_second("appointment_date", "start_second")
    events = due_visits.select(
        "patient_id",
        *named_exprs(event_id="appointment_id", second=start_expr, is_hit="is_no_show"),
    )
    return find_streaks(
        events,
        "patient_id",
        min_length,
        get_shuffle_task_count(spark, appointments.count()),
    ).select(
        "patient_id",
        *named_exprs(
            first_appointment_id="first_id",
            first_date=f"CAST({timeline_timestamp('first_second')} AS date)",
            last_date=f"CAST({timeline_timestamp('last_second')} AS date)",
            streak_length="length",
        ),
        "is_open",
    )


def frequent_no_show_patients(
    spark: SparkSession,
    source_dir: str,
    as_of: date = DEFAULT_AS_OF,
    top: int = 20,
    min_no_shows: int = 2,
) -> DataFrame:
    """Build an outreach list of each clinic's registered patients with the most no-shows in the past 365 days."""
    past_year = Calendar(as_of - timedelta(days=364), as_of)
    frequent_no_shows = (
        current_visits(read_source(spark, source_dir, APPOINTMENTS))
        .where(past_year.covers("appointment_date"))
        .groupBy("clinic_id", "patient_id")
        .agg(
            *measure_columns(
                "appt_count",
                "no_show_count",
                last_no_show_date="max(IF(is_no_show, appointment_date, NULL))",
            )
        )
        .where(f"no_show_count >= {min_no_shows}")
    )
    patients = read_source(spark, source_dir, PATIENTS)
    latest_patients = latest(
        patients.selectExpr("patient_id", "mrn", "created_at"), "patient_id"
    )
    rank_order = "no_show_count DESC, last_no_show_date DESC, patient_id"
    ranked = top_per_group(
        frequent_no_shows.join(latest_patients, "patient_id"),
        "clinic_id",
        rank_order,
        top,
        "list_rank",
    )
    return ranked.selectExpr(
        "clinic_id",
        "list_rank",
        "patient_id",
        "mrn",
        "appt_count",
        "no_show_count",
        "last_no_show_date",
    )


def return_after_missed_visit(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each no-show or cancellation, find the patient's first completed visit on a later day, if any."""
    appointments = read_source(spark, source_dir, APPOINTMENTS)
    day_keys = ["patient_id", "appointment_date"]
    is_missed = "is_no_show OR is_canceled"
    visits = shared_visits(appointments, *day_keys, "start_second", "provider_id")

    visit_struct = "struct(appointment_date, start_second, appointment_id, provider_id)"
    later_days_window = (
        f"PARTITION BY patient_id ORDER BY appointment_date DESC {_PRECEDING_ROWS}"
    )
    return_visits = (
        visits.where(f"is_completed OR {is_missed}")
        .groupBy(*day_keys)
        .agg(
            *named_exprs(
                first_completed=f"min({visit_struct}) FILTER (WHERE is_completed)",
                has_miss=f"max({is_missed})",
            )
        )
        .selectExpr(
            *day_keys,
            "has_miss",
            f"last(first_completed) IGNORE NULLS OVER ({later_days_window}) AS next",
        )
        .where("has_miss")
    )
    return join_lookup(
        visits.where(is_missed), return_visits, day_keys, "left", origin=appointments
    ).select(
        "appointment_id",
        "patient_id",
        *named_exprs(
            missed_as=f"IF(is_no_show, '{NO_SHOW}', '{CANCELED}')",
            return_appointment_id="next.appointment_id",
            days_to_return="datediff(next.appointment_date, appointment_date)",
            same_provider="next.provider_id = provider_id",
        ),
    )


def reschedule_chains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Follow each rescheduled appointment through its replacements to the final outcome and total delay.

    The replacement is the patient's first appointment of the same type on a later day. A chain ends
    on the next day whose first appointment was not rescheduled, or on the last available day.
    A single pass in descending date order resolves chains of any length.
    """
    appointments = read_source(spark, source_dir, APPOINTMENTS)
    day_keys = ["patient_id", "appt_type_id", "appointment_date"]
    visits = shared_visits(appointments, *day_keys, "start_second")

    desc_window = "PARTITION BY patient_id, appt_type_id ORDER BY appointment_date DESC"
    ends_chain = f"step = 1 OR NOT {outcome_flags('head.outcome')['is_rescheduled']}"
    chain_end_expr = f"IF({ends_chain}, struct(step, appointment_date, head.appointment_id, head.outcome), NULL)"
    chain_ends = (
        visits.groupBy(*day_keys)
        .agg(
            *named_exprs(
                head="min(struct(start_second, appointment_id, outcome))",
                starts_chain="max(is_rescheduled)",
            )
        )
        .selectExpr("*", f"row_number() OVER ({desc_window}) AS step")
        .selectExpr(
            "*",
            f"last({chain_end_expr}) IGNORE NULLS OVER ({desc_window} {_PRECEDING_ROWS}) AS final",
        )
        .where("starts_chain")
    )
    final_flags = outcome_flags("final.outcome")
    final_outcome = f"""CASE
        WHEN final IS NULL OR {final_flags["is_rescheduled"]} THEN 'unresolved'
        WHEN {final_flags["is_completed"]} THEN '{COMPLETED}'
        WHEN {final_flags["is_no_show"]} THEN '{NO_SHOW}'
        WHEN {final_flags["is_canceled"]} THEN '{CANCELED}'
        ELSE 'other'
    END"""
    return join_lookup(
        visits.where("is_rescheduled"),
        chain_ends,
        day_keys,
        "left",
        origin=appointments,
    ).select(
        "appointment_id",
        *named_exprs(
            final_appointment_id="coalesce(final.appointment_id, appointment_id)",
            hop_count="coalesce(step - final.step, 0)",
            delay_days="coalesce(datediff(final.appointment_date, appointment_date), 0)",
            final_outcome=final_outcome,
        ),
    )

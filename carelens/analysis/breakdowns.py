"""No-show and cancellation breakdowns by patient demographics and cancellation reason."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carelens.functions import named_exprs
from carelens.functions.bands import AGE_BANDS, OLDEST_AGE
from carelens.functions.dates import age_in_years
from carelens.functions.measures import NO_SHOW_MEASURES, PATIENT_COUNT, measure_columns
from carelens.functions.repairs import DEFAULT_CANCEL_REASON
from carelens.functions.status import CANCELED, has_status, is_canceled_or_rescheduled
from carelens.functions.text import five_digit_zip, normalize_text
from carelens.operators.lookups import join_lookup
from carelens.operators.versions import latest
from carelens.plans.calendar import DEFAULT_AS_OF
from carelens.plans.visits import get_detail_visits
from carelens.schemas import APPOINTMENTS
from carelens.sources.extract import read_inputs, read_source


def no_show_by_age_gender(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the no-show rate by gender and age at the visit. Out-of-range ages are labeled 'unknown'."""
    age_band = f"IF(age <= {OLDEST_AGE}, {AGE_BANDS.label('age')}, 'unknown')"
    return (
        get_detail_visits(read_inputs(spark, source_dir), as_of, "dob", "gender")
        .select("*", *named_exprs(age=age_in_years("dob", "appointment_date")))
        .groupBy(*named_exprs(age_band=age_band, gender="lower(rtrim(gender))"))
        .agg(
            *named_exprs(patient_count=PATIENT_COUNT),
            *measure_columns(*NO_SHOW_MEASURES),
        )
    )


def no_show_by_zip(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the no-show rate and mean wait by clinic state and five-digit patient ZIP code."""
    return (
        get_detail_visits(
            read_inputs(spark, source_dir), as_of, "state_code", "zip_code"
        )
        .groupBy("state_code", *named_exprs(zip5=five_digit_zip("zip_code")))
        .agg(
            *named_exprs(patient_count=PATIENT_COUNT),
            *measure_columns(*NO_SHOW_MEASURES, "avg_wait_days"),
        )
    )


def cancel_reason_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count cancellations and reschedules by clinic and reason, with each reason's share of the clinic total.

    Reasons are normalized for case and whitespace. Blank reasons fall back to the default.
    """
    appointments = read_source(spark, source_dir, APPOINTMENTS)
    versions = appointments.selectExpr(
        "appointment_id", "clinic_id", "status", "cancel_reason", "created_at"
    )
    reason_expr = f"coalesce(nullif({normalize_text('cancel_reason')}, ''), '{DEFAULT_CANCEL_REASON.lower()}')"
    canceled_or_rescheduled = latest(versions, "appointment_id").where(
        is_canceled_or_rescheduled("status")
    )
    reason_counts = canceled_or_rescheduled.groupBy(
        "clinic_id", *named_exprs(reason=reason_expr)
    ).agg(
        *named_exprs(
            reason_total="count(*)",
            cancel_count=f"count_if({has_status('status', CANCELED)})",
        )
    )
    clinic_totals = canceled_or_rescheduled.groupBy("clinic_id").agg(
        *named_exprs(clinic_total="count(*)")
    )
    return join_lookup(
        reason_counts,
        clinic_totals,
        "clinic_id",
        spread_by="reason",
        origin=appointments,
    ).selectExpr(
        "clinic_id",
        "reason",
        "cancel_count",
        "reason_total - cancel_count AS rescheduled_count",
        "reason_total / clinic_total AS clinic_share",
    )

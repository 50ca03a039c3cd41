"""Source table audits: duplicate keys, dropped rows, unrecognized statuses and late-arriving rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carelens.functions import named_exprs
from carelens.functions.dates import month_start
from carelens.functions.ratios import ratio
from carelens.functions.status import (
    NO_SHOW,
    to_kpi_status,
    has_status,
    normalize_status,
)
from carelens.operators.lookups import join_lookup
from carelens.operators.versions import latest
from carelens.plans.calendar import DEFAULT_AS_OF, Calendar
from carelens.plans.star import NON_PATIENT_DIMENSIONS, DIMENSIONS
from carelens.plans.visits import HAS_UNKNOWN_ID, current_visits, with_unknown_flags
from carelens.schemas import APPOINTMENTS
from carelens.sources.extract import Inputs, read_inputs, read_source

_VERSION_KEY = "appointment_id, created_at"


def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """List duplicate keys in raw patients and appointments, and the duplicate fact keys they would cause.

    The 'fact_appointment' rows show the join fan-out of a load without deduplication: one fact per
    pair of appointment row and matching patient row. The fan-out is computed by multiplying counts,
    without materializing the pairs. A `version_count` of 1 means the rows are exact duplicates.
    """
    inputs = read_inputs(spark, source_dir)
    appointments = inputs.appointments
    grouped_patients = inputs.patients.groupBy("patient_id")
    patient_keys = grouped_patients.agg(
        *named_exprs(row_count="count(*)", version_count="count(DISTINCT created_at)")
    )

    foreign_keys = [dimension.id for dimension in DIMENSIONS]
    versions = appointments.groupBy("appointment_id", "created_at", *foreign_keys).agg(
        *named_exprs(copies="count(*)")
    )
    patient_counts = grouped_patients.agg(*named_exprs(patient_rows="count(*)"))
    joined = join_lookup(
        versions,
        patient_counts,
        "patient_id",
        "left",
        spread_by=_VERSION_KEY,
        origin=appointments,
    )
    fanout = f"IF({' OR '.join(dim.unknown_flag for dim in NON_PATIENT_DIMENSIONS)}, NULL, copies * patient_rows)"
    appointment_keys = (
        with_unknown_flags(
            joined, inputs, NON_PATIENT_DIMENSIONS, spread_by=_VERSION_KEY
        )
        .groupBy("appointment_id")
        .agg(
            *named_exprs(
                raw="sum(copies)",
                raw_versions="count(*)",
                facts=f"sum({fanout})",
                fact_versions=f"count({fanout})",
            )
        )
        .selectExpr("""stack(2,
                'appointments', appointment_id, raw, raw_versions,
                'fact_appointment', appointment_id, facts, fact_versions
            ) AS (table_name, key_value, row_count, version_count)""")
    )
    return appointment_keys.union(patient_keys.selectExpr("'patients'", "*")).where(
        "row_count > 1"
    )


def dropped_appointments_audit(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """List appointments missing from the detail view, with all drop reasons and the first layer that drops them."""
    reasons = [
        *(dimension.unknown_flag for dimension in DIMENSIONS),
        "date_outside",
        "booking_outside",
    ]
    first_layer = f"CASE WHEN {HAS_UNKNOWN_ID} THEN 'fact' WHEN date_outside THEN 'kpi' ELSE 'detail' END"
    dropped = _with_drop_reasons(read_inputs(spark, source_dir), as_of).where(
        " OR ".join(reasons)
    )
    return dropped.selectExpr(
        "appointment_id", *reasons, f"{first_layer} AS first_missing_from"
    )


def layer_reconciliation(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Reconcile appointment counts from the raw rows through to both views, per clinic and month.

    Each row is counted under its own clinic and month, so older versions of a moved appointment stay
    in their original group. Counts never increase from one layer to the next.
    """
    inputs = read_inputs(spark, source_dir)
    group_keys = named_exprs(
        clinic_id="clinic_id", month_start=month_start("appointment_date")
    )
    raw_counts = {
        "raw_rows": "count(*)",
        "distinct_rows": f"count(DISTINCT {_VERSION_KEY})",
    }
    current_counts = {
        "current_count": "count(*)",
        "fact_count": f"count_if(NOT {HAS_UNKNOWN_ID})",
        "kpi_count": f"count_if(NOT ({HAS_UNKNOWN_ID} OR date_outside))",
        "detail_count": f"count_if(NOT ({HAS_UNKNOWN_ID} OR date_outside OR booking_outside))",
    }
    raw = inputs.appointments.groupBy(*group_keys).agg(*named_exprs(**raw_counts))
    current = (
        _with_drop_reasons(inputs, as_of)
        .groupBy(*group_keys)
        .agg(*named_exprs(**current_counts))
    )
    return raw.join(current, ["clinic_id", "month_start"], "left").fillna(
        0, list(current_counts)
    )


def status_spelling_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the distinct raw statuses in use and flag variants the KPIs do not recognize, such as 'No Show'."""
    appointments = read_source(spark, source_dir, APPOINTMENTS)
    versions = appointments.selectExpr(
        "appointment_id", "clinic_id", "status", "created_at"
    )
    return (
        latest(versions, "appointment_id")
        .groupBy("status")
        .agg(
            *named_exprs(
                appt_count="count(*)", clinic_count="count(DISTINCT clinic_id)"
            )
        )
        .select(
            "*",
            *named_exprs(
                counted_as=to_kpi_status("status"),
                likely_meant=normalize_status("status"),
            ),
        )
        .selectExpr("*", "likely_meant IS NOT NULL AND counted_as IS NULL AS is_missed")
    )


def late_row_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile each clinic's delay from visit to row creation, which shows how far back KPIs can still change.

    All versions are counted, after removing exact duplicates. A correction is a late version other than
    the appointment's first, so the correction count is all late versions minus the late first versions.
    """
    delay = "datediff(CAST(created_at AS date), appointment_date) AS delay"
    df = read_source(spark, source_dir, APPOINTMENTS).selectExpr(
        "appointment_id", "created_at", "clinic_id", delay
    )
    metrics = {
        "version_count": "count(*)",
        "on_time_count": "count_if(delay <= 0)",
        "within_week_count": "count_if(delay BETWEEN 1 AND 7)",
        "within_month_count": "count_if(delay BETWEEN 8 AND 30)",
        "later_count": "count_if(delay > 30)",
        "max_delay_days": "max(delay)",
    }
    late_first_counts = (
        df.groupBy("appointment_id")
        .agg(
            *named_exprs(
                clinic_id="min_by(clinic_id, created_at)",
                delay="min_by(delay, created_at)",
            )
        )
        .groupBy("clinic_id")
        .agg(*named_exprs(late_firsts="count_if(delay > 0)"))
    )
    correction_count = (
        "version_count - on_time_count - coalesce(late_firsts, 0) AS correction_count"
    )
    by_clinic = df.distinct().groupBy("clinic_id").agg(*named_exprs(**metrics))
    return by_clinic.join(late_first_counts, "clinic_id", "left").selectExpr(
        "clinic_id", *metrics, correction_count
    )


def kpi_restatement(
    spark: SparkSession, source_dir: str, close_days: int = 5
) -> DataFrame:
    """Compare each clinic's current monthly KPIs with those originally reported at month close.

    A month's report uses the rows recorded up to `close_days` after month end. It includes an appointment
    if the latest version at that cutoff was dated in the month. Rows with unknown ids are also counted.
    """
    versions = read_source(spark, source_dir, APPOINTMENTS).select(
        "*",
        *named_exprs(
            month_start=month_start("appointment_date"),
            missed=has_status("status", NO_SHOW),
            known_from=month_start(f"date_sub(CAST(created_at AS date), {close_days})"),
        ),
    )
    # Only an appointment's last version before each close can be reported, so the window holds one row per month.
    valid_to = "lead(known_from) OVER (PARTITION BY appointment_id ORDER BY known_from) AS replaced"
    snapshots = (
        versions.groupBy("appointment_id", "known_from")
        .agg(
            *named_exprs(
                version="max_by(struct(clinic_id, month_start, missed), created_at)"
            )
        )
        .selectExpr("version.*", "known_from", valid_to)
    )
    was_reported = (
        "known_from <= month_start AND (replaced IS NULL OR replaced > month_start)"
    )
    is_current = "replaced IS NULL"
    counts = named_exprs(
        reported_count=f"count_if({was_reported})",
        reported_no_shows=f"count_if({was_reported} AND missed)",
        current_count=f"count_if({is_current})",
        current_no_shows=f"count_if({is_current} AND missed)",
    )
    rate_change = f"{ratio('current_no_shows', 'current_count')} - {ratio('reported_no_shows', 'reported_count')}"
    by_month = (
        snapshots.where(f"({was_reported}) OR {is_current}")
        .groupBy("clinic_id", "month_start")
        .agg(*counts)
    )
    return by_month.select("*", *named_exprs(no_show_rate_change=rate_change))


def _with_drop_reasons(inputs: Inputs, as_of: date) -> DataFrame:
    calendar = Calendar.around(as_of)
    out_of_range_flags = named_exprs(
        date_outside=f"NOT {calendar.covers('appointment_date')}",
        booking_outside=f"NOT {calendar.covers('booked_date')}",
    )
    return with_unknown_flags(current_visits(inputs.appointments), inputs).select(
        "*", *out_of_range_flags
    )

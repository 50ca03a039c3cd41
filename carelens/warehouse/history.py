"""Patient attribute history with validity periods (SCD Type 2).

The history table keeps every distinct version, including those that change no attributes: a late-arriving
row dated just before such a version can make it the start of a new period.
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
from carelens.operators.lookups import join_lookup
from carelens.operators.timelines import with_previous
from carelens.plans.visits import current_visits
from carelens.schemas import APPOINTMENTS, PATIENT_UPDATES, PATIENTS, Table
from carelens.session import materialize, staged
from carelens.sources.extract import read_validated_updates, read_source
from carelens.sources.layer import Layer, get_affected_partitions
from carelens.warehouse.layout import Warehouse

# `valid_to` is the time of the patient's next attribute change, or null if there is none.
PATIENT_HISTORY = Table(
    "patient_history",
    {**PATIENTS.columns, "starts_period": "boolean", "valid_to": "timestamp_ntz"},
    ranges_of="patient_id",
)

_TRACKED_ATTRIBUTES = ("mrn", "dob", "gender", "zip_code")
_VERSION_KEY = ["patient_id", "created_at"]
_CREATED_AT_MICROS = timeline_micro("created_at")
_WEEK_MICROS = 7 * SECONDS_PER_DAY * MICROS_PER_SECOND


def merge_history(history: Layer, updates_df: DataFrame) -> None:
    """Merge incoming versions into the history by timestamp, and recompute the affected patients' validity periods.

    An incoming row replaces an existing one with the same ID and timestamp. Replaying a batch is a no-op.
    """
    incoming_df = _pack_attributes(PATIENTS.conform(updates_df)).distinct()
    if not history.has(PATIENT_HISTORY):
        _write_periods(
            history, incoming_df, untouched=history.read(PATIENT_HISTORY), parts=None
        )
        return
    existing_df = _pack_attributes(
        history.read(
            PATIENT_HISTORY, get_affected_partitions(PATIENT_HISTORY, updates_df)
        )
    )
    with staged(
        incoming_df.join(existing_df, incoming_df.columns, "anti")
    ) as changes_df:
        if parts := get_affected_partitions(PATIENT_HISTORY, changes_df):
            history_df = history.read(PATIENT_HISTORY, parts)
            affected_df, unaffected_df = (
                join_lookup(
                    history_df, changes_df, "patient_id", how, spread_by="created_at"
                )
                for how in ("semi", "anti")
            )
            _write_periods(
                history,
                _pack_attributes(affected_df)
                .join(changes_df, _VERSION_KEY, "anti")
                .unionByName(changes_df),
                unaffected_df,
                parts,
            )


def count_visits_per_period(
    periods_df: DataFrame, appointments_df: DataFrame
) -> DataFrame:
    """Return `appt_count` per period (`patient_id`, `created_at`). Visits before the first period count toward it."""
    visit_micros = (
        f"{timeline_second('appointment_date', 'start_second')} * {MICROS_PER_SECOND}"
    )
    visits_df = (
        current_visits(appointments_df)
        .groupBy("patient_id", *named_exprs(position=f"-2 * {visit_micros} - 1"))
        .count()
    )
    # As-of join in reverse chronological order: each visit matches the period with the earliest end after it.
    end_position = f"coalesce(-2 * {timeline_micro('valid_to')}, {1 - 2**63})"
    period_ends_df = periods_df.select(
        "patient_id", "created_at", *named_exprs(position=end_position)
    )
    timeline_df = materialize(
        visits_df.unionByName(period_ends_df, allowMissingColumns=True)
    )
    with_period_df = with_previous(
        timeline_df,
        "patient_id",
        "position",
        "created_at",
        "period",
        stride=2 * _WEEK_MICROS,
    )
    matched_df = with_period_df.where("count IS NOT NULL AND period IS NOT NULL")
    return matched_df.groupBy("patient_id", *named_exprs(created_at="period")).agg(
        *named_exprs(appt_count="sum(count)")
    )


def patient_history_dimension(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Merge patient updates into the history table, and return each validity period with its appointment count.

    A period starts whenever the medical record number, birth date, gender or ZIP code changes, and its end is
    exclusive. If the history table does not exist, it is first initialized from the extract.
    """
    history = Warehouse(spark, target).layer("history")
    if not history.has(PATIENT_HISTORY):
        merge_history(history, read_source(spark, source_dir, PATIENTS))
        history.publish()
    merge_history(history, read_validated_updates(spark, source_dir, PATIENT_UPDATES))
    history.publish()
    periods_df = history.read(PATIENT_HISTORY).where("starts_period")
    counts_df = count_visits_per_period(
        periods_df, read_source(spark, source_dir, APPOINTMENTS)
    )
    return periods_df.join(counts_df, _VERSION_KEY, "left").selectExpr(
        "patient_id",
        "created_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
        *_TRACKED_ATTRIBUTES,
        "coalesce(appt_count, 0) AS appt_count",
    )


def _pack_attributes(versions_df: DataFrame) -> DataFrame:
    """Pack the tracked attributes into a struct so that comparisons are null-safe."""
    return versions_df.selectExpr(
        *_VERSION_KEY, f"struct({', '.join(_TRACKED_ATTRIBUTES)}) AS details"
    )


def _write_periods(
    history: Layer,
    versions_df: DataFrame,
    untouched: DataFrame,
    parts: list[int] | None,
) -> None:
    """Compute validity periods from all versions of the affected patients, and write them with the `untouched` rows."""
    with staged(versions_df) as staged_df:
        lagged_df = with_previous(
            staged_df,
            "patient_id",
            _CREATED_AT_MICROS,
            "details",
            "before",
            stride=_WEEK_MICROS,
        )
        with staged(
            lagged_df.selectExpr(
                *_VERSION_KEY, "details.*", "NOT details <=> before AS starts_period"
            )
        ) as flagged_df:
            period_start = "IF(starts_period, created_at, NULL)"
            with_valid_to_df = with_previous(
                flagged_df,
                "patient_id",
                f"-{_CREATED_AT_MICROS}",
                period_start,
                "valid_to",
                stride=_WEEK_MICROS,
            )
            history.replace(
                PATIENT_HISTORY, untouched.unionByName(with_valid_to_df), parts
            )

"""Preview how pending updates will change the detail view."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carelens.functions import named_exprs
from carelens.operators.lookups import flag_missing
from carelens.operators.versions import latest
from carelens.plans.calendar import DEFAULT_AS_OF
from carelens.plans.star import VERSION_COLUMNS
from carelens.plans.views import DETAIL_VIEW, with_details
from carelens.schemas import APPOINTMENT_UPDATES, PATIENT_UPDATES
from carelens.session import materialize
from carelens.sources.extract import read_inputs, read_source

# The latest row takes precedence, with ties resolved in favor of the incoming update.
_PRECEDENCE = "struct(created_at, is_delivered)"


def diff_by_key(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Return the keys of 'added', 'removed' or 'changed' rows, with the changed columns sorted by name."""
    columns = sorted(name for name in old.columns if name != key)
    row_struct = f"struct({', '.join(columns)})"
    changed_columns = ", ".join(
        f"IF(old.{name} <=> new.{name}, NULL, '{name}')" for name in columns
    )
    return (
        old.selectExpr(key, f"{row_struct} AS old")
        .join(new.selectExpr(key, f"{row_struct} AS new"), key, "full")
        .where("NOT (old <=> new)")
        .selectExpr(
            key,
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_type",
            f"IF(old IS NULL OR new IS NULL, NULL, concat_ws(',', {changed_columns})) AS changed_columns",
        )
    )


def rebuild_change_report(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Report which detail rows the next rebuild will add, remove or change, and which columns differ.

    An appointment can only change if it or its patient has a pending update. The affected appointments
    are selected in one pass, and the old and new views are built for that subset only.
    """
    inputs = read_inputs(spark, source_dir)
    patient_updates = read_source(spark, source_dir, PATIENT_UPDATES)
    row_struct = f"struct({', '.join(VERSION_COLUMNS)})"
    versions = _union_with_updates(
        inputs.appointments, read_source(spark, source_dir, APPOINTMENT_UPDATES)
    )
    latest_versions = (
        versions.groupBy("appointment_id")
        .agg(
            *named_exprs(
                old=f"max_by({row_struct}, created_at) FILTER (WHERE NOT is_delivered)",
                offered=f"max_by({row_struct}, created_at) FILTER (WHERE is_delivered)",
            )
        )
        .selectExpr("*", "coalesce(old.patient_id, offered.patient_id) AS patient_id")
    )
    affected = materialize(
        flag_missing(
            latest_versions,
            patient_updates,
            "patient_id",
            "patient_unchanged",
            origin=versions,
        )
        .where("offered IS NOT NULL OR NOT patient_unchanged")
        .selectExpr(
            "old",
            "IF(old IS NULL OR offered.created_at >= old.created_at, offered, old) AS new",
        )
    )
    new_patients = latest(
        _union_with_updates(inputs.patients, patient_updates),
        "patient_id",
        order=_PRECEDENCE,
    )

    def build_view(side: str, patients: DataFrame) -> DataFrame:
        current = affected.where(f"{side} IS NOT NULL").select(f"{side}.*")
        details = with_details(
            current, replace(inputs, patients=patients, appointments=current), as_of
        )
        return details.selectExpr(*DETAIL_VIEW.columns)

    return diff_by_key(
        build_view("old", inputs.patients),
        build_view("new", new_patients),
        "appointment_id",
    )


def _union_with_updates(existing: DataFrame, updates: DataFrame) -> DataFrame:
    return existing.selectExpr("*", "false AS is_delivered").unionByName(
        updates.selectExpr("*", "true AS is_delivered")
    )

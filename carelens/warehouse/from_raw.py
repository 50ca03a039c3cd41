"""Rebuild staging and the mart from the raw layer, without the source extract."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carelens.plans.views import DETAIL_VIEW
from carelens.quality.intake import appointment_csv_ingest
from carelens.schemas import APPOINTMENT_UPDATES, PATIENT_UPDATES, PATIENTS
from carelens.sources.extract import read_validated_updates, read_inputs
from carelens.warehouse.calendar import DEFAULT_NEXT_AS_OF
from carelens.warehouse.layout import Warehouse
from carelens.warehouse.mart import build_mart
from carelens.warehouse.raw import append_appointments, append_versions, load_raw
from carelens.warehouse.staging import stage_raw, staged_inputs
from carelens.warehouse.views import publish_views, read_published_view


def refresh_from_raw(warehouse: Warehouse, as_of: date) -> None:
    """Validate and load the raw layer into staging, rebuild the mart from staging and publish its views.

    The raw layer is not modified. For versions with the same ID and timestamp, rows parsed from text take
    precedence over appended rows, later loads over earlier loads, and later lines over earlier lines.
    """
    stage_raw(warehouse)
    mart = warehouse.mart()
    build_mart(mart, staged_inputs(warehouse.staging()), as_of)
    publish_views(mart, warehouse.schema)


def warehouse_refresh_from_raw(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    as_of: date = DEFAULT_NEXT_AS_OF,
    schema: str | None = None,
) -> DataFrame:
    """Load the extract, both update batches and front-desk CSV lines into raw, refresh and return the detail view.

    Only the appointment updates are repaired during ingestion. Rejected lines are quarantined.
    """
    warehouse = Warehouse(spark, target, schema)
    raw = warehouse.raw()
    load_raw(raw, read_inputs(spark, source_dir))
    append_versions(
        raw, PATIENTS, read_validated_updates(spark, source_dir, PATIENT_UPDATES)
    )
    append_appointments(
        raw, read_validated_updates(spark, source_dir, APPOINTMENT_UPDATES)
    )
    appointment_csv_ingest(spark, source_dir, warehouse.root)
    refresh_from_raw(warehouse, as_of)
    return read_published_view(warehouse.mart(), DETAIL_VIEW)

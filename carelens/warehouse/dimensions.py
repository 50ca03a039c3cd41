"""Jobs that refresh one dimension.

If the mart has no fact table, the dimension is rebuilt with surrogate keys from 1 to its row count.
Otherwise a lookup dimension keeps its existing keys, and its changes are propagated to the facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelens.plans.star import APPT_TYPE, CLINIC, FACT, PATIENT, PROVIDER, Dimension
from carelens.sources.extract import read_source
from carelens.warehouse.incremental import refresh_lists
from carelens.warehouse.layout import Warehouse
from carelens.warehouse.mart import write_dimension
from carelens.warehouse.views import publish_mart


def dim_clinic(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Replace the clinic dimension and return it. Clinics that share a name stay separate."""
    return _refresh_dimension(spark, source_dir, target, CLINIC)


def dim_provider(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Replace the provider dimension and return it. Inactive providers are kept because past visits reference them."""
    return _refresh_dimension(spark, source_dir, target, PROVIDER)


def dim_appt_type(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Replace the appointment type dimension and return it."""
    return _refresh_dimension(spark, source_dir, target, APPT_TYPE)


def dim_patient(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Replace the patient dimension with each patient's latest values and return it. No history is kept (SCD Type 1).

    Fails if the mart already has facts, because it would undo merged updates; use `dim_patient_upsert` instead.
    """
    return _refresh_dimension(spark, source_dir, target, PATIENT)


def _refresh_dimension(
    spark: SparkSession, source_dir: str, target: str | None, dimension: Dimension
) -> DataFrame:
    mart = Warehouse(spark, target).mart()
    source_df = read_source(spark, source_dir, dimension.source)
    if mart.has(FACT) and not dimension.is_versioned:
        refresh_lists(mart, (dimension, source_df))
    else:
        write_dimension(mart, dimension, source_df)
    publish_mart(mart)
    return mart.read(dimension.table).drop("created_at")

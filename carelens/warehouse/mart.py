"""Full loads of the star schema, and queries over its views."""

from __future__ import annotations

from contextlib import nullcontext
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from carelens.functions import named_exprs
from carelens.functions.dates import month_start
from carelens.functions.status import NO_SHOW, has_status
from carelens.operators.lookups import join_lookup
from carelens.operators.numbering import number_rows
from carelens.plans.calendar import DEFAULT_AS_OF
from carelens.plans.star import (
    DIM_DATE,
    DIMENSIONS,
    FACT,
    FACT_COLUMNS,
    HELD_APPOINTMENTS,
    IS_HELD,
    Dimension,
    select_fact_and_held_columns,
    build_fact_packer,
    with_dimensions,
    with_surrogate_keys,
)
from carelens.plans.views import (
    DETAIL_VIEW,
    KPI_VIEW,
    build_detail_rows,
    build_kpi_rows,
)
from carelens.schemas import LoadValidationError, Table
from carelens.session import run_concurrently, staged
from carelens.sources.extract import Inputs, read_inputs
from carelens.sources.layer import Layer
from carelens.warehouse.kpi_table import KPI_TABLE
from carelens.warehouse.layout import Warehouse
from carelens.warehouse.views import (
    read_mart_kpi,
    publish_mart,
    publish_views,
    read_published_view,
    write_calendar,
)

# Metadata key for the digest of the source patient files already loaded into the stored dimension.
PATIENT_FILES_METADATA_KEY = "patient_files"


def write_dimension(mart: Layer, dimension: Dimension, source_rows: DataFrame) -> None:
    """Overwrite a dimension with new surrogate keys. Fail if a fact table exists, as its foreign keys would break."""
    if mart.has(FACT):
        raise LoadValidationError(
            f"Facts use the keys of {dimension.table.name}; rebuild the star schema as a whole."
        )
    # Key assignment reads its input twice, so stage the latest versions to avoid recomputing them.
    with (
        staged(dimension.current(source_rows))
        if dimension.is_versioned
        else nullcontext(source_rows)
    ) as current_df:
        mart.replace(
            dimension.table, number_rows(current_df, dimension.id, dimension.key)
        )


def add_missing_dimensions(mart: Layer, inputs: Inputs, as_of: date) -> None:
    """Write any dimensions missing from the mart, including the date dimension."""
    writers = {
        dim.table.name: partial(write_dimension, mart, dim, inputs[dim.source])
        for dim in DIMENSIONS
    }
    writers[DIM_DATE.name] = partial(write_calendar, mart, as_of)
    run_concurrently(
        mart.spark,
        [writer for name, writer in writers.items() if name not in mart.listing],
    )


def write_facts(mart: Layer, appointments: DataFrame) -> None:
    """Overwrite the fact table using the mart's surrogate keys, and quarantine appointments with unknown ids.

    A duplicate appointment id fails the load before the table is modified. The KPI table is refreshed if it exists.
    """
    packer = build_fact_packer(appointments, mart.read)
    packed_df, unpack = packer.pack(
        with_surrogate_keys(appointments, mart.read, packer), FACT.month_of
    )
    mart.replace_pair(
        FACT,
        HELD_APPOINTMENTS,
        packed_df,
        IS_HELD,
        lambda df: select_fact_and_held_columns(unpack(df), FACT.part_column),
    )
    if mart.has(KPI_TABLE):
        mart.replace(KPI_TABLE, read_mart_kpi(mart))


def clear_mart(mart: Layer) -> None:
    """Drop all tables from the next release. An existing KPI table is recreated empty so the fact load refreshes it."""
    had_kpi_table = mart.has(KPI_TABLE)
    mart.drop_all()
    mart.notes.pop(PATIENT_FILES_METADATA_KEY, None)
    if had_kpi_table:
        mart.create(KPI_TABLE)


def complete_mart(mart: Layer, inputs: Inputs, as_of: date) -> None:
    """Add the missing dimensions, write the facts and publish."""
    add_missing_dimensions(mart, inputs, as_of)
    write_facts(mart, inputs.appointments)
    publish_mart(mart)


def build_mart(mart: Layer, inputs: Inputs, as_of: date) -> None:
    """Rebuild the whole mart. Readers switch to the new tables atomically."""
    clear_mart(mart)
    complete_mart(mart, inputs, as_of)


def fact_appointment(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Rebuild the fact table and its dimensions, and return the fact table.

    Each appointment whose four ids match a dimension row yields one fact. Dates are not filtered or corrected.
    """
    mart = Warehouse(spark, target).mart()
    build_mart(mart, read_inputs(spark, source_dir), as_of)
    return mart.read(FACT).selectExpr(*FACT_COLUMNS)


def star_schema_build(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Rebuild the star schema and return the facts joined to their dimensions.

    `day_name` is null for a fact dated outside the calendar range.
    """
    mart = Warehouse(spark, target).mart()
    build_mart(mart, read_inputs(spark, source_dir), as_of)
    facts = mart.read(FACT)
    day_names = mart.read(DIM_DATE).selectExpr("date_key", "day_name")
    joined_df = join_lookup(
        with_dimensions(facts, mart.read, "mrn"),
        day_names,
        "date_key",
        "left",
        origin=facts,
    )
    id_columns = (
        "appointment_id",
        "clinic_id",
        "provider_id",
        "appt_type_id",
        "patient_id",
    )
    return joined_df.selectExpr(
        *id_columns, "mrn", "date_key", "booked_date_key", "wait_days", "day_name"
    )


def publish_mart_views(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    schema: str | None = None,
) -> DataFrame:
    """Rebuild the mart, publish both views to the catalog and return monthly totals for each view."""
    warehouse = Warehouse(spark, target, schema)
    mart = warehouse.mart()
    build_mart(mart, read_inputs(spark, source_dir), as_of)
    publish_views(mart, warehouse.schema)

    def aggregate_by_month(view: Table, **aggregations: str) -> DataFrame:
        group_columns = named_exprs(
            view_name=f"'{view.name}'", month_start=month_start("appointment_date")
        )
        return (
            read_published_view(mart, view)
            .groupBy(*group_columns)
            .agg(*named_exprs(row_count="count(*)", **aggregations))
        )

    kpi_df = aggregate_by_month(
        KPI_VIEW, appt_count="sum(appt_count)", no_show_count="sum(no_show_count)"
    )
    detail_df = aggregate_by_month(
        DETAIL_VIEW,
        appt_count="count(*)",
        no_show_count=f"count_if({has_status('status', NO_SHOW)})",
    )
    return kpi_df.union(detail_df)


def appointment_kpi(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the KPI view: daily counts, percentages and mean wait per clinic, provider and appointment type.

    The denominators include every status, so the three percentages need not add up to 100.
    """
    return build_kpi_rows(read_inputs(spark, source_dir), as_of)


def appointment_detail(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the detail view: one denormalised row per appointment with visit and booking dates in the calendar."""
    return build_detail_rows(read_inputs(spark, source_dir), as_of)

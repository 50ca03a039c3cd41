"""Build the mart's KPI and detail views, and register its views and tables in the catalog."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from carelens.functions import named_exprs
from carelens.functions.dates import date_parts
from carelens.operators.lookups import HotKeys, join_lookup
from carelens.operators.sizes import fits_broadcast
from carelens.plans.calendar import Calendar
from carelens.plans.star import (
    NON_PATIENT_DIMENSIONS,
    BOOKED_DATE,
    DIM_DATE,
    DIMENSIONS,
    FACT,
    PATIENT,
    PROVIDER,
    Dimension,
    with_dimensions,
)
from carelens.plans.views import (
    DETAIL_VIEW,
    KPI_MEASURES,
    KPI_NAMES,
    KPI_VIEW,
    view_definitions,
)
from carelens.schemas import Table
from carelens.session import run_concurrently
from carelens.sources.layer import Layer

DIMENSION_TABLES = (DIM_DATE, *(dimension.table for dimension in DIMENSIONS))
STAR_TABLES = (*DIMENSION_TABLES, FACT)

_AS_OF_METADATA_KEY = "as_of"
_SCHEMA_METADATA_KEY = "view_schema"


def write_calendar(mart: Layer, as_of: date) -> None:
    """Overwrite the date dimension with the calendar around `as_of`."""
    mart.replace(DIM_DATE, Calendar.around(as_of).dimension_rows(mart.spark))
    mart.notes[_AS_OF_METADATA_KEY] = as_of.isoformat()


def get_stored_calendar(mart: Layer) -> Calendar:
    """Return the range of the mart's date dimension."""
    if _AS_OF_METADATA_KEY in mart.notes:
        return Calendar.around(date.fromisoformat(mart.notes[_AS_OF_METADATA_KEY]))
    return Calendar(
        *mart.read(DIM_DATE).selectExpr("min(cal_date)", "max(cal_date)").first()
    )


def read_mart_kpi(
    mart: Layer, facts: DataFrame | None = None, calendar: Calendar | None = None
) -> DataFrame:
    """Compute the KPI view from the stored mart, optionally for a subset of `facts` or a different calendar.

    Dimension rows with the same names are grouped by their minimum key, to avoid shuffling names with the facts.
    """
    in_calendar = (calendar or get_stored_calendar(mart)).covers("appointment_date")
    in_range_df = (mart.read(FACT) if facts is None else facts).where(in_calendar)
    keys = [dimension.key for dimension in NON_PATIENT_DIMENSIONS]
    rekeyed_df = in_range_df
    hot_keys = HotKeys(in_range_df, *keys)
    name_lookups = {}
    for dimension in NON_PATIENT_DIMENSIONS:
        key = dimension.key
        name_columns = [name for name in KPI_NAMES if name in dimension.attributes]
        name_lookups[key] = mart.read(dimension.table).selectExpr(key, *name_columns)
        key_mapping_df = name_lookups[key].selectExpr(
            key,
            f"min({key}) OVER (PARTITION BY {', '.join(name_columns)}) AS least_key",
        )
        rekeyed_df = (
            join_lookup(rekeyed_df, key_mapping_df, key, origin=hot_keys)
            .drop(key)
            .withColumnRenamed("least_key", key)
        )
    kpi_df = rekeyed_df.groupBy("appointment_date", *keys).agg(
        *named_exprs(**KPI_MEASURES)
    )
    for key, lookup_df in name_lookups.items():
        kpi_df = kpi_df.join(lookup_df, key)
    return kpi_df.select(
        "*", *named_exprs(**date_parts("appointment_date"))
    ).selectExpr(*KPI_VIEW.columns)


def read_mart_detail(mart: Layer, calendar: Calendar | None = None) -> DataFrame:
    """Compute the detail view from the stored mart. `calendar` defaults to the mart's own calendar."""
    facts = mart.read(FACT).selectExpr("*", f"{BOOKED_DATE} AS booked_date")
    in_range_df = facts.where(
        (calendar or get_stored_calendar(mart)).covers(
            "appointment_date", "booked_date"
        )
    )
    fact_columns = [name for name in FACT.columns if name in DETAIL_VIEW.columns]
    projected_df = in_range_df.selectExpr(
        *fact_columns, *(dimension.key for dimension in DIMENSIONS)
    )
    joined_df = with_dimensions(projected_df, mart.read, *DETAIL_VIEW.columns)
    return joined_df.selectExpr("*", f"{BOOKED_DATE} AS booked_date").selectExpr(
        *DETAIL_VIEW.columns
    )


def catalog_name(table: Table) -> str:
    """Return the catalog name of a view or table. Star schema tables use PascalCase, e.g. FactAppointment."""
    return table.name.title().replace("_", "") if table in STAR_TABLES else table.name


def publish_views(mart: Layer, schema: str) -> None:
    """Register both views and the six tables in a catalog schema. Every later release updates these entries."""
    mart.notes[_SCHEMA_METADATA_KEY] = schema
    publish_mart(mart)


def publish_mart(mart: Layer) -> None:
    """Publish the mart's tables and point its catalog entries, if any, to the new release.

    Each of the two views reads the directories of a single release, so it never joins new dimensions
    to old facts. It also embeds that release's hot keys, which are salted in shuffle joins.
    """
    mart.publish()
    schema = mart.notes.get(_SCHEMA_METADATA_KEY)
    if schema is None:
        return
    hot_keys = HotKeys(mart.read(FACT), *(dimension.key for dimension in DIMENSIONS))

    def get_salts(dimension: Dimension) -> str | None:
        # The two growing dimensions may be too large to broadcast in a reader's session, even if they fit in this one.
        may_shuffle = dimension in (PATIENT, PROVIDER) or not fits_broadcast(
            mart.read(dimension.table)
        )
        return hot_keys.salts(dimension.key) if may_shuffle else None

    queries = view_definitions(mart.as_sql, get_stored_calendar(mart), get_salts)
    queries |= {catalog_name(table): mart.as_sql(table) for table in STAR_TABLES}
    statements = (
        f"CREATE OR REPLACE VIEW `{schema}`.{name} AS {query}"
        for name, query in queries.items()
    )
    mart.spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS `{schema}` LOCATION '{mart.path}/_catalog'"
    )
    run_concurrently(
        mart.spark, (partial(mart.spark.sql, statement) for statement in statements)
    )


def read_published_view(mart: Layer, view: Table) -> DataFrame:
    """Read a published view or table by its catalog name."""
    return mart.spark.table(
        f"`{mart.notes[_SCHEMA_METADATA_KEY]}`.{catalog_name(view)}"
    )

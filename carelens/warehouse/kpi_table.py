"""The KPI view materialized as a table, for dashboards that need faster queries.

The table is optional. Once it exists, it is updated on every change to the facts, dimension names or calendar.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from carelens.functions.dates import date_literal
from carelens.plans.calendar import Calendar
from carelens.plans.star import DIM_DATE, FACT
from carelens.plans.views import KPI_VIEW
from carelens.schemas import Table
from carelens.sources.layer import Layer
from carelens.warehouse.views import read_mart_kpi, get_stored_calendar, write_calendar

KPI_TABLE = Table("appointment_kpi", KPI_VIEW.columns, month_of="appointment_date")


def refresh_kpi_days(mart: Layer, days: Collection[date]) -> None:
    """Recompute the KPI rows for `days` from the facts. Only the affected month partitions are read and written."""
    if not days:
        return
    months = {day.year * 100 + day.month for day in days}
    date_filter = f"appointment_date IN ({', '.join(map(date_literal, sorted(days)))})"
    recomputed_df = read_mart_kpi(mart, mart.read(FACT, months).where(date_filter))
    unaffected_df = mart.read(KPI_TABLE, months).where(f"NOT {date_filter}")
    mart.replace(KPI_TABLE, unaffected_df.unionByName(recomputed_df), months)


def sync_kpi_table(mart: Layer, changed_facts_df: DataFrame) -> None:
    """Refresh the KPI table, if it exists, for the dates of added or removed facts."""
    if mart.has(KPI_TABLE):
        in_calendar_df = changed_facts_df.where(
            get_stored_calendar(mart).covers("appointment_date")
        )
        refresh_kpi_days(
            mart,
            [
                row[0]
                for row in in_calendar_df.selectExpr("appointment_date")
                .distinct()
                .collect()
            ],
        )


def set_calendar(mart: Layer, as_of: date) -> None:
    """Move the calendar to `as_of` if needed, and refresh the KPI table, if it exists, for added and removed dates."""
    changed_days = Calendar.around(as_of).days() ^ (
        get_stored_calendar(mart).days() if mart.has(DIM_DATE) else set()
    )
    if changed_days:
        write_calendar(mart, as_of)
        if mart.has(KPI_TABLE):
            refresh_kpi_days(mart, changed_days)

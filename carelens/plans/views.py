"""The KPI and detail views, defined both as SQL over a stored mart and as DataFrame plans over the source tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame

from carelens.functions import named_exprs
from carelens.functions.dates import WAIT_DAYS, date_parts
from carelens.functions.measures import measure_expr
from carelens.functions.status import outcome_code, outcome_flags
from carelens.operators.lookups import HotKeys, explode_salts_sql, salt_sql
from carelens.operators.packing import Packing
from carelens.plans.calendar import Calendar
from carelens.plans.star import (
    NON_PATIENT_DIMENSIONS,
    BOOKED_DATE,
    DIMENSIONS,
    FACT,
    TEXT_CODECS,
    Dimension,
    current_appointments,
    pack_current_appointments,
)
from carelens.plans.visits import filter_known_ids, kpi_visits
from carelens.schemas import Table
from carelens.session import DENSE_PARQUET, staged
from carelens.sources.extract import Inputs

# KPI rows are grouped by these exact strings, so entities with the same name are aggregated together.
KPI_NAMES = ("clinic_name", "provider_name", "specialty", "appt_type_name")

KPI_GROUP = {
    "appointment_date": "date",
    "cal_year": "int",
    "cal_month": "int",
    "month_name": "string",
    "cal_quarter": "int",
    **dict.fromkeys(KPI_NAMES, "string"),
}
_KPI_COUNTS = ("appt_count", "completed_count", "no_show_count", "cancel_count")
_KPI_PERCENTAGES = ("no_show_rate_pct", "cancel_rate_pct", "utilization_pct")
KPI_MEASURES = {
    **{name: measure_expr(name) for name in (*_KPI_COUNTS, *_KPI_PERCENTAGES)},
    "avg_wait_days": measure_expr("rounded_wait_days"),
}

KPI_VIEW = Table(
    "vw_appointment_kpi",
    {
        **KPI_GROUP,
        **dict.fromkeys(_KPI_COUNTS, "bigint"),
        **dict.fromkeys(_KPI_PERCENTAGES, "decimal(5,2)"),
        "avg_wait_days": "decimal(10,2)",
    },
)

# The patient id and record number are deliberately omitted because this view is exported from the warehouse.
DETAIL_VIEW = Table(
    "vw_appointment_detail",
    {
        "appointment_id": "bigint",
        "appointment_date": "date",
        "booked_date": "date",
        "wait_days": "int",
        "start_time": "string",
        "duration_mins": "int",
        "status": "string",
        "clinic_name": "string",
        "city": "string",
        "state_code": "string",
        "provider_name": "string",
        "specialty": "string",
        "appt_type_name": "string",
        "gender": "string",
        "zip_code": "string",
        "dob": "date",
    },
)


def view_definitions(
    scan_sql: Callable[[Table], str],
    calendar: Calendar,
    salt_count_sql: Callable[[Dimension], str | None],
) -> dict[str, str]:
    """Return the catalog SQL for both views, keyed by view name.

    Args:
        scan_sql: Returns the query that reads a mart table.
        salt_count_sql: Returns SQL for the number of salt buckets per dimension key, or None if no key is hot.
    """

    def star_join_sql(dimensions: tuple[Dimension, ...], *date_columns: str) -> str:
        fact_columns = ["*", f"{BOOKED_DATE} AS booked_date"]
        joins = []
        for dimension in dimensions:
            lookup = scan_sql(dimension.table)
            keys = dimension.key
            if salt_count := salt_count_sql(dimension):
                salt = f"{dimension.subject}_salt"
                fact_columns.append(
                    f"{salt_sql('appointment_id', salt_count)} AS {salt}"
                )
                lookup = f"SELECT *, {explode_salts_sql(salt_count)} AS {salt} FROM ({lookup})"
                keys = f"{keys}, {salt}"
            joins.append(f"JOIN ({lookup}) USING ({keys})")
        facts_sql = f"SELECT {', '.join(fact_columns)} FROM ({scan_sql(FACT)})"
        return f"FROM ({facts_sql}) {' '.join(joins)} WHERE {calendar.covers(*date_columns)}"

    kpi_exprs = {**date_parts("appointment_date"), **KPI_MEASURES}
    kpi_columns = ", ".join(
        f"{kpi_exprs.get(name, name)} AS {name}" for name in KPI_VIEW.columns
    )
    group_by = ", ".join(("appointment_date", *KPI_NAMES))
    detail_columns = ", ".join(DETAIL_VIEW.columns)
    return {
        KPI_VIEW.name: f"SELECT {kpi_columns} {star_join_sql(NON_PATIENT_DIMENSIONS, 'appointment_date')} GROUP BY {group_by}",
        DETAIL_VIEW.name: f"SELECT {detail_columns} {star_join_sql(DIMENSIONS, 'appointment_date', 'booked_date')}",
    }


def aggregate_kpis(visits_df: DataFrame) -> DataFrame:
    """Aggregate visits or facts that have the `KPI_NAMES` columns into KPI view rows."""
    grouped = visits_df.groupBy("appointment_date", *KPI_NAMES)
    return grouped.agg(
        *named_exprs(**date_parts("appointment_date"), **KPI_MEASURES)
    ).selectExpr(*KPI_VIEW.columns)


def build_kpi_rows(inputs: Inputs, as_of: date) -> DataFrame:
    """Build the KPI view from the source tables."""
    return aggregate_kpis(kpi_visits(inputs, as_of, *KPI_NAMES))


def build_detail_rows(inputs: Inputs, as_of: date) -> DataFrame:
    """Build the detail view from the source tables."""
    return with_details(
        current_appointments(inputs.appointments), inputs, as_of
    ).selectExpr(*DETAIL_VIEW.columns)


@contextmanager
def both_views(inputs: Inputs, as_of: date) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the KPI and detail views from one staged join result. Both are only valid inside the `with` block."""
    calendar = Calendar.around(as_of)
    current_df, unpack = pack_current_appointments(
        inputs.appointments, Packing(inputs.appointments, texts=TEXT_CODECS)
    )
    in_range_df = unpack.only(current_df, "appointment_date").where(
        calendar.covers("appointment_date")
    )
    joined_df = unpack(
        filter_known_ids(in_range_df, inputs, *DETAIL_VIEW.columns, unpack=unpack)
    )
    details_df = joined_df.selectExpr("*", f"{WAIT_DAYS} AS wait_days").selectExpr(
        *DETAIL_VIEW.columns
    )
    # Sort so that repeated names compress well in the staged copy and in the KPI aggregation's shuffle.
    sort_columns = (
        "clinic_name",
        "specialty",
        "provider_name",
        "appt_type_name",
        "appointment_date",
    )
    with staged(
        details_df.sortWithinPartitions(*sort_columns), **DENSE_PARQUET
    ) as staged_df:
        yield _aggregate_sorted_kpis(staged_df), staged_df.where(
            calendar.covers("booked_date")
        )


def with_details(current_df: DataFrame, inputs: Inputs, as_of: date) -> DataFrame:
    """Filter current appointments to those in the detail view, and add the view's remaining columns."""
    in_range_df = current_df.where(
        Calendar.around(as_of).covers("appointment_date", "booked_date")
    )
    return filter_known_ids(in_range_df, inputs, *DETAIL_VIEW.columns).selectExpr(
        "*", f"{WAIT_DAYS} AS wait_days"
    )


def _aggregate_sorted_kpis(details_df: DataFrame) -> DataFrame:
    """Aggregate detail rows that are sorted by name into KPI view rows.

    Repartitioning by clinic and provider keeps their rows adjacent, so the names compress well in the
    shuffle. Hot keys with too many rows for one task are pre-aggregated before the shuffle instead.
    """
    keys = ("clinic_name", "provider_name")
    is_hot_key = (
        f"{HotKeys(details_df, ', '.join(keys)).salts(', '.join(keys)) or 1} > 1"
    )
    visits_df = details_df.selectExpr(
        *KPI_NAMES,
        f"{outcome_code('status')} AS outcome",
        "appointment_date",
        "wait_days",
    )
    hot_kpis_df, other_kpis_df = (
        aggregate_kpis(df.select("*", *named_exprs(**outcome_flags("outcome"))))
        for df in (
            visits_df.where(is_hot_key),
            visits_df.where(f"NOT {is_hot_key}").repartition(*keys),
        )
    )
    return other_kpis_df.union(hot_kpis_df)

"""Streaming monitors for daily KPIs, feed health and repeat no-show alerts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from carelens.functions import named_exprs
from carelens.functions.dates import hour_start
from carelens.functions.measures import (
    ADDITIVE_MEASURES,
    rollup_measure_columns,
    rollup_measure_expr,
)
from carelens.functions.status import STATUS_BY_FLAG, has_status
from carelens.operators.versions import changes_from
from carelens.plans.calendar import DEFAULT_AS_OF, Calendar
from carelens.plans.visits import HAS_UNKNOWN_ID, current_visits, with_unknown_flags
from carelens.schemas import APPOINTMENTS, Table
from carelens.session import run_concurrently, staged
from carelens.sources.extract import Inputs, read_inputs, stream_source
from carelens.sources.layer import Layer, get_affected_partitions
from carelens.streaming.runner import run_stream
from carelens.warehouse.layout import Warehouse
from carelens.warehouse.merging import apply_changes, fold_in, parts_holding

_TRACKED_COLUMNS = {
    "appointment_id": "bigint",
    "created_at": "timestamp_ntz",
    "appointment_date": "date",
}

# Each appointment's current contribution to a live metric, stored so that a newer version can retract it.
COUNTED_VISITS = Table(
    "counted_visits",
    {
        **_TRACKED_COLUMNS,
        "clinic_id": "bigint",
        "wait_days": "int",
        **dict.fromkeys(
            ("is_completed", "is_no_show", "is_canceled", "is_counted"), "boolean"
        ),
    },
    month_of="appointment_date",
)
WATCHED_VISITS = Table(
    "watched_visits",
    {**_TRACKED_COLUMNS, "patient_id": "bigint", "is_no_show": "boolean"},
    month_of="appointment_date",
)

DAILY_KPI = Table(
    "daily_clinic_kpi",
    {
        "clinic_id": "bigint",
        "appointment_date": "date",
        **dict.fromkeys(ADDITIVE_MEASURES, "bigint"),
        "no_show_rate_pct": "decimal(5,2)",
        "avg_wait_days": "decimal(10,2)",
    },
)
NO_SHOW_DAYS = Table(
    "no_show_days",
    {"patient_id": "bigint", "appointment_date": "date", "no_shows": "bigint"},
    ranges_of="patient_id",
)
ALERTS = Table(
    "repeat_no_show_alerts",
    {
        "patient_id": "bigint",
        "first_alert_date": "date",
        "last_alert_date": "date",
        "peak_no_shows": "bigint",
    },
    ranges_of="patient_id",
)

_FEED_COUNTS = {
    "row_count": "count(*)",
    "unknown_id_count": f"count_if({HAS_UNKNOWN_ID})",
    "other_status_count": f"count_if(NOT {has_status('status', *STATUS_BY_FLAG.values())})",
    "booked_after_count": "count_if(booked_date > appointment_date)",
}
FEED_HOURS = Table(
    "feed_hours",
    {"hour_start": "timestamp_ntz", **dict.fromkeys(_FEED_COUNTS, "bigint")},
)


def track_versions(
    live: Layer,
    table: Table,
    visits_df: DataFrame,
    on_change: Callable[[DataFrame], None],
) -> None:
    """Upsert the latest visit versions into `table`, and pass added and retracted rows to `on_change` with a `sign`."""
    if not live.has(table):
        live.replace(table, visits_df)
        on_change(live.read(table).selectExpr("*", "1 AS sign"))
        return
    with (
        staged(table.conform(visits_df)) as incoming_df,
        changes_from(
            parts_holding(live, table, incoming_df), incoming_df, "appointment_id"
        ) as changes,
    ):
        run_concurrently(
            live.spark,
            [
                partial(apply_changes, live, table, changes),
                partial(on_change, changes.signed()),
            ],
        )


def update_daily_kpi(live: Layer, inputs: Inputs) -> None:
    """Add the batch in `inputs.appointments` to the daily totals and retract the versions it supersedes."""
    group_keys = ("clinic_id", "appointment_date")

    def aggregate_kpis(totals_df: DataFrame) -> DataFrame:
        measures = rollup_measure_columns(
            *ADDITIVE_MEASURES,
            "no_show_rate_pct",
            avg_wait_days=rollup_measure_expr("rounded_wait_days"),
        )
        return totals_df.groupBy(*group_keys).agg(*measures).where("appt_count > 0")

    def apply_deltas(changes_df: DataFrame) -> None:
        signed_totals = named_exprs(
            appt_count="sum(sign)",
            completed_count="sum(IF(is_completed, sign, 0))",
            no_show_count="sum(IF(is_no_show, sign, 0))",
            cancel_count="sum(IF(is_canceled, sign, 0))",
            wait_days_sum="sum(sign * wait_days)",
        )
        fold_in(
            live,
            DAILY_KPI,
            changes_df.where("is_counted").groupBy(*group_keys).agg(*signed_totals),
            aggregate_kpis,
        )

    visits_df = with_unknown_flags(current_visits(inputs.appointments), inputs)
    track_versions(
        live,
        COUNTED_VISITS,
        visits_df.select("*", *named_exprs(is_counted=f"NOT {HAS_UNKNOWN_ID}")),
        apply_deltas,
    )


def update_feed_hours(live: Layer, inputs: Inputs) -> None:
    """Add every row of the batch in `inputs.appointments` to the hourly feed counts, by `created_at`."""

    def aggregate_by_hour(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy("hour_start").agg(
            *named_exprs(**{name: f"sum({name})" for name in _FEED_COUNTS})
        )

    # Duplicate rows are all counted here, and only their position in the files distinguishes them.
    indexed_df = inputs.appointments.selectExpr(
        "*", "monotonically_increasing_id() AS position"
    )
    flagged_df = with_unknown_flags(indexed_df, inputs, spread_by="position")
    hourly_df = flagged_df.groupBy(
        *named_exprs(hour_start=hour_start("created_at"))
    ).agg(*named_exprs(**_FEED_COUNTS))
    fold_in(live, FEED_HOURS, hourly_df, aggregate_by_hour)


def compute_repeat_alerts(
    daily_no_shows_df: DataFrame, threshold: int, window_days: int
) -> DataFrame:
    """Return the patients whose daily no-show counts add up to at least `threshold` within `window_days`."""
    window_spec = f"PARTITION BY patient_id ORDER BY unix_date(appointment_date) RANGE {window_days - 1} PRECEDING"
    return (
        daily_no_shows_df.selectExpr(
            "*", f"sum(no_shows) OVER ({window_spec}) AS recent"
        )
        .where(f"recent >= {threshold}")
        .groupBy("patient_id")
        .agg(
            *named_exprs(
                first_alert_date="min(appointment_date)",
                last_alert_date="max(appointment_date)",
                peak_no_shows="max(recent)",
            )
        )
    )


def update_alerts(
    live: Layer, batch: DataFrame, threshold: int, window_days: int
) -> None:
    """Apply a batch to the no-show counts per patient and day, and recompute alerts for the affected patients."""
    group_keys = ("patient_id", "appointment_date")

    def aggregate_no_shows(counts_df: DataFrame) -> DataFrame:
        return (
            counts_df.groupBy(*group_keys)
            .agg(*named_exprs(no_shows="sum(no_shows)"))
            .where("no_shows != 0")
        )

    def apply_deltas(changes_df: DataFrame) -> None:
        with staged(
            aggregate_no_shows(
                changes_df.where("is_no_show").selectExpr(
                    *group_keys, "sign AS no_shows"
                )
            )
        ) as deltas_df:
            fold_in(live, NO_SHOW_DAYS, deltas_df, aggregate_no_shows)
            affected_ids_df = deltas_df.selectExpr("patient_id")
            partitions = get_affected_partitions(ALERTS, deltas_df)
            daily_no_shows_df = live.read(NO_SHOW_DAYS, partitions).join(
                affected_ids_df, "patient_id", "semi"
            )
            unaffected_df = live.read(ALERTS, partitions).join(
                affected_ids_df, "patient_id", "anti"
            )
            live.replace(
                ALERTS,
                unaffected_df.unionByName(
                    compute_repeat_alerts(daily_no_shows_df, threshold, window_days)
                ),
                partitions,
            )

    track_versions(live, WATCHED_VISITS, current_visits(batch), apply_deltas)


def stream_daily_clinic_kpi(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    every: str | None = None,
) -> DataFrame:
    """Maintain live KPIs per clinic and day. A newer appointment version, however late, retracts the older one.

    A version is counted only if its IDs are known when it arrives. All dates are stored, but only those in the
    calendar around `as_of` are returned, so a far-future booking appears once the calendar covers it.
    """

    def apply_batch(live: Layer, batch: DataFrame) -> None:
        update_daily_kpi(
            live, replace(read_inputs(spark, source_dir), appointments=batch)
        )

    daily_kpi_df = _run_monitor(
        spark, source_dir, target, DAILY_KPI, apply_batch, every
    )
    return daily_kpi_df.where(Calendar.around(as_of).covers("appointment_date")).drop(
        "wait_days_sum"
    )


def stream_feed_monitor(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Monitor hourly feed health: row volume, unknown IDs, unrecognized statuses and invalid booking dates."""

    def apply_batch(live: Layer, batch: DataFrame) -> None:
        update_feed_hours(
            live, replace(read_inputs(spark, source_dir), appointments=batch)
        )

    return _run_monitor(spark, source_dir, target, FEED_HOURS, apply_batch, every)


def stream_repeat_no_show_alerts(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    every: str | None = None,
    threshold: int = 3,
    window_days: int = 90,
) -> DataFrame:
    """Maintain live alerts for patients with repeated no-shows. Alerts invalidated by a correction are retracted."""
    apply_batch = partial(update_alerts, threshold=threshold, window_days=window_days)
    return _run_monitor(spark, source_dir, target, ALERTS, apply_batch, every)


def _run_monitor(
    spark: SparkSession,
    source_dir: str,
    target: str | None,
    table: Table,
    apply_batch: Callable[[Layer, DataFrame], None],
    every: str | None,
) -> DataFrame:
    """Stream the appointment feed into the live layer named after `table`, and return that table."""
    open_layer = partial(Warehouse(spark, target).live, table.name)
    run_stream(
        stream_source(spark, source_dir, APPOINTMENTS),
        table.name,
        open_layer,
        apply_batch,
        every,
    )
    return open_layer().read(table)

"""KPI rollups over longer periods and at coarser grains than the daily view."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, GroupedData, SparkSession

from carelens.functions import named_exprs
from carelens.functions.dates import (
    date_literal,
    month_start,
    explode_periods,
    week_start,
)
from carelens.functions.measures import (
    CORE_KPIS,
    NO_SHOW_MEASURES,
    ADDITIVE_MEASURES,
    measure_columns,
    rollup_measure_columns,
)
from carelens.functions.ratios import ratio
from carelens.operators.sketches import merged_estimate_sql, sketch_sql
from carelens.plans.calendar import DEFAULT_AS_OF, Calendar
from carelens.plans.visits import WAS_DUE, kpi_visits
from carelens.schemas import Table
from carelens.sources.extract import read_inputs
from carelens.warehouse.layout import Warehouse

MONTHLY_PATIENTS = Table(
    "monthly_patients",
    {
        "clinic_id": "bigint",
        "month_start": "date",
        "visit_count": "bigint",
        "patients": "binary",
    },
)


def kpi_period_rollup(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Roll up the four core KPIs per clinic by month, quarter, year and overall."""
    monthly = _aggregate_by_clinic_month(
        kpi_visits(read_inputs(spark, source_dir), as_of), **ADDITIVE_MEASURES
    )
    return _group_by_period(monthly, "month", "quarter", "year", "total").agg(
        *rollup_measure_columns(*CORE_KPIS)
    )


def distinct_patients_approx(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Count completed visits and estimate distinct patients per clinic by month, quarter and year.

    One sketch of patient IDs is stored per clinic and month. Longer periods merge the stored
    sketches, which counts returning patients once and avoids rescanning the appointments.
    """
    completed_visits = kpi_visits(read_inputs(spark, source_dir), as_of).where(
        "is_completed"
    )
    monthly = _aggregate_by_clinic_month(
        completed_visits, visit_count="count(*)", patients=sketch_sql("patient_id")
    )
    extracts = Warehouse(spark, target).extracts()
    extracts.replace(MONTHLY_PATIENTS, monthly)
    extracts.publish()
    by_period = _group_by_period(
        extracts.read(MONTHLY_PATIENTS), "month", "quarter", "year"
    )
    return by_period.agg(
        *named_exprs(
            visit_count="sum(visit_count)",
            approx_patients=merged_estimate_sql("patients"),
        )
    )


def rolling_no_show_rate(
    spark: SparkSession,
    source_dir: str,
    as_of: date = DEFAULT_AS_OF,
    window_days: int = 28,
) -> DataFrame:
    """Compute each clinic's rolling no-show rate for every calendar day, with the previous window's rate."""
    calendar = Calendar.around(as_of)
    daily = (
        kpi_visits(read_inputs(spark, source_dir), as_of)
        .groupBy("clinic_id", *named_exprs(day="appointment_date"))
        .agg(*measure_columns("appt_count", "no_show_count"))
    )
    # Fill date gaps: each row generates the missing dates after it, and a clinic's first row also those before it.
    day_window = "OVER (PARTITION BY clinic_id ORDER BY day)"
    gap_filled = daily.selectExpr(
        "*",
        f"IF(lag(day) {day_window} IS NULL, {date_literal(calendar.first)}, day) AS first_day",
        f"coalesce(date_sub(lead(day) {day_window}, 1), {date_literal(calendar.last)}) AS last_day",
    ).selectExpr("*", "explode(sequence(first_day, last_day)) AS cal_date")

    calendar_window = "PARTITION BY clinic_id ORDER BY cal_date"
    rolling_sums = {
        column: f"sum(IF(cal_date = day, {column}, 0)) OVER ({calendar_window} ROWS {window_days - 1} PRECEDING)"
        for column in ("appt_count", "no_show_count")
    }
    return (
        gap_filled.select("clinic_id", "cal_date", *named_exprs(**rolling_sums))
        .selectExpr("*", f"{ratio('no_show_count', 'appt_count')} AS no_show_rate")
        .selectExpr(
            "*",
            f"lag(no_show_rate, {window_days}) OVER ({calendar_window}) AS previous_rate",
        )
    )


def no_show_control_chart(
    spark: SparkSession,
    source_dir: str,
    as_of: date = DEFAULT_AS_OF,
    baseline_weeks: int = 26,
    limit: float = 3.0,
) -> DataFrame:
    """Flag weeks in which a clinic's no-show rate deviates significantly from its baseline.

    Weeks start on Monday, and the baseline is the clinic's own rate over the preceding weeks. `z_score`
    is the two-proportion z-test statistic, so a small clinic needs a larger change to be flagged. Only
    completed visits and no-shows are included, so open bookings do not dilute the latest weeks.
    """
    weekly = (
        kpi_visits(read_inputs(spark, source_dir), as_of)
        .where(WAS_DUE)
        .groupBy("clinic_id", *named_exprs(week_start=week_start("appointment_date")))
        .agg(*measure_columns(*NO_SHOW_MEASURES))
    )
    frame = f"RANGE BETWEEN {7 * baseline_weeks} PRECEDING AND 1 PRECEDING"
    baseline_window = (
        f"OVER (PARTITION BY clinic_id ORDER BY unix_date(week_start) {frame})"
    )
    pooled_rate = "((no_show_count + earlier_no_shows) / (appt_count + earlier_count))"
    standard_error = f"sqrt({pooled_rate} * (1 - {pooled_rate}) * (1 / appt_count + 1 / earlier_count))"
    baseline_columns = named_exprs(
        earlier_count=f"sum(appt_count) {baseline_window}",
        earlier_no_shows=f"sum(no_show_count) {baseline_window}",
    )
    return (
        weekly.select("*", *baseline_columns)
        .selectExpr("*", "earlier_no_shows / earlier_count AS baseline_rate")
        .selectExpr(
            "*", f"{ratio('no_show_rate - baseline_rate', standard_error)} AS z_score"
        )
        .selectExpr("*", f"coalesce(abs(z_score) > {limit}D, false) AS is_unusual")
        .drop("earlier_count", "earlier_no_shows")
    )


def _aggregate_by_clinic_month(visits: DataFrame, **aggregates: str) -> DataFrame:
    return visits.groupBy(
        "clinic_id", *named_exprs(month_start=month_start("appointment_date"))
    ).agg(*named_exprs(**aggregates))


def _group_by_period(monthly: DataFrame, *grains: str) -> GroupedData:
    return monthly.selectExpr("*", explode_periods("month_start", grains)).groupBy(
        "clinic_id", "period_grain", "period_label"
    )

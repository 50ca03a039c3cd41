"""Wait times between booking and visit. All statuses and negative waits are included."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carelens.functions import named_exprs
from carelens.functions.bands import WAIT_BANDS
from carelens.functions.dates import month_start
from carelens.functions.measures import OUTCOME_RATES, measure_columns
from carelens.operators.percentiles import cumulative_histogram, percentile_sql
from carelens.plans.calendar import DEFAULT_AS_OF
from carelens.plans.visits import get_detail_visits
from carelens.sources.extract import read_inputs

_PERCENTILES = {
    f"p{percent}_days": percentile_sql("wait_days", percent) for percent in (50, 90, 99)
}


def summarize_waits(visits: DataFrame, *group_keys: str) -> DataFrame:
    """Compute wait statistics per group: count, mean, percentiles, maximum and count over 30 days."""
    histogram = cumulative_histogram(visits, group_keys, "wait_days")
    return histogram.groupBy(*group_keys).agg(
        *named_exprs(
            appt_count="sum(count)",
            avg_wait_days="sum(count * wait_days) / sum(count)",
            **_PERCENTILES,
            max_days="max(wait_days)",
            over_30_count="sum(IF(wait_days > 30, count, 0))",
        )
    )


def wait_days_distribution(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Summarize the wait time distribution per specialty and appointment type."""
    group_keys = ("specialty", "appt_type_name")
    return summarize_waits(
        get_detail_visits(read_inputs(spark, source_dir), as_of, *group_keys),
        *group_keys,
    )


def wait_percentiles_approx(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute p50, p90 and p99 wait times per clinic and month.

    Approximate percentiles would suffice, but waits are whole days bounded by the calendar range,
    so a histogram is both exact and smaller than a quantile sketch.
    """
    visits = get_detail_visits(read_inputs(spark, source_dir), as_of)
    visits_with_month = visits.select(
        "*", *named_exprs(month_start=month_start("appointment_date"))
    )
    group_keys = ("clinic_id", "month_start")
    return summarize_waits(visits_with_month, *group_keys).selectExpr(
        *group_keys, "appt_count", *_PERCENTILES
    )


def no_show_by_wait_band(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute no-show, cancellation and completion rates by specialty and wait band."""
    return (
        get_detail_visits(read_inputs(spark, source_dir), as_of, "specialty")
        .groupBy("specialty", *named_exprs(wait_band=WAIT_BANDS.label("wait_days")))
        .agg(*measure_columns("appt_count", *OUTCOME_RATES))
    )

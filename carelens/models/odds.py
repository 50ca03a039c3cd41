"""No-show odds ratios for appointment timing features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelens.functions import named_exprs
from carelens.models.logistic import (
    INTERCEPT,
    coefficient_rows_sql,
    fit_logistic,
    refine_fit,
)
from carelens.plans.visits import START_HOUR, WAS_DUE, current_visits
from carelens.schemas import APPOINTMENTS
from carelens.session import materialize
from carelens.sources.extract import read_source

TIMING_TERMS = {
    "log_wait": "ln(1 + greatest(wait_days, 0))",
    "early": f"{START_HOUR} < 10",
    "late": f"{START_HOUR} >= 16",
    "monday": "weekday(appointment_date) = 0",
    "friday": "weekday(appointment_date) = 4",
    "weekend": "weekday(appointment_date) >= 5",
}


def compute_odds_ratios(visits: DataFrame) -> DataFrame:
    """Fit a logistic regression of no-shows on timing and return one odds ratio per term.

    The result is empty unless both outcomes occur. Each coefficient has a standard normal prior,
    which keeps it finite on sparse data.
    """
    grouped_counts = materialize(
        visits.where(WAS_DUE)
        .groupBy("is_no_show", *named_exprs(**TIMING_TERMS))
        .count()
    )
    totals = grouped_counts.selectExpr(
        "sum(count) AS appt_count",
        "count(DISTINCT is_no_show) = 2 AS has_both_outcomes",
    )
    appt_count, has_both_outcomes = totals.first()
    coefficients = {INTERCEPT: 0.0}
    if has_both_outcomes:
        initial_fit = fit_logistic(
            grouped_counts,
            list(TIMING_TERMS),
            "is_no_show",
            penalty=1 / appt_count,
            tolerance=1e-10,
        )
        coefficients = refine_fit(
            grouped_counts, initial_fit, "is_no_show", penalty=1 / appt_count
        )
    coefficient_rows = totals.where("has_both_outcomes").selectExpr(
        coefficient_rows_sql(coefficients), "appt_count"
    )
    return coefficient_rows.selectExpr(
        "term", "exp(coefficient) AS odds_ratio", "appt_count"
    )


def no_show_odds_ratios(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return adjusted no-show odds ratios for wait time, time of day and weekday."""
    return compute_odds_ratios(
        current_visits(read_source(spark, source_dir, APPOINTMENTS))
    )

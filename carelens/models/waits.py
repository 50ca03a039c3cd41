"""Wait time prediction for appointment requests."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carelens.functions import named_exprs
from carelens.functions.dates import date_literal
from carelens.models.risk import DEFAULT_HOLDOUT_START
from carelens.operators.lookups import join_lookup
from carelens.operators.percentiles import accumulate_counts, percentile_sql
from carelens.plans.visits import known_visits
from carelens.session import materialize
from carelens.sources.extract import read_inputs

# Grouping hierarchy, coarsest to finest: each level adds the next column.
_LEVELS = ("appt_type_id", "specialty")
# The booking count at which a group's median has the same weight as its parent level's estimate.
_PRIOR_BOOKINGS = 30


def fit_median_waits(history: DataFrame) -> DataFrame:
    """Compute the exact median wait and booking count overall, per type, and per type and specialty.

    `depth` is the number of level columns that a row is grouped by.
    """
    histogram = history.groupBy(*_LEVELS, "wait_days").count()
    grouping_sets = [
        [*_LEVELS[:depth], "wait_days"] for depth in range(len(_LEVELS) + 1)
    ]
    level_histograms = histogram.groupingSets(grouping_sets, *_LEVELS, "wait_days").agg(
        *named_exprs(
            depth=f"{len(_LEVELS)} - bit_count(grouping_id())", count="sum(count)"
        )
    )
    group_cols = ("depth", *_LEVELS)
    cumulative = accumulate_counts(level_histograms, group_cols, "wait_days")
    medians = cumulative.groupBy(*group_cols).agg(
        *named_exprs(median=percentile_sql("wait_days", 50), bookings="sum(count)")
    )
    return materialize(medians)


def predict_waits(medians: DataFrame, requests: DataFrame) -> DataFrame:
    """Add `predicted_days`: the overall median blended with each finer level's median, weighted by sample size.

    Medians are used because they minimise the absolute error, and waits have a long tail.
    """
    overall = medians.where("depth = 0").first()
    predictions = requests.selectExpr(
        "*", f"{overall.median if overall else 0}D AS predicted_days"
    )
    adjustment_sql = f"coalesce((median - predicted_days) * bookings / (bookings + {_PRIOR_BOOKINGS}), 0)"
    for depth in range(1, len(_LEVELS) + 1):
        level_medians = medians.where(f"depth = {depth}").selectExpr(
            *_LEVELS[:depth], "median", "bookings"
        )
        joined = join_lookup(
            predictions, level_medians, _LEVELS[:depth], "left", origin=requests
        )
        predictions = joined.selectExpr(
            *requests.columns, f"predicted_days + {adjustment_sql} AS predicted_days"
        )
    return predictions


def wait_days_model(
    spark: SparkSession, source_dir: str, holdout_start: date = DEFAULT_HOLDOUT_START
) -> DataFrame:
    """Train on bookings made before `holdout_start`, and return predicted and actual waits for the holdout set.

    Predictions use only the appointment type and provider specialty. Negative waits are recording
    errors and are excluded.
    """
    visits = known_visits(read_inputs(spark, source_dir), "specialty").where(
        "wait_days >= 0"
    )
    is_history = f"booked_date < {date_literal(holdout_start)} AS is_history"
    bookings = materialize(
        visits.selectExpr("appointment_id", *_LEVELS, "wait_days", is_history)
    )
    predictions = predict_waits(
        fit_median_waits(bookings.where("is_history")), bookings.where("NOT is_history")
    )
    return predictions.selectExpr("appointment_id", "wait_days", "predicted_days")

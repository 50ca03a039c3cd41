"""No-show risk model.

A logistic regression on appointment timing, patient age and season gives a baseline estimate. Its
log-odds are then adjusted by clinic, provider and patient history effects, in that order. Training
takes a small, fixed number of passes over the history, and the status of the visit being scored is
never used as a feature.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from carelens.functions import named_exprs
from carelens.functions.bands import AGE_BANDS, OLDEST_AGE
from carelens.functions.dates import age_in_years, date_literal
from carelens.models.logistic import (
    INTERCEPT,
    coefficient_rows_sql,
    fit_logistic,
    log_odds,
)
from carelens.models.odds import TIMING_TERMS
from carelens.operators.lookups import join_lookup
from carelens.plans.calendar import DEFAULT_AS_OF, Calendar
from carelens.plans.visits import WAS_DUE, known_visits
from carelens.schemas import Table
from carelens.session import materialize, staged
from carelens.sources.extract import Inputs, read_inputs
from carelens.sources.layer import Layer
from carelens.warehouse.layout import Warehouse

DEFAULT_HOLDOUT_START = date(2025, 12, 1)

RISK_COEFFICIENTS = Table("coefficients", {"term": "string", "coefficient": "double"})
UPCOMING_RISKS = Table(
    "upcoming_risks",
    {
        "appointment_id": "bigint",
        "patient_id": "bigint",
        "provider_id": "bigint",
        "clinic_id": "bigint",
        "appointment_date": "date",
        "start_second": "int",
        "duration_mins": "int",
        "risk": "double",
    },
)

# Every term has low cardinality, so visits aggregate into a bounded number of groups for fitting.
RISK_TERMS = {
    **TIMING_TERMS,
    "log_wait": f"rint(4 * {TIMING_TERMS['log_wait']}) / 4",
    "booked_after_visit": "wait_days < 0",
    "season_sine": "sin(pi() * month(appointment_date) / 6)",
    "season_cosine": "cos(pi() * month(appointment_date) / 6)",
    **{
        f"age_band_{index}": f"age_band = {index}"
        for index in range(len(AGE_BANDS.labels))
    },
}

# Prior weight per entity key, broadest first: the visit count at which the observed rate gets 50% weight.
HISTORY_PRIOR_WEIGHTS = {"clinic_id": 200, "provider_id": 100, "patient_id": 12}

_RISK_SQL = "1 / (1 + exp(-log_odds))"


def build_risk_features(inputs: Inputs, condition: str) -> DataFrame:
    """Build model features for the known visits matching `condition`, materialized for repeated passes."""
    visits = known_visits(inputs, "dob").where(condition)
    visits_with_age = visits.select(
        "*", *named_exprs(age=age_in_years("dob", "appointment_date"))
    )
    age_band = f"IF(age <= {OLDEST_AGE}, {AGE_BANDS.index('age')}, -1) AS age_band"
    schedule_cols = (name for name in UPCOMING_RISKS.columns if name != "risk")
    return materialize(
        visits_with_age.selectExpr(*schedule_cols, "wait_days", age_band, "is_no_show")
    )


def train_risk_model(model: Layer, history: DataFrame) -> None:
    """Fit the model on attended and no-show visits, and save its coefficients and history effects to a layer."""
    coefficients = _fit_coefficients(history)
    model.replace(
        RISK_COEFFICIENTS,
        model.spark.sql(f"SELECT {coefficient_rows_sql(coefficients)}"),
    )
    fitted_keys: list[str] = []
    for entity_key, prior_weight in HISTORY_PRIOR_WEIGHTS.items():
        entity_stats = (
            _with_log_odds(model, history, coefficients, fitted_keys)
            .groupBy(entity_key)
            .agg(
                *named_exprs(
                    due="count(*)",
                    missed="count_if(is_no_show)",
                    expected=f"avg({_RISK_SQL})",
                )
            )
            .selectExpr(
                "*",
                f"(missed + {prior_weight} * expected) / (due + {prior_weight}) AS believed",
            )
        )
        shift_sql = (
            "ln(believed) - log1p(-believed) - ln(expected) + log1p(-expected) AS shift"
        )
        model.replace(
            _history_effects_table(entity_key),
            entity_stats.selectExpr(entity_key, shift_sql),
        )
        fitted_keys.append(entity_key)
    model.publish()


def score_risk(model: Layer, visits: DataFrame) -> DataFrame:
    """Score visits with the saved model, adding a `risk` column."""
    coefficients = dict(model.read(RISK_COEFFICIENTS).collect())
    if not coefficients:
        raise FileNotFoundError(f"No risk model has been saved in {model.path}.")
    return _with_log_odds(
        model, visits, coefficients, HISTORY_PRIOR_WEIGHTS
    ).selectExpr(*visits.columns, f"{_RISK_SQL} AS risk")


def score_upcoming(model: Layer, inputs: Inputs, as_of: date) -> DataFrame:
    """Train on visits through `as_of`, then save and return risk scores for later bookings in the calendar."""
    is_past = f"appointment_date <= {date_literal(as_of)}"
    horizon = Calendar(as_of + timedelta(days=1), Calendar.around(as_of).last)
    is_upcoming = (
        f"{horizon.covers('appointment_date')} AND NOT (is_canceled OR is_rescheduled)"
    )
    visits = build_risk_features(
        inputs, f"({is_past} AND {WAS_DUE}) OR ({is_upcoming})"
    )
    train_risk_model(model, visits.where(is_past))
    model.replace(UPCOMING_RISKS, score_risk(model, visits.where(f"NOT {is_past}")))
    model.publish()
    return model.read(UPCOMING_RISKS)


def no_show_risk_model(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    holdout_start: date = DEFAULT_HOLDOUT_START,
) -> DataFrame:
    """Train and save the risk model on visits before `holdout_start`, and score the holdout set.

    Each holdout visit is returned with its actual outcome, so the model can be evaluated before use.
    """
    model = Warehouse(spark, target).model("holdout_risk")
    visits = build_risk_features(read_inputs(spark, source_dir), WAS_DUE)
    is_history = f"appointment_date < {date_literal(holdout_start)}"
    train_risk_model(model, visits.where(is_history))
    return score_risk(model, visits.where(f"NOT {is_history}")).selectExpr(
        "appointment_id", "is_no_show", "risk"
    )


def upcoming_no_show_forecast(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Save risk scores for active bookings in the next 30 days, and return expected no-shows per clinic and day."""
    risks = score_upcoming(
        Warehouse(spark, target).model("upcoming_risk"),
        read_inputs(spark, source_dir),
        as_of,
    )
    by_clinic_day = risks.groupBy("clinic_id", "appointment_date")
    return by_clinic_day.agg(
        *named_exprs(booked_count="count(*)", expected_no_shows="sum(risk)")
    )


def _fit_coefficients(history: DataFrame) -> dict[str, float]:
    """Fit the regression with a weak prior that only matters on small samples.

    Falls back to an intercept-only model unless both outcomes occur.
    """
    with staged(
        history.groupBy("is_no_show", *named_exprs(**RISK_TERMS)).count()
    ) as grouped_counts:
        outcome_counts = dict(
            grouped_counts.groupBy("is_no_show").sum("count").collect()
        )
        no_show_count = outcome_counts.get(True, 0)
        attended_count = outcome_counts.get(False, 0)
        if not (no_show_count and attended_count):
            return {INTERCEPT: math.log((no_show_count + 0.5) / (attended_count + 4.5))}
        return fit_logistic(
            grouped_counts,
            list(RISK_TERMS),
            "is_no_show",
            penalty=10 / (no_show_count + attended_count),
            tolerance=1e-5,
        )


def _history_effects_table(entity_key: str) -> Table:
    return Table(f"records_by_{entity_key}", {entity_key: "bigint", "shift": "double"})


def _with_log_odds(
    model: Layer,
    visits: DataFrame,
    coefficients: Mapping[str, float],
    entity_keys: Iterable[str],
) -> DataFrame:
    scored = visits.selectExpr("*", f"{log_odds(RISK_TERMS, coefficients)} AS log_odds")
    for entity_key in entity_keys:
        joined = join_lookup(
            scored,
            model.read(_history_effects_table(entity_key)),
            entity_key,
            "left",
            origin=visits,
        )
        scored = joined.selectExpr(
            *visits.columns, "log_odds + coalesce(shift, 0) AS log_odds"
        )
    return scored

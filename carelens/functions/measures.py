"""Measure definitions: the single source of truth for the counts and rates in every report and view.

Input rows must have the status flags and `wait_days`. Measures ending in `_pct` range from 0
to 100 and are rounded to two decimal places; rates range from 0 to 1 and are not rounded.
Utilization is the fraction of appointments that were completed.
"""

from __future__ import annotations

from pyspark.sql import Column

from carelens.functions import named_exprs
from carelens.functions.ratios import percent, ratio, rounded_ratio

# Additive measures can be summed across groups, which rollups and streaming jobs rely on.
ADDITIVE_MEASURES = {
    "appt_count": "count(*)",
    "completed_count": "count_if(is_completed)",
    "no_show_count": "count_if(is_no_show)",
    "cancel_count": "count_if(is_canceled)",
    "wait_days_sum": "sum(wait_days)",
}

# Templates for derived measures. Placeholders in braces refer to additive measures.
DERIVED_MEASURES = {
    "no_show_rate": ratio("{no_show_count}", "{appt_count}"),
    "cancel_rate": ratio("{cancel_count}", "{appt_count}"),
    "utilization_rate": ratio("{completed_count}", "{appt_count}"),
    "avg_wait_days": ratio("{wait_days_sum}", "{appt_count}"),
    "no_show_rate_pct": percent("{no_show_count}", "{appt_count}"),
    "cancel_rate_pct": percent("{cancel_count}", "{appt_count}"),
    "utilization_pct": percent("{completed_count}", "{appt_count}"),
    "rounded_wait_days": rounded_ratio(
        "{wait_days_sum}", "{appt_count}", digits=10, places=2
    ),
}

NO_SHOW_MEASURES = ("appt_count", "no_show_count", "no_show_rate")
OUTCOME_RATES = ("no_show_rate", "cancel_rate", "utilization_rate")
CORE_KPIS = ("appt_count", *OUTCOME_RATES, "avg_wait_days")

PATIENT_COUNT = "count(DISTINCT patient_id)"

_ROLLUP_SUMS = {name: f"sum({name})" for name in ADDITIVE_MEASURES}


def measure_expr(name: str) -> str:
    """Return the aggregate expression for an additive or derived measure over appointment rows."""
    return ADDITIVE_MEASURES.get(name) or DERIVED_MEASURES[name].format_map(
        ADDITIVE_MEASURES
    )


def rollup_measure_expr(name: str) -> str:
    """Return the aggregate expression for an additive or derived measure over pre-aggregated rows."""
    return _ROLLUP_SUMS.get(name) or DERIVED_MEASURES[name].format_map(_ROLLUP_SUMS)


def measure_columns(*names: str, **others: str) -> list[Column]:
    """Return aliased `measure_expr` columns for `agg`, followed by any extra aggregates in `others`."""
    return named_exprs(**{name: measure_expr(name) for name in names}, **others)


def rollup_measure_columns(*names: str, **others: str) -> list[Column]:
    """Like `measure_columns`, but for pre-aggregated rows. Rates are ratios of sums, never averages of rates."""
    return named_exprs(**{name: rollup_measure_expr(name) for name in names}, **others)

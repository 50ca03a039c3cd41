"""Top-down forecast of weekly appointment volume per clinic.

Clinic-level series are too noisy to estimate seasonality, so network volume is forecast from the
same period a year earlier and then allocated to clinics by their historical share.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from statistics import fmean, median

from pyspark.sql import DataFrame, SparkSession

from carelens.functions import named_exprs
from carelens.functions.dates import date_literal
from carelens.plans.calendar import DEFAULT_AS_OF
from carelens.plans.visits import kpi_visits
from carelens.session import materialize
from carelens.sources.extract import read_inputs

_WEEKS_PER_YEAR = 52
_SEASONAL_RADIUS_WEEKS = 3
_GROWTH_WEEKS = 13
_SEASON_WEIGHT = 0.8


def forecast_network_demand(history: Sequence[int], weeks: int) -> list[float]:
    """Forecast the next `weeks` values of a weekly series ordered oldest first.

    Each value is a weighted average of a seasonal estimate and the trailing yearly mean. The
    seasonal estimate is the median of the surrounding weeks a year earlier, which is robust to
    holiday dips, scaled by year-over-year growth. With too little history, only the mean is used.
    """
    yearly_mean = fmean(history[-_WEEKS_PER_YEAR:])
    prior_year_totals = history[-_WEEKS_PER_YEAR - _GROWTH_WEEKS : -_WEEKS_PER_YEAR]
    if len(prior_year_totals) < _GROWTH_WEEKS or not all(prior_year_totals):
        return [yearly_mean] * weeks
    growth = sum(history[-_GROWTH_WEEKS:]) / sum(prior_year_totals)

    def forecast_seasonal(week_offset: int) -> float:
        centre = len(history) - _WEEKS_PER_YEAR + week_offset % _WEEKS_PER_YEAR
        return growth * median(
            history[
                centre - _SEASONAL_RADIUS_WEEKS : centre + _SEASONAL_RADIUS_WEEKS + 1
            ]
        )

    return [
        _SEASON_WEIGHT * forecast_seasonal(week_offset)
        + (1 - _SEASON_WEIGHT) * yearly_mean
        for week_offset in range(weeks)
    ]


def forecast_clinic_demand(
    visits: DataFrame, first_monday: date, weeks: int
) -> DataFrame:
    """Return `weeks` weeks of forecast and actual counts for each clinic with visits before `first_monday`.

    Only one network total per past week is collected to the driver.
    """
    week_sql = f"CAST(floor(datediff(appointment_date, {date_literal(first_monday)}) / 7) AS int)"
    weekly_counts = materialize(
        visits.groupBy("clinic_id", *named_exprs(week=week_sql)).count()
    )
    past_counts = weekly_counts.where("week < 0")
    totals_by_week = dict(past_counts.groupBy("week").sum("count").collect())
    history = [
        totals_by_week.get(week, 0)
        for week in range(min(totals_by_week, default=-1), 0)
    ]
    network_forecast = forecast_network_demand(history, weeks)
    return (
        _estimate_clinic_shares(past_counts, history[-_WEEKS_PER_YEAR:])
        .selectExpr(
            "*",
            f"posexplode(array({', '.join(f'{volume!r}D' for volume in network_forecast)})) AS (week, volume)",
        )
        .join(weekly_counts.where("week >= 0"), ["clinic_id", "week"], "left")
        .selectExpr(
            "clinic_id",
            f"date_add({date_literal(first_monday)}, 7 * week) AS week_start",
            "coalesce(count, 0) AS actual_count",
            "share * volume AS forecast_count",
        )
    )


def weekly_demand_forecast(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF, weeks: int = 6
) -> DataFrame:
    """Backtest each clinic's volume forecast against actuals for the last full weeks before `as_of`.

    Weeks start on Monday and all statuses are counted. The forecast uses only data from earlier weeks.
    """
    first_monday = as_of - timedelta(days=as_of.weekday(), weeks=weeks)
    return forecast_clinic_demand(
        kpi_visits(read_inputs(spark, source_dir), as_of), first_monday, weeks
    )


def _estimate_clinic_shares(
    past_counts: DataFrame, recent_totals: Sequence[int]
) -> DataFrame:
    """Estimate each clinic's `share` of network volume by averaging its mean and median recent weekly share.

    For a clinic that opens intermittently, the mean overestimates most weeks, while the median is
    zero and would forecast no demand at all.
    """
    num_weeks = len(recent_totals)
    totals_sql = f"array({', '.join(f'{total}L' for total in recent_totals)})"
    observed_shares_sql = f"collect_list(count / try_element_at({totals_sql}, week))"
    median_sql = f"(shares[{(num_weeks - 1) // 2}] + shares[{num_weeks // 2}]) / 2"
    mean_sql = f"aggregate(shares, 0D, (total, share) -> total + share) / {num_weeks}"
    return (
        past_counts.groupBy("clinic_id")
        .agg(
            *named_exprs(
                shares=f"sort_array({observed_shares_sql} || array_repeat(0D, {num_weeks} - size({observed_shares_sql})))"
            )
        )
        .selectExpr("clinic_id", f"({mean_sql} + {median_sql}) / 2 AS share")
    )

"""Overbooking recommendations for upcoming appointment slots."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carelens.functions import named_exprs
from carelens.functions.dates import clock_text
from carelens.models.risk import score_upcoming
from carelens.operators.intervals import with_gaps
from carelens.operators.lookups import join_lookup
from carelens.plans.calendar import DEFAULT_AS_OF
from carelens.sources.extract import read_inputs
from carelens.warehouse.layout import Warehouse

_PROVIDER_DAY_KEYS = ("provider_id", "appointment_date")
_PROVIDER_DAY_WINDOW = f"PARTITION BY {', '.join(_PROVIDER_DAY_KEYS)}"


@dataclass(frozen=True)
class MinuteCosts:
    """Relative per-minute costs of idle time, overtime and patient waiting."""

    idle: float = 1.0
    overtime: float = 1.5
    waiting: float = 0.25


def recommend_overbooking(risks: DataFrame, costs: MinuteCosts) -> DataFrame:
    """Return the slots where one extra booking lowers the expected cost of the provider's day.

    Daily capacity is the time covered by bookings, and load is the total duration of attended
    visits. An extra booking is assumed to have the slot's duration and the day's mean attendance
    probability. It reduces idle time while load is within capacity, adds overtime beyond that, and
    adds waiting time if an original patient also attends. Slots are selected greedily, most likely
    to be empty first and one extra booking each, while the marginal net benefit stays positive.
    """
    slots = (
        risks.where("duration_mins > 0")
        .groupBy(*_PROVIDER_DAY_KEYS, *named_exprs(opens="start_second"))
        .agg(
            *named_exprs(
                clinic_id="min_by(clinic_id, appointment_id)",
                slot_mins="max(duration_mins)",
                closes="max(start_second + duration_mins * 60L)",
                bookings="count(*)",
                arrivals="sum(1 - risk)",
                empty_probability="exp(sum(ln(greatest(risk, 1E-12))))",
                load="sum(duration_mins * (1 - risk))",
                variance="sum(pow(duration_mins, 2) * risk * (1 - risk))",
            )
        )
    )
    ranked_slots = with_gaps(slots, _PROVIDER_DAY_KEYS).select(
        "*",
        *named_exprs(
            overbook_rank=f"row_number() OVER ({_PROVIDER_DAY_WINDOW} ORDER BY empty_probability DESC, opens)",
            capacity=f"({_over_provider_day('max(closes)')} - {_over_provider_day('min(opens)')} - {_over_provider_day('sum(gap_seconds)')}) / 60",
            day_load=_over_provider_day("sum(load)"),
            day_variance=_over_provider_day("sum(variance)"),
            turnout=f"{_over_provider_day('sum(arrivals)')} / {_over_provider_day('sum(bookings)')}",
        ),
    )

    cumulative_window = f"OVER ({_PROVIDER_DAY_WINDOW} ORDER BY overbook_rank)"
    extra_load = "slot_mins * turnout"
    extra_variance = "pow(slot_mins, 2) * turnout * (1 - turnout)"
    overtime_after = _expected_overtime("excess", "spread")
    overtime_before = _expected_overtime(
        f"excess - {extra_load}", f"spread - {extra_variance}"
    )
    slot_effects = ranked_slots.select(
        "*",
        *named_exprs(
            excess=f"day_load + sum({extra_load}) {cumulative_window} - capacity",
            spread=f"day_variance + sum({extra_variance}) {cumulative_window}",
        ),
    ).select(
        "*",
        *named_exprs(
            idle_mins_saved=f"{extra_load} - ({overtime_after} - {overtime_before})",
            overtime_mins_added=f"{overtime_after} - {overtime_before}",
            waiting_mins_added=f"{extra_load} * (1 - empty_probability)",
        ),
    )
    net_benefit = (
        f"{costs.idle}D * idle_mins_saved"
        f" - {costs.overtime}D * overtime_mins_added"
        f" - {costs.waiting}D * waiting_mins_added"
    )
    return (
        slot_effects.selectExpr(
            "*",
            f"{net_benefit} AS net_benefit",
            f"min({net_benefit}) {cumulative_window} > 0 AS still_pays",
        )
        .where("still_pays")
        .selectExpr(
            *_PROVIDER_DAY_KEYS,
            f"{clock_text('opens')} AS start_time",
            "clinic_id",
            "slot_mins",
            "overbook_rank",
            "empty_probability",
            "idle_mins_saved",
            "overtime_mins_added",
            "waiting_mins_added",
            "net_benefit",
        )
    )


def overbooking_plan(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    overtime_cost: float = MinuteCosts.overtime,
    waiting_cost: float = MinuteCosts.waiting,
) -> DataFrame:
    """Recommend which slots of active providers to overbook in the next 30 days, with the expected effects.

    `overtime_cost` and `waiting_cost` are per-minute costs relative to one minute of idle time.
    """
    inputs = read_inputs(spark, source_dir)
    risks = score_upcoming(
        Warehouse(spark, target).model("upcoming_risk"), inputs, as_of
    )
    active_provider_risks = join_lookup(
        risks, inputs.providers.where("active_flag"), "provider_id", "semi"
    )
    return recommend_overbooking(
        active_provider_risks, MinuteCosts(overtime=overtime_cost, waiting=waiting_cost)
    )


def _over_provider_day(aggregate: str) -> str:
    return f"{aggregate} OVER ({_PROVIDER_DAY_WINDOW})"


def _expected_overtime(excess: str, variance: str) -> str:
    """Return SQL for E[max(load - capacity, 0)], modelling the difference as logistic with this mean and variance."""
    scale = f"(sqrt(3 * greatest({variance}, 1E-12)) / pi())"
    return f"(greatest({excess}, 0) + {scale} * log1p(exp(-abs({excess}) / {scale})))"

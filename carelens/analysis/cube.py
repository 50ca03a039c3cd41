"""KPI cube with exact distinct patient counts for every cell and subtotal.

A distinct count over a cube would shuffle each patient's rows eight times. Instead, each patient's first
row in every group is flagged. The flag counts are additive, so only the finest-grain aggregates are cubed.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carelens.functions import named_exprs
from carelens.functions.measures import (
    OUTCOME_RATES,
    measure_columns,
    rollup_measure_columns,
)
from carelens.operators.sizes import repartition_by_keys, get_shuffle_task_count
from carelens.plans.calendar import DEFAULT_AS_OF
from carelens.plans.visits import kpi_visits
from carelens.sources.extract import read_inputs

DIMENSIONS = ("clinic_name", "specialty", "appt_type_name")

_COUNT_COLUMNS = ("appt_count", "completed_count", "no_show_count", "cancel_count")
# First-row flag column names, indexed by grouping ID.
_FIRST_ROW_FLAGS = tuple(
    f"is_first_{grouping_id}" for grouping_id in range(2 ** len(DIMENSIONS))
)


def kpi_cube(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute rates and exact distinct patient counts by clinic, specialty and type, with all subtotals.

    Rolled-up dimensions are labeled '(all)'. `rollup_code` is a bitmask of those dimensions, which
    distinguishes a subtotal from a literal '(all)' value in the data.
    """
    inputs = read_inputs(spark, source_dir)
    patient_cells = (
        kpi_visits(inputs, as_of, *DIMENSIONS)
        .groupBy(*DIMENSIONS, "patient_id")
        .agg(*measure_columns(*_COUNT_COLUMNS))
    )
    patient_counts_expr = (
        f"array({', '.join(f'sum({flag})' for flag in _FIRST_ROW_FLAGS)})"
    )
    return (
        _add_first_row_flags(
            repartition_by_keys(
                patient_cells,
                get_shuffle_task_count(spark, inputs.appointments.count()),
                "patient_id",
            )
        )
        .groupBy(*DIMENSIONS)
        .agg(
            *rollup_measure_columns(
                *_COUNT_COLUMNS,
                **{flag: f"count_if({flag})" for flag in _FIRST_ROW_FLAGS},
            )
        )
        .cube(*DIMENSIONS)
        .agg(
            *rollup_measure_columns(
                "appt_count",
                *OUTCOME_RATES,
                code="CAST(grouping_id() AS int)",
                patients=patient_counts_expr,
            )
        )
        .selectExpr(
            "code AS rollup_code",
            *(f"coalesce({dim}, '(all)') AS {dim}" for dim in DIMENSIONS),
            "appt_count",
            "patients[code] AS patient_count",
            *OUTCOME_RATES,
        )
    )


def _add_first_row_flags(patient_cells: DataFrame) -> DataFrame:
    """Add one column per grouping set that flags each patient's first row in each group.

    Every subset of three dimensions is a prefix of one of their rotations, so three sorts cover all eight
    grouping sets. A patient has at most one row per cell, so the cube's size bounds each window partition.
    """
    lag_exprs = {}
    flag_exprs = {_FIRST_ROW_FLAGS[_grouping_id(DIMENSIONS)]: "true"}
    for rotation in range(len(DIMENSIONS)):
        sort_keys = DIMENSIONS[rotation:] + DIMENSIONS[:rotation]
        window = f"PARTITION BY patient_id ORDER BY {', '.join(sort_keys)}"
        lag_exprs |= {
            f"{dim}_{rotation}": f"lag({dim}) OVER ({window})" for dim in sort_keys[:2]
        }
        for grouping_set in (sort_keys[:1], sort_keys[:2]):
            flag_exprs[_FIRST_ROW_FLAGS[_grouping_id(grouping_set)]] = " OR ".join(
                f"{dim}_{rotation} IS DISTINCT FROM {dim}" for dim in grouping_set
            )
    flag_exprs[_FIRST_ROW_FLAGS[_grouping_id(())]] = f"{DIMENSIONS[0]}_0 IS NULL"
    return patient_cells.select("*", *named_exprs(**lag_exprs)).select(
        "*", *named_exprs(**flag_exprs)
    )


def _grouping_id(grouping_set: Collection[str]) -> int:
    return sum(
        2**bit
        for bit, dim in enumerate(reversed(DIMENSIONS))
        if dim not in grouping_set
    )

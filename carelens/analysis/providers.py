"""Provider no-show comparisons. Providers are keyed by ID, so those with the same name stay separate."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carelens.functions import named_exprs
from carelens.functions.bands import BROAD_WAIT_BANDS, CONTINUITY_BANDS
from carelens.functions.measures import (
    NO_SHOW_MEASURES,
    measure_columns,
    rollup_measure_columns,
    rollup_measure_expr,
)
from carelens.functions.ratios import ratio
from carelens.operators.lookups import join_lookup
from carelens.operators.numbering import top_per_group
from carelens.plans.calendar import DEFAULT_AS_OF
from carelens.plans.star import NON_PROVIDER_DIMENSIONS
from carelens.plans.visits import kpi_visits
from carelens.session import materialize
from carelens.sources.extract import read_inputs

# Stratification keys that group comparable appointments across providers.
_STRATUM = {
    "appt_type_id": "appt_type_id",
    "weekday": "weekday(appointment_date)",
    "wait_band": BROAD_WAIT_BANDS.index("wait_days"),
}


def provider_ranking_in_specialty(
    spark: SparkSession,
    source_dir: str,
    as_of: date = DEFAULT_AS_OF,
    top: int = 10,
    min_appointments: int = 30,
) -> DataFrame:
    """Return the active providers with the highest no-show rates per specialty, with the specialty's rate.

    Providers below `min_appointments` are not ranked but still count toward their specialty's rate.
    """
    inputs = read_inputs(spark, source_dir)
    provider_stats = (
        kpi_visits(inputs, as_of, dimensions=NON_PROVIDER_DIMENSIONS)
        .groupBy("provider_id")
        .agg(*measure_columns(*NO_SHOW_MEASURES))
        .join(inputs.providers, "provider_id")
    )
    specialty_rates = provider_stats.groupBy("specialty").agg(
        *named_exprs(specialty_rate=rollup_measure_expr("no_show_rate"))
    )
    eligible = provider_stats.where(f"active_flag AND appt_count >= {min_appointments}")
    ranked = top_per_group(
        eligible,
        "specialty",
        "no_show_rate DESC, appt_count DESC, provider_id",
        top,
        "rate_rank",
    )
    return ranked.join(specialty_rates, "specialty").selectExpr(
        "specialty",
        "rate_rank",
        "provider_id",
        "provider_name",
        *NO_SHOW_MEASURES,
        "specialty_rate",
    )


def provider_adjusted_no_show(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compare observed and expected no-shows per provider, adjusting for visit type, weekday and wait time.

    An `observed_to_expected` above 1 means more no-shows than the network average for comparable appointments.
    """
    visits = kpi_visits(read_inputs(spark, source_dir), as_of)
    case_mix = materialize(
        visits.groupBy("provider_id", *named_exprs(**_STRATUM)).agg(
            *measure_columns("appt_count", "no_show_count")
        )
    )
    stratum_rates = case_mix.groupBy(*_STRATUM).agg(
        *named_exprs(stratum_rate=rollup_measure_expr("no_show_rate"))
    )
    return (
        join_lookup(case_mix, stratum_rates, list(_STRATUM), spread_by="provider_id")
        .groupBy("provider_id")
        .agg(
            *rollup_measure_columns(
                "appt_count",
                "no_show_count",
                expected_no_shows="sum(appt_count * stratum_rate)",
            )
        )
        .select(
            "*",
            *named_exprs(
                observed_to_expected=ratio("no_show_count", "expected_no_shows")
            ),
        )
    )


def no_show_by_continuity(
    spark: SparkSession,
    source_dir: str,
    as_of: date = DEFAULT_AS_OF,
    min_appointments: int = 3,
) -> DataFrame:
    """Compute no-show rates by continuity-of-care band.

    Continuity is the percentage of a patient's appointments with their most frequent provider,
    rounded down. `mean_no_show_rate` weights patients equally, so a high-volume placeholder
    patient counts only once.
    """
    visits = kpi_visits(read_inputs(spark, source_dir), as_of)
    patient_stats = (
        visits.groupBy("patient_id", "provider_id")
        .agg(*measure_columns("appt_count", "no_show_count"))
        .groupBy("patient_id")
        .agg(
            *rollup_measure_columns(*NO_SHOW_MEASURES),
            *named_exprs(continuity="100 * max(appt_count) div sum(appt_count)"),
        )
    )
    return (
        patient_stats.where(f"appt_count >= {min_appointments}")
        .groupBy(*named_exprs(continuity_band=CONTINUITY_BANDS.label("continuity")))
        .agg(
            *named_exprs(patient_count="count(*)"),
            *rollup_measure_columns(
                *NO_SHOW_MEASURES, mean_no_show_rate="avg(no_show_rate)"
            ),
        )
    )

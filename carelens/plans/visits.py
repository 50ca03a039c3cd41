"""Appointment datasets for reports, built directly from the source tables.

A visit is the latest version of an appointment in compact form: the status is encoded as a byte with
four flags, and the start time as seconds since midnight. Each dataset is a subset of the previous one:

    current_visits     all appointments
    known_visits       patient, provider, clinic and type exist, as in the fact table
    kpi_visits         appointment date is within the calendar range, as in the KPI view
    get_detail_visits  booking date is also within the calendar range, as in the detail view

Filters are applied after deduplication, so an older version never replaces a filtered-out latest one.
Reports built on these datasets need neither surrogate keys nor a persisted mart.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from carelens.functions import named_exprs
from carelens.functions.dates import WAIT_DAYS, second_of_day
from carelens.functions.status import outcome_code, outcome_flags
from carelens.operators.lookups import flag_missing, join_lookup
from carelens.operators.packing import NOT_PACKED, UnpackSpec
from carelens.operators.versions import latest
from carelens.plans.calendar import Calendar
from carelens.plans.star import DIMENSIONS, Dimension, sample_hot_keys
from carelens.sources.extract import Inputs

START_HOUR = "(start_second div 3600)"

# A visit that occupies time in a schedule.
IS_SLOT = "duration_mins > 0 AND NOT (is_canceled OR is_rescheduled)"
# A visit that the patient either attended or missed without notice.
WAS_DUE = "(is_completed OR is_no_show)"
# True if any flag added by `with_unknown_flags` is set.
HAS_UNKNOWN_ID = f"({' OR '.join(dimension.unknown_flag for dimension in DIMENSIONS)})"


def compact_versions(appointments: DataFrame) -> DataFrame:
    """Replace the text columns of `appointments` with the encoded `start_second` and `outcome`."""
    return appointments.selectExpr(
        "* EXCEPT (start_time, status, cancel_reason)",
        f"{second_of_day('start_time')} AS start_second",
        f"{outcome_code('status')} AS outcome",
    )


def current_visits(appointments: DataFrame) -> DataFrame:
    """Return the latest version of each appointment as a visit. Unused columns are pruned from the scan and shuffle."""
    visits = latest(compact_versions(appointments), "appointment_id")
    return visits.select(
        "*", *named_exprs(wait_days=WAIT_DAYS, **outcome_flags("outcome"))
    )


def shared_visits(appointments: DataFrame, *columns: str) -> DataFrame:
    """Return each visit's id, flags and `columns`, for queries that read them twice and reuse one shuffle."""
    versions = compact_versions(appointments).selectExpr(
        "appointment_id", *columns, "outcome", "created_at"
    )
    return latest(versions, "appointment_id", whole_row=True).select(
        "*", *named_exprs(**outcome_flags("outcome"))
    )


def known_visits(
    inputs: Inputs, *attributes: str, dimensions: Sequence[Dimension] = DIMENSIONS
) -> DataFrame:
    """Return visits whose foreign keys all exist in `dimensions`, with the requested dimension `attributes`."""
    return filter_known_ids(
        current_visits(inputs.appointments), inputs, *attributes, dimensions=dimensions
    )


def kpi_visits(
    inputs: Inputs,
    as_of: date,
    *attributes: str,
    dimensions: Sequence[Dimension] = DIMENSIONS,
) -> DataFrame:
    """Return the visits included in the KPI view."""
    visits = known_visits(inputs, *attributes, dimensions=dimensions)
    return visits.where(Calendar.around(as_of).covers("appointment_date"))


def get_detail_visits(
    inputs: Inputs,
    as_of: date,
    *attributes: str,
    dimensions: Sequence[Dimension] = DIMENSIONS,
) -> DataFrame:
    """Return the visits included in the detail view."""
    visits = known_visits(inputs, *attributes, dimensions=dimensions)
    return visits.where(
        Calendar.around(as_of).covers("appointment_date", "booked_date")
    )


def filter_known_ids(
    df: DataFrame,
    inputs: Inputs,
    *attributes: str,
    dimensions: Sequence[Dimension] = DIMENSIONS,
    unpack: UnpackSpec = NOT_PACKED,
) -> DataFrame:
    """Keep appointment rows whose foreign keys exist in `dimensions`, and add the requested `attributes`.

    A report that aggregates by a key can omit its dimension and join it after aggregating.
    For packed rows, pass the matching `unpack` spec; the output stays packed.
    """
    origin = sample_hot_keys(inputs.appointments, dimensions)
    for dimension in dimensions:
        lookup = inputs[dimension.source]
        requested = [name for name in attributes if name in dimension.attributes]
        if requested:
            lookup = dimension.current(
                lookup.selectExpr(dimension.id, *requested, "created_at")
            ).drop("created_at")
        df = unpack.only(df, dimension.id)
        df = join_lookup(
            df, lookup, dimension.id, "inner" if requested else "semi", origin=origin
        )
    return df


def with_unknown_flags(
    df: DataFrame,
    inputs: Inputs,
    dimensions: Sequence[Dimension] = DIMENSIONS,
    spread_by: str = "appointment_id",
) -> DataFrame:
    """Add one flag per dimension to appointment rows, true where the foreign key has no match."""
    origin = sample_hot_keys(inputs.appointments, dimensions)
    for dimension in dimensions:
        lookup = inputs[dimension.source]
        flag = dimension.unknown_flag
        df = flag_missing(
            df, lookup, dimension.id, flag, spread_by=spread_by, origin=origin
        )
    return df

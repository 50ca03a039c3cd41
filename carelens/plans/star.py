"""Star schema table definitions and the transformations from source rows to dimensions and facts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from carelens.functions import named_exprs
from carelens.functions.dates import (
    SECONDS_PER_DAY,
    WAIT_DAYS,
    clock_second,
    clock_text,
    date_key,
)
from carelens.functions.status import (
    STATUS_BY_FLAG,
    STANDARD_STATUSES,
    numbered_word,
    status_flags,
    word_number,
)
from carelens.operators.lookups import HotKeys, join_lookup
from carelens.operators.packing import NOT_PACKED, ColumnCodec, Packing, UnpackSpec
from carelens.operators.sizes import fits_broadcast
from carelens.operators.versions import latest
from carelens.schemas import (
    APPOINTMENT_TYPES,
    APPOINTMENTS,
    CLINICS,
    PATIENTS,
    PROVIDERS,
    Table,
)


@dataclass(frozen=True)
class Dimension:
    """One of the four dimensions that an appointment references by id.

    Attributes:
        subject: The base name of the dimension table and its surrogate key.
        unknown_flag: The label used in reports for an appointment whose dimension id is missing from the source.
        is_versioned: Whether the source keeps historical versions, of which only the latest is used.
    """

    subject: str
    source: Table
    unknown_flag: str
    is_versioned: bool = False

    @property
    def id(self) -> str:
        """The name of the source id (natural key) column."""
        return self.source.id_column

    @property
    def key(self) -> str:
        """The name of the surrogate key column."""
        return f"{self.subject}_key"

    @property
    def attributes(self) -> list[str]:
        """The names of the descriptive columns."""
        return [
            name for name in self.source.columns if name not in (self.id, "created_at")
        ]

    @property
    def table(self) -> Table:
        """The dimension table definition. It keeps `created_at` so that later merges can detect stale rows."""
        columns = {self.key: "bigint", **self.source.columns}
        range_column = self.id if self.is_versioned else None
        return Table(
            f"dim_{self.subject}",
            columns,
            unique=(self.key, self.id),
            ranges_of=range_column,
            is_lookup=True,
        )

    def current(self, source_df: DataFrame) -> DataFrame:
        """Return the current source row for each id."""
        return (
            latest(source_df, self.id, whole_row=True)
            if self.is_versioned
            else source_df
        )


CLINIC = Dimension("clinic", CLINICS, "unknown_clinic")
APPT_TYPE = Dimension("appt_type", APPOINTMENT_TYPES, "unknown_type")
PROVIDER = Dimension("provider", PROVIDERS, "unknown_provider")
PATIENT = Dimension("patient", PATIENTS, "unknown_patient", is_versioned=True)

# In join order. The two that can exceed the broadcast threshold come first, while the rows are still narrow.
DIMENSIONS = (PATIENT, PROVIDER, CLINIC, APPT_TYPE)
NON_PATIENT_DIMENSIONS = (PROVIDER, CLINIC, APPT_TYPE)
NON_PROVIDER_DIMENSIONS = (PATIENT, CLINIC, APPT_TYPE)

DIM_DATE = Table(
    "dim_date",
    {
        "date_key": "int",
        "cal_date": "date",
        "cal_year": "int",
        "cal_month": "int",
        "month_name": "string",
        "cal_quarter": "int",
        "week_of_year": "int",
        "day_of_week": "int",
        "day_name": "string",
        "iso_day_of_week": "int",
    },
    unique=("date_key",),
)

FACT_COLUMNS = {
    "appointment_id": "bigint",
    "date_key": "int",
    "clinic_key": "bigint",
    "provider_key": "bigint",
    "appt_type_key": "bigint",
    "patient_key": "bigint",
    "booked_date_key": "int",
    "start_time": "string",
    "duration_mins": "int",
    "status": "string",
    "wait_days": "int",
    **dict.fromkeys(STATUS_BY_FLAG, "boolean"),
}

# Two extra columns are stored: `appointment_date` enables file skipping for filters on a view, and
# `created_at` lets merges detect stale rows.
FACT = Table(
    "fact_appointment",
    {**FACT_COLUMNS, "appointment_date": "date", "created_at": "timestamp_ntz"},
    unique=("appointment_id",),
    month_of="appointment_date",
)

# The appointment columns used by the mart.
VERSION_COLUMNS = {
    name: dtype
    for name, dtype in APPOINTMENTS.columns.items()
    if name != "cancel_reason"
}

# Current appointments held out of the fact table because the `waits_for` dimension has no matching id.
HELD_APPOINTMENTS = Table(
    "held_appointments", {**VERSION_COLUMNS, "waits_for": "string"}
)

BOOKED_DATE = "date_sub(appointment_date, wait_days)"
IS_FACT = "waits_for IS NULL"
IS_HELD = "waits_for IS NOT NULL"

# Optional tie-breaker column. Among versions with the same id and timestamp, the highest value wins.
PRECEDENCE = "precedence"

# Valid times and standard statuses are shuffled as small integers. Other strings are shuffled unencoded.
TEXT_CODECS = {
    "start_time": ColumnCodec(clock_second, clock_text, 0, SECONDS_PER_DAY - 1),
    "status": ColumnCodec(word_number, numbered_word, 0, len(STANDARD_STATUSES) - 1),
}


def sample_hot_keys(
    appointments_df: DataFrame, dimensions: Sequence[Dimension] = DIMENSIONS
) -> HotKeys:
    """Return one hot-key sample of the appointments, shared by the joins to all `dimensions`."""
    return HotKeys(appointments_df, *(dimension.id for dimension in dimensions))


def current_appointments(appointments_df: DataFrame) -> DataFrame:
    """Return the latest row for each appointment, with only the columns used by the mart."""
    return pack_current_appointments(appointments_df, None)[0]


def pack_current_appointments(
    appointments_df: DataFrame, packer: Packing | None
) -> tuple[DataFrame, UnpackSpec]:
    """Like `current_appointments`, but pack before deduplicating and leave the rows packed for downstream joins."""
    df = appointments_df.selectExpr(*VERSION_COLUMNS)
    order = "created_at"
    if PRECEDENCE in appointments_df.columns:
        df = appointments_df.selectExpr(*VERSION_COLUMNS, PRECEDENCE)
        order = f"struct(created_at, {PRECEDENCE})"
    df, unpack = (
        packer.pack(df, "appointment_id", "created_at") if packer else (df, NOT_PACKED)
    )
    return latest(df, "appointment_id", order=order), unpack


def build_fact_packer(
    appointments_df: DataFrame, read: Callable[[Table], DataFrame]
) -> Packing:
    """Build one packer for all the shuffles in the appointment-to-fact transformation."""
    key_dfs = (
        read(dimension.table).selectExpr(dimension.key) for dimension in DIMENSIONS
    )
    return Packing(appointments_df, *key_dfs, texts=TEXT_CODECS)


def build_keyed_appointments(
    appointments_df: DataFrame, read: Callable[[Table], DataFrame]
) -> DataFrame:
    """Return each appointment's latest version as a fact or a held row, with nulls in the other table's columns.

    `read` supplies the stored dimensions. `waits_for` is null if all four keys were resolved. It is
    'patient' only if the patient is the sole missing dimension.
    """
    return select_fact_and_held_columns(
        with_surrogate_keys(
            appointments_df, read, build_fact_packer(appointments_df, read)
        )
    )


def with_surrogate_keys(
    appointments_df: DataFrame, read: Callable[[Table], DataFrame], packer: Packing
) -> DataFrame:
    """Add surrogate keys and `waits_for` to each appointment's latest row. Only held rows keep source ids, in `held_ids`."""
    (df, unpack), hot_keys = pack_current_appointments(
        appointments_df, packer
    ), sample_hot_keys(appointments_df)
    for dimension in DIMENSIONS:
        keys_df = read(dimension.table).selectExpr(dimension.id, dimension.key)
        df = join_lookup(
            unpack.only(df, dimension.id),
            keys_df,
            dimension.id,
            "left",
            origin=hot_keys,
        )
    missing_key_cases = " ".join(
        f"WHEN {dim.key} IS NULL THEN '{dim.subject}'" for dim in reversed(DIMENSIONS)
    )
    ids_sql = ", ".join(dimension.id for dimension in DIMENSIONS)
    classified_df = (
        unpack(df)
        .drop(PRECEDENCE)
        .selectExpr("*", f"CASE {missing_key_cases} END AS waits_for")
    )
    return classified_df.selectExpr(
        f"* EXCEPT ({ids_sql})", f"IF({IS_HELD}, struct({ids_sql}), NULL) AS held_ids"
    )


def select_fact_and_held_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the fact and held table columns, plus any `extra_columns`, from the output of `with_surrogate_keys`."""
    derived = named_exprs(
        date_key=date_key("appointment_date"),
        booked_date_key=date_key("booked_date"),
        wait_days=WAIT_DAYS,
        **status_flags("status"),
    )
    shared = [name for name in FACT.columns if name in HELD_APPOINTMENTS.columns]
    fact_only = (
        f"IF({IS_FACT}, {name}, NULL) AS {name}"
        for name in FACT.columns
        if name not in shared
    )
    held_only = (
        f"IF({IS_HELD}, {name}, NULL) AS {name}"
        for name in HELD_APPOINTMENTS.columns
        if name not in shared
    )
    return df.select("*", "held_ids.*", *derived).selectExpr(
        *shared, *fact_only, *held_only, *extra_columns
    )


def with_dimensions(
    facts_df: DataFrame,
    read: Callable[[Table], DataFrame],
    *attributes: str,
    dimensions: Sequence[Dimension] = DIMENSIONS,
) -> DataFrame:
    """Join facts to the stored dimensions on their surrogate keys, adding the source ids and `attributes`."""
    lookups = {}
    for dimension in dimensions:
        selected_attributes = [
            name for name in attributes if name in dimension.attributes
        ]
        lookups[dimension.key] = read(dimension.table).selectExpr(
            dimension.key, dimension.id, *selected_attributes
        )
    df = facts_df
    unpack = NOT_PACKED
    hot_keys = HotKeys(facts_df, *lookups)
    if shuffle_keys := [
        key for key, lookup_df in lookups.items() if not fits_broadcast(lookup_df)
    ]:
        df, unpack = Packing(facts_df, texts=TEXT_CODECS).pack(
            facts_df, shuffle_keys[0]
        )
    for key, lookup_df in lookups.items():
        df = join_lookup(
            unpack.only(df, "appointment_id", key), lookup_df, key, origin=hot_keys
        )
    return unpack(df)


def read_facts_with_source_ids(read: Callable[[Table], DataFrame]) -> DataFrame:
    """Read the fact table with source ids in place of the surrogate keys."""
    id_by_key = {dimension.key: dimension.id for dimension in DIMENSIONS}
    facts_df = read(FACT).selectExpr(*FACT_COLUMNS)
    return with_dimensions(facts_df, read).selectExpr(
        *(id_by_key.get(name, name) for name in FACT_COLUMNS)
    )


def facts_to_versions(
    facts_df: DataFrame, read: Callable[[Table], DataFrame]
) -> DataFrame:
    """Reconstruct the source appointment rows from fact rows."""
    df = with_dimensions(facts_df, read).selectExpr(
        "*", f"{BOOKED_DATE} AS booked_date"
    )
    return df.selectExpr(*VERSION_COLUMNS)

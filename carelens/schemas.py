"""Table metadata and the declared schemas of the scheduling system's source tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from carelens.functions.dates import month_key

# Ranges of about a million ids are bucketed modulo a fixed count, so sparse ids cannot each create a partition.
_ID_RANGE_BITS = 20
_ID_RANGES = 1024


class LoadValidationError(ValueError):
    """Raised when rows violate their table's schema or key constraints and are not published."""


@dataclass(frozen=True)
class Table:
    """The name, schema, constraints and storage layout of a table.

    Attributes:
        columns: Spark SQL type of each column, in order.
        optional: Nullable columns; all others are required.
        max_lengths: Maximum length of string columns, in Unicode characters.
        clock_times: String columns that hold a time of day as HH:mm:ss.
        unique: Columns that are each a unique key.
        month_of: Date column used to partition the stored table by month.
        ranges_of: Id column used to partition it by id range instead.
        cluster_by: Columns used to order rows within each month partition.
        is_lookup: Whether to broadcast the table in joins when its files are small enough.
    """

    name: str
    columns: Mapping[str, str]
    optional: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    clock_times: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    month_of: str | None = None
    ranges_of: str | None = None
    cluster_by: tuple[str, ...] = ()
    is_lookup: bool = False

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def id_column(self) -> str:
        """The first column, which is the id in every source table."""
        return next(iter(self.columns))

    @property
    def part_column(self) -> str:
        """The partition column name used in a partitioned table's folder paths."""
        return "id_range" if self.ranges_of else "month_key"

    @property
    def part(self) -> str | None:
        """The SQL expression for a row's partition value, such as its yyyymm month, or None if unpartitioned."""
        if self.ranges_of:
            return f"pmod(shiftright({self.ranges_of}, {_ID_RANGE_BITS}), {_ID_RANGES})"
        return self.month_of and month_key(self.month_of)

    def conform(self, df: DataFrame) -> DataFrame:
        """Conform `df` to the schema by name, upcasting narrower types. Fails on missing or incompatible columns."""
        actual_types = dict(df.dtypes)
        missing = [name for name in self.columns if name not in actual_types]
        if missing:
            raise LoadValidationError(
                f"Rows for {self.name} lack the columns {', '.join(missing)}."
            )
        if list(actual_types.items()) == list(self.columns.items()):
            return df
        return df.to(StructType.fromDDL(self.ddl))


CLINICS = Table(
    "clinics",
    {
        "clinic_id": "bigint",
        "clinic_name": "string",
        "city": "string",
        "state_code": "string",
        "created_at": "timestamp_ntz",
    },
    max_lengths={"clinic_name": 100, "city": 50, "state_code": 2},
)

PROVIDERS = Table(
    "providers",
    {
        "provider_id": "bigint",
        "provider_name": "string",
        "specialty": "string",
        "active_flag": "boolean",
        "created_at": "timestamp_ntz",
    },
    max_lengths={"provider_name": 100, "specialty": 50},
)

APPOINTMENT_TYPES = Table(
    "appointment_types",
    {
        "appt_type_id": "bigint",
        "appt_type_name": "string",
        "default_duration_mins": "int",
        "created_at": "timestamp_ntz",
    },
    max_lengths={"appt_type_name": 50},
)

# Patients and appointments are append-only: each change is a new row with a later `created_at`.
PATIENTS = Table(
    "patients",
    {
        "patient_id": "bigint",
        "mrn": "string",
        "dob": "date",
        "gender": "string",
        "zip_code": "string",
        "created_at": "timestamp_ntz",
    },
    optional=("zip_code",),
    max_lengths={"mrn": 20, "gender": 10, "zip_code": 10},
)

APPOINTMENTS = Table(
    "appointments",
    {
        "appointment_id": "bigint",
        "patient_id": "bigint",
        "provider_id": "bigint",
        "clinic_id": "bigint",
        "appt_type_id": "bigint",
        "booked_date": "date",
        "appointment_date": "date",
        "start_time": "string",
        "duration_mins": "int",
        "status": "string",
        "cancel_reason": "string",
        "created_at": "timestamp_ntz",
    },
    optional=("cancel_reason",),
    max_lengths={"status": 20, "cancel_reason": 100},
    clock_times=("start_time",),
)

SOURCE_TABLES = (CLINICS, PROVIDERS, APPOINTMENT_TYPES, PATIENTS, APPOINTMENTS)

# Pending updates that have not been loaded yet.
APPOINTMENT_UPDATES = replace(APPOINTMENTS, name="appointment_updates")
PATIENT_UPDATES = replace(PATIENTS, name="patient_updates")

# Provider shifts. The end time is exclusive, and a shift with `closes_at <= opens_at` is treated as empty.
PROVIDER_ROSTERS = Table(
    "provider_rosters",
    {
        "shift_id": "bigint",
        "provider_id": "bigint",
        "clinic_id": "bigint",
        "opens_at": "timestamp_ntz",
        "closes_at": "timestamp_ntz",
    },
)

# Untyped input: CSV lines from remote front desks, and registration forms.
APPOINTMENT_LINES = Table(
    "appointment_lines",
    {"line_id": "bigint", "file_name": "string", "line_text": "string"},
)
PATIENT_INTAKE = Table(
    "patient_intake",
    {"intake_id": "bigint", **dict.fromkeys(PATIENTS.columns, "string")},
)

"""Helpers for comparing results and for writing small source extracts."""

from __future__ import annotations

import math
import os
import time
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from carelens import schemas
from carelens.crosscheck import expand_shared_ctes
from carelens.schemas import Table

Record = dict[str, Any]

EXTRACT_TABLES = (
    *schemas.SOURCE_TABLES,
    schemas.APPOINTMENT_UPDATES,
    schemas.PATIENT_UPDATES,
    schemas.APPOINTMENT_LINES,
    schemas.PATIENT_INTAKE,
    schemas.PROVIDER_ROSTERS,
)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

DEFAULT_CREATED_AT = datetime(2026, 1, 1, 12)


# The people, places and record numbers below are synthetic test data.
def clinic(clinic_id: int, name: str = "Alder House", **values: Any) -> Record:
    defaults = {"city": "Elmwick", "state_code": "QA", "created_at": DEFAULT_CREATED_AT}
    return {"clinic_id": clinic_id, "clinic_name": name, **defaults, **values}


def provider(provider_id: int, name: str = "Team 1", **values: Any) -> Record:
    defaults = {
        "specialty": "Allergy",
        "active_flag": True,
        "created_at": DEFAULT_CREATED_AT,
    }
    return {"provider_id": provider_id, "provider_name": name, **defaults, **values}


def appt_type(appt_type_id: int, name: str = "Check", minutes: int = 20) -> Record:
    details = {
        "appt_type_name": name,
        "default_duration_mins": minutes,
        "created_at": DEFAULT_CREATED_AT,
    }
    return {"appt_type_id": appt_type_id, **details}


def patient(patient_id: int, **values: Any) -> Record:
    defaults = {
        "dob": date(1980, 5, 17),
        "gender": "Female",
        "zip_code": None,
        "created_at": DEFAULT_CREATED_AT,
    }
    return {
        "patient_id": patient_id,
        "mrn": f"T-{patient_id % 10**9}",
        **defaults,
        **values,
    }


def make_appointment(appointment_id: int, **values: Any) -> Record:
    defaults = {
        "patient_id": 1,
        "provider_id": 1,
        "clinic_id": 1,
        "appt_type_id": 1,
        "booked_date": date(2025, 6, 1),
        "appointment_date": date(2025, 6, 10),
        "start_time": "09:00:00",
        "duration_mins": 20,
        "status": "Completed",
        "cancel_reason": None,
        "created_at": DEFAULT_CREATED_AT,
    }
    return {"appointment_id": appointment_id, **defaults, **values}


def shift(
    shift_id: int,
    opens_at: datetime,
    closes_at: datetime,
    provider_id: int = 1,
    clinic_id: int = 1,
) -> Record:
    times = {"opens_at": opens_at, "closes_at": closes_at}
    return {
        "shift_id": shift_id,
        "provider_id": provider_id,
        "clinic_id": clinic_id,
        **times,
    }


def add_parquet_file(
    source_dir: str | Path, table: Table, rows: Iterable[Record]
) -> Path:
    """Atomically add a Parquet file to a table in `source_dir`, so a running stream never reads a partial file."""
    table_dir = Path(source_dir) / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        [(name, ARROW_TYPES[data_type]) for name, data_type in table.columns.items()]
    )
    part_number = len(list(table_dir.iterdir()))
    temp_path = table_dir / ".draft"
    pq.write_table(pa.Table.from_pylist(list(rows), schema), temp_path)
    return temp_path.rename(table_dir / f"part-{part_number:04d}.parquet")


def backdate_file(path: Path, days: int) -> None:
    """Set a file's access and modification times to `days` days ago to simulate a late-arriving file."""
    mtime = time.time() - days * 86_400
    os.utime(path, (mtime, mtime))


def write_extract(source_dir: Path, **rows_by_table: Sequence[Record]) -> str:
    """Write all extract tables. By default, lookup tables and patients have one row with ID 1; the rest are empty."""
    defaults = {
        "clinics": [clinic(1)],
        "providers": [provider(1)],
        "appointment_types": [appt_type(1)],
        "patients": [patient(1)],
    }
    for table in EXTRACT_TABLES:
        add_parquet_file(
            source_dir, table, {**defaults, **rows_by_table}.get(table.name, [])
        )
    return str(source_dir)


def run_sql(source_dir: str, statement: str) -> pa.Table:
    """Run DuckDB SQL over an extract. The statement can reference shared CTEs by name."""
    with duckdb.connect() as connection:
        for table in EXTRACT_TABLES:
            path = Path(source_dir) / f"{table.name}.parquet"
            connection.sql(
                f"CREATE VIEW {table.name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(expand_shared_ctes(statement)).to_arrow_table()


def records(data: DataFrame | pa.Table) -> list[Record]:
    """Collect all rows as dictionaries."""
    return (data.toArrow() if isinstance(data, DataFrame) else data).to_pylist()


def sorted_rows(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return rows as sorted tuples with nulls first, optionally selecting only `columns`."""
    projected_rows = [
        tuple(row[name] for name in columns or row) for row in records(data)
    ]
    return sorted(
        projected_rows,
        key=lambda row: [(value is not None, _round_if_float(value)) for value in row],
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        sorted_rows(actual), sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def measure_shuffle_bytes(df: DataFrame, holding: str) -> list[list[int]]:
    """Run a query and return the bytes per partition for each shuffle containing the column named by `holding`."""
    df.collect()
    shuffle_bytes = []
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        if (
            node.nodeName() == "ShuffleQueryStage"
            and holding in node.schema().fieldNames()
        ):
            shuffle_bytes.append(list(node.mapStats().get().bytesByPartitionId()))
        if node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return shuffle_bytes


def _round_if_float(value: Any) -> Any:
    return round(value, 6) if isinstance(value, float) else value


def _is_close(got: Any, wanted: Any) -> bool:
    both_floats = isinstance(got, float) and isinstance(wanted, float)
    return (
        math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-13)
        if both_floats
        else got == wanted
    )

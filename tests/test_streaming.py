"""Test that streaming results match batch results regardless of arrival order, micro-batch size or failures."""

from __future__ import annotations

import random
import time
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from carelens.jobs import discover_jobs
from carelens.schemas import APPOINTMENT_LINES, APPOINTMENTS
from carelens.sources.extract import stream_source
from carelens.streaming.loads import stream_raw_append
from carelens.streaming.monitors import stream_daily_clinic_kpi
from carelens.streaming.runner import run_stream
from tests.odd_rows import generate_edge_case_tables
from tests.support import (
    add_parquet_file,
    make_appointment,
    backdate_file,
    sorted_rows,
    write_extract,
)

STREAMING_JOBS = {
    name: job for name, job in discover_jobs().items() if name.startswith("stream_")
}


@pytest.fixture(scope="module")
def piecemeal(spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Yield a future for each streaming job's result after it ingests the edge-case rows in four batches.

    The job restarts for each batch. The second batch is empty, and the files in the last are over a year old.
    """
    base_dir = tmp_path_factory.mktemp("streams")

    def run_incrementally(name: str) -> pa.Table:
        tables = generate_edge_case_tables()
        source_dir = write_extract(
            base_dir / name, **{**tables, "appointments": [], "appointment_lines": []}
        )
        for table in (APPOINTMENTS, APPOINTMENT_LINES):
            random.Random(name).shuffle(tables[table.name])
        for batch_slice, age in (
            (slice(0, None, 2), 0),
            (slice(0), 0),
            (slice(1, None, 4), 0),
            (slice(3, None, 4), 400),
        ):
            for table in (APPOINTMENTS, APPOINTMENT_LINES):
                backdate_file(
                    add_parquet_file(
                        source_dir, table, tables[table.name][batch_slice]
                    ),
                    age,
                )
            result_df = STREAMING_JOBS[name](
                spark, source_dir, str(base_dir / f"{name}_warehouse")
            )
        return result_df.toArrow()

    with ThreadPoolExecutor() as pool:
        yield {name: pool.submit(run_incrementally, name) for name in STREAMING_JOBS}


@pytest.mark.parametrize("fails_after_publishing", [False, True])
def test_batch_replay_after_crash_is_idempotent(
    spark, warehouse, tmp_path, fails_after_publishing
):
    def append_batch(raw_layer, batch_df):
        raw_layer.append(APPOINTMENTS, batch_df)

    def crash_on_publish(raw_layer):
        if fails_after_publishing:
            raw_layer.publish()
        raise ConnectionError("cluster lost")

    source_dir = write_extract(tmp_path / "source", appointments=[make_appointment(1)])
    with pytest.raises(StreamingQueryException, match="cluster lost"):
        run_stream(
            stream_source(spark, source_dir, APPOINTMENTS),
            "plain",
            warehouse.raw,
            append_batch,
            publish=crash_on_publish,
        )
    add_parquet_file(source_dir, APPOINTMENTS, [make_appointment(2)])
    run_stream(
        stream_source(spark, source_dir, APPOINTMENTS),
        "plain",
        warehouse.raw,
        append_batch,
    )
    assert sorted_rows(warehouse.raw().read(APPOINTMENTS), "appointment_id") == [
        (1,),
        (2,),
    ]


def test_future_appointment_appears_once_calendar_covers_its_date(
    spark, warehouse, tmp_path
):
    source_dir = write_extract(
        tmp_path / "source",
        appointments=[make_appointment(1, appointment_date=date(2026, 4, 10))],
    )
    assert stream_daily_clinic_kpi(spark, source_dir, warehouse.root).isEmpty()
    kpi_df = stream_daily_clinic_kpi(
        spark, source_dir, warehouse.root, as_of=date(2026, 3, 24)
    )
    assert sorted_rows(kpi_df, "appointment_date", "appt_count") == [
        (date(2026, 4, 10), 1)
    ]


def test_stream_with_trigger_interval_keeps_ingesting_new_files(
    spark, warehouse, tmp_path
):
    def wait_for_row_count(expected_count: int) -> None:
        deadline = time.monotonic() + 120
        while warehouse.raw().read(APPOINTMENTS).count() != expected_count:
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.2)

    source_dir = write_extract(tmp_path / "source", appointments=[make_appointment(1)])
    with ThreadPoolExecutor() as pool:
        stream_future = pool.submit(
            stream_raw_append, spark, source_dir, warehouse.root, every="1 second"
        )
        try:
            wait_for_row_count(1)
            add_parquet_file(
                source_dir, APPOINTMENTS, [make_appointment(1), make_appointment(2)]
            )
            wait_for_row_count(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert sorted_rows(stream_future.result(), "appointment_id") == [(1,), (2,)]

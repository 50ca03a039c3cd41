"""Streaming warehouse loads for raw rows, front-desk CSV files and facts."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from carelens.functions import named_exprs
from carelens.operators.versions import find_matching_rows
from carelens.plans.calendar import DEFAULT_AS_OF
from carelens.plans.star import read_facts_with_source_ids
from carelens.quality.intake import (
    DESK_APPOINTMENTS,
    DESK_QUARANTINE,
    IS_ACCEPTED,
    IS_REJECTED,
    parse_lines,
    store_parsed,
)
from carelens.schemas import APPOINTMENT_LINES, APPOINTMENTS, Table
from carelens.session import run_concurrently, staged
from carelens.sources.extract import FILE_STREAM_OPTIONS, read_inputs, stream_source
from carelens.sources.layer import MAX_FOLDERS, Layer, get_affected_partitions
from carelens.streaming.runner import run_stream
from carelens.warehouse.incremental import follow_source, merge_appointments
from carelens.warehouse.layout import Warehouse
from carelens.warehouse.mart import add_missing_dimensions
from carelens.warehouse.merging import fold_in
from carelens.warehouse.raw import append_versions, with_load_number
from carelens.warehouse.views import publish_mart

DESK_LEDGER = Table(
    "desk_ledger",
    {
        "file_name": "string",
        "line_count": "bigint",
        "skipped_count": "bigint",
        "accepted_count": "bigint",
        "rejected_count": "bigint",
        "first_date": "date",
        "last_date": "date",
    },
)

# Streamed rows are partitioned by month. A redelivered row has the same date, so deduplication scans only its month.
_STREAMED_APPOINTMENTS = replace(APPOINTMENTS, month_of="appointment_date")
_VERSION_KEY = ["created_at", "appointment_id"]


def append_unseen(raw: Layer, batch: DataFrame) -> None:
    """Append the appointment versions that are not already in the raw table."""
    table = _STREAMED_APPOINTMENTS
    if not raw.has(table):
        append_versions(raw, table, batch.distinct())
        return
    with staged(batch.distinct()) as incoming_df:
        existing_keys_df = raw.read(
            table, get_affected_partitions(table, incoming_df)
        ).selectExpr(*_VERSION_KEY)
        duplicate_keys_df = find_matching_rows(
            existing_keys_df, incoming_df, _VERSION_KEY
        ).distinct()
        append_versions(
            raw, table, incoming_df.join(duplicate_keys_df, _VERSION_KEY, "anti")
        )
    raw.compact(with_load_number(table), MAX_FOLDERS)


def take_in_lines(raw: Layer, lines: DataFrame) -> None:
    """Append valid CSV lines to the desk table, quarantine invalid ones and update the ledger's per-file counts."""
    count_exprs = {
        "line_count": "count(*)",
        "skipped_count": "count_if(is_skipped)",
        "accepted_count": f"count_if({IS_ACCEPTED})",
        "rejected_count": f"count_if({IS_REJECTED})",
    }
    accepted_date = f"IF({IS_ACCEPTED}, appointment_date, NULL)"

    def aggregate_by_file(entries_df: DataFrame) -> DataFrame:
        sum_exprs = {name: f"sum({name})" for name in count_exprs}
        agg_exprs = named_exprs(
            **sum_exprs, first_date="min(first_date)", last_date="max(last_date)"
        )
        return entries_df.groupBy("file_name").agg(*agg_exprs)

    with staged(parse_lines(lines, APPOINTMENTS)) as parsed_df:
        date_exprs = {
            "first_date": f"min({accepted_date})",
            "last_date": f"max({accepted_date})",
        }
        entries_df = parsed_df.groupBy("file_name").agg(
            *named_exprs(**count_exprs, **date_exprs)
        )
        steps = [
            partial(store_parsed, parsed_df, raw.append),
            partial(fold_in, raw, DESK_LEDGER, entries_df, aggregate_by_file),
        ]
        run_concurrently(raw.spark, steps)
    for table in (DESK_APPOINTMENTS, DESK_QUARANTINE):
        raw.compact(table, MAX_FOLDERS)


def read_landing_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream the lines of each CSV file that arrives in `landing_dir`. Files must be moved in atomically."""
    lines_df = spark.readStream.options(
        pathGlobFilter="*.[cC][sS][vV]", **FILE_STREAM_OPTIONS
    ).text(landing_dir)
    file_name = "url_decode(replace(_metadata.file_name, '+', '%2B'))"
    return lines_df.select(
        *named_exprs(
            line_id="CAST(NULL AS bigint)", file_name=file_name, line_text="value"
        )
    )


def stream_raw_append(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append incoming appointment rows to the raw table and return it.

    All versions are kept. Redelivered versions are deduplicated, no matter when they first arrived.
    """
    warehouse = Warehouse(spark, target)
    run_stream(
        stream_source(spark, source_dir, APPOINTMENTS),
        "raw_append",
        warehouse.raw,
        append_unseen,
        every,
    )
    return warehouse.raw().read(APPOINTMENTS)


def stream_csv_intake(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    every: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Ingest front-desk CSV lines exactly once as they arrive, and return the file ledger.

    Lines are read from the files in `landing_dir` if it is given, otherwise from the extract's lines
    table. Validation is the same as in the batch ingest.
    """
    warehouse = Warehouse(spark, target)
    if landing_dir:
        stream_name = "landing_files"
        lines = read_landing_stream(spark, landing_dir)
    else:
        stream_name = "desk_lines"
        lines = stream_source(spark, source_dir, APPOINTMENT_LINES)
    run_stream(lines, stream_name, warehouse.raw, take_in_lines, every)
    return warehouse.raw().read(DESK_LEDGER)


def stream_fact_upsert(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    every: str | None = None,
) -> DataFrame:
    """Upsert appointments into the fact table, handling late, duplicate and out-of-order versions.

    Missing dimensions are built first, and changes to patients and lookup tables are synced from the source.
    Returns the facts with their source IDs.
    """

    def apply_batch(mart: Layer, batch: DataFrame) -> None:
        if every:
            follow_source(mart, source_dir, as_of)
        merge_appointments(mart, batch)

    warehouse = Warehouse(spark, target)
    mart = warehouse.mart()
    follow_source(mart, source_dir, as_of)
    add_missing_dimensions(mart, read_inputs(spark, source_dir), as_of)
    publish_mart(mart)
    versions_df = stream_source(spark, source_dir, APPOINTMENTS)
    run_stream(
        versions_df, "fact_upsert", warehouse.mart, apply_batch, every, publish_mart
    )
    return read_facts_with_source_ids(warehouse.mart().read)

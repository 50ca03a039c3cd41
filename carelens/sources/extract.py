"""Batch and streaming readers for the source extract.

An extract is either a folder with one Parquet file or folder per table, named `<table>.parquet`, or a
schema in the Spark catalog, specified as `catalog:<schema>`.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from carelens.operators.rules import require_valid
from carelens.schemas import SOURCE_TABLES, Table

CATALOG_PREFIX = "catalog:"

# Limits the micro-batch size when a stream starts on a large backlog.
MAX_BATCH_BYTES = 256 * 2**30
# By default Spark ignores files over a week older than the newest seen, and moving a file preserves its mtime.
FILE_STREAM_OPTIONS = {"maxBytesPerTrigger": MAX_BATCH_BYTES, "maxFileAge": "365000d"}


@dataclass(frozen=True)
class Inputs:
    """The warehouse's five input tables, regardless of where they were read from."""

    clinics: DataFrame
    providers: DataFrame
    appointment_types: DataFrame
    patients: DataFrame
    appointments: DataFrame

    @classmethod
    def read_with(cls, read_table: Callable[[Table], DataFrame]) -> Inputs:
        """Load each table with `read_table`, such as a layer's `read` method."""
        return cls(**{table.name: read_table(table) for table in SOURCE_TABLES})

    def __getitem__(self, table: Table) -> DataFrame:
        return getattr(self, table.name)


def read_source(spark: SparkSession, source_dir: str, table: Table) -> DataFrame:
    """Read one table from the extract using its declared schema."""
    if name := _catalog_name(source_dir, table):
        return table.conform(spark.table(name))
    return spark.read.schema(table.ddl).parquet(f"{source_dir}/{table.name}.parquet")


def read_validated_updates(
    spark: SparkSession, source_dir: str, table: Table
) -> DataFrame:
    """Read pending updates and fail on any invalid value. Updates bypass staging, so they are validated here."""
    updates = read_source(spark, source_dir, table)
    require_valid(updates, table)
    return updates


def read_inputs(spark: SparkSession, source_dir: str) -> Inputs:
    """Read the warehouse's five input tables from the extract."""
    return Inputs.read_with(lambda table: read_source(spark, source_dir, table))


def compute_source_fingerprint(
    spark: SparkSession, source_dir: str, *tables: Table
) -> str:
    """Return a fingerprint that changes when a file in `tables` is added, removed or rewritten. Reads metadata only."""
    paths = []
    for table in tables:
        name = _catalog_name(source_dir, table)
        paths += (
            spark.table(name).inputFiles()
            if name
            else [f"{source_dir}/{table.name}.parquet"]
        )
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    return files.selectExpr(
        "concat_ws(':', count(*), bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()[0]


def stream_source(spark: SparkSession, source_dir: str, table: Table) -> DataFrame:
    """Read one table from the extract as a stream that picks up new Parquet files."""
    reader = spark.readStream.options(**FILE_STREAM_OPTIONS)
    if name := _catalog_name(source_dir, table):
        return table.conform(reader.table(name))
    # File streams accept only folders and globs, so use a glob in case the path is a single file.
    return reader.schema(table.ddl).parquet(f"{source_dir}/{{{table.name}.parquet}}")


def _catalog_name(source_dir: str, table: Table) -> str | None:
    source = str(source_dir)
    return (
        f"{source.removeprefix(CATALOG_PREFIX)}.{table.name}"
        if source.startswith(CATALOG_PREFIX)
        else None
    )

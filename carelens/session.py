"""Spark session setup, materialization of intermediate results, and concurrent execution."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from carelens.sources.files import ScratchFolder

T = TypeVar("T")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Performance tuning only; these settings do not affect job results.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Writer options for large tables. Parquet v2 uses delta encoding for ids and timestamps.
DENSE_PARQUET = {"compression": "zstd", "parquet.writer.version": "v2"}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("carelens").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, used to scale salt and bucket counts with the cluster."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="carelens-"))
    return sc.getCheckpointDir()


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to the shared folder and read them back. The files are deleted on application exit.

    This truncates the lineage in a way that survives executor loss, and gives Spark accurate size
    statistics for later broadcast decisions.
    """
    materialized, folder = _write_copy(rows)
    folder.remove_at_exit()
    return materialized


@contextmanager
def staged(rows: DataFrame, **options: str) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files on context exit so streaming jobs do not accumulate them."""
    materialized, folder = _write_copy(rows, **options)
    try:
        yield materialized
    finally:
        folder.remove()


def _write_copy(rows: DataFrame, **options: str) -> tuple[DataFrame, ScratchFolder]:
    spark = rows.sparkSession
    folder = ScratchFolder(spark, get_shared_folder(spark))
    rows.write.options(**options).parquet(folder.url)
    return spark.read.schema(rows.schema).parquet(folder.url), folder


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so small tables do not wait for large ones."""
    actions = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [pool.submit(action) for action in actions]
        return [future.result() for future in futures]

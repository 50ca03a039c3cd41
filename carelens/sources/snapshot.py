"""A bucketed snapshot of the current rows, so that many reports share one shuffle of the appointments."""

from __future__ import annotations

from functools import partial

from pyspark.sql import SparkSession

from carelens.operators.versions import latest
from carelens.schemas import SOURCE_TABLES, Table
from carelens.session import run_concurrently, shuffle_partitions
from carelens.sources.extract import read_source


def write_current_snapshot(
    spark: SparkSession, source_dir: str, snapshot: str = "latest_rows"
) -> None:
    """Write the latest row per ID to a new catalog schema, which reports can read as `catalog:<snapshot>`.

    Most reports start by deduplicating appointments to their latest version, which is their largest
    shuffle. The snapshot is bucketed by ID, so Spark can run that step on it without a shuffle.
    Audits of duplicates and older versions still need the full extract.
    """
    num_buckets = shuffle_partitions(spark)

    def write_bucketed_table(table: Table) -> None:
        latest_df = latest(read_source(spark, source_dir, table), table.id_column)
        writer = latest_df.repartition(num_buckets, table.id_column).write.format(
            "parquet"
        )
        writer.bucketBy(num_buckets, table.id_column).sortBy(
            table.id_column
        ).saveAsTable(f"{snapshot}.{table.name}")

    spark.sql(f"CREATE SCHEMA {snapshot}")
    run_concurrently(
        spark, (partial(write_bucketed_table, table) for table in SOURCE_TABLES)
    )

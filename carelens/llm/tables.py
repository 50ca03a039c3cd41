"""Reader for corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<name>.parquet` from any storage that Spark supports."""
    return spark.read.parquet(f"{str(source_dir).rstrip('/')}/{name}.parquet")

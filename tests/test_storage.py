"""Test storage layer publishing, schema enforcement and temporary staging."""

from __future__ import annotations

import csv
import random
from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException

from carelens.schemas import LoadValidationError, Table
from carelens.session import get_shared_folder, staged
from carelens.sources.layer import Layer
from tests.support import sorted_rows

NOTES = Table("notes", {"id": "bigint", "text": "string"}, unique=("id",))
DAYS = Table("days", {"id": "bigint", "day": "date"}, month_of="day")
SPARK_EXCEPTIONS = (PySparkException, Py4JJavaError)


def notes(spark, *note_ids: int):
    return spark.sql(
        f"SELECT explode(array({', '.join(map(str, note_ids))})) AS id, 'note' AS text"
    )


def days(spark, *months: int):
    return spark.createDataFrame(
        pa.table({"id": months, "day": [date(2025, month, 1) for month in months]})
    )


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


@pytest.fixture
def open_layer(spark, tmp_path):
    return lambda: Layer(spark, str(tmp_path / "a layer"))


def test_writes_are_invisible_to_readers_until_published(spark, open_layer):
    writer = open_layer()
    writer.replace(NOTES, notes(spark, 1))
    writer.replace(DAYS, days(spark, 1))
    assert (ids(writer.read(NOTES)), ids(open_layer().read(NOTES))) == ([1], [])
    writer.publish()
    assert (ids(open_layer().read(NOTES)), ids(open_layer().read(DAYS))) == ([1], [1])


def test_existing_reader_keeps_its_snapshot_after_overwrite(spark, open_layer):
    layer = open_layer()
    layer.replace(NOTES, notes(spark, 1))
    snapshot_df = layer.read(NOTES)
    snapshot_folder = f"{layer.path}/{layer.folders(NOTES)[0]}"
    layer.replace(NOTES, notes(spark, 2))
    layer.publish()
    assert (ids(snapshot_df), ids(open_layer().read(NOTES))) == ([1], [2])
    assert layer.unused_folders(NOTES) == [snapshot_folder]


def test_failed_or_rejected_write_leaves_table_unchanged(spark, open_layer):
    layer = open_layer()
    layer.replace(NOTES, notes(spark, 1))
    with pytest.raises(SPARK_EXCEPTIONS, match="lost"):
        layer.replace(
            NOTES,
            spark.range(100).selectExpr(
                "id", "IF(id < 99, 'a', raise_error('lost')) AS text"
            ),
        )
    with pytest.raises(LoadValidationError, match="2 rows with id 5"):
        layer.replace(NOTES, notes(spark, 4, 5, 5))
    assert ids(layer.read(NOTES)) == [1]


def test_append_rejects_existing_key(spark, open_layer):
    layer = open_layer()
    layer.append(NOTES, notes(spark, 1, 2))
    with pytest.raises(LoadValidationError, match="already has a row with id 2"):
        layer.append(NOTES, notes(spark, 2, 3))
    assert ids(layer.read(NOTES)) == [1, 2]


def test_partition_overwrite_preserves_other_partitions_and_drops_empty_ones(
    spark, open_layer
):
    layer = open_layer()
    layer.replace(DAYS, days(spark, 1, 2, 3))
    january_files = layer.read(DAYS, [202501]).inputFiles()
    layer.replace(DAYS, days(spark, 3, 3, 4), parts=[202502, 202503, 202504])
    layer.append(DAYS, days(spark, 4))
    assert (
        ids(layer.read(DAYS)) == ids(spark.sql(layer.as_sql(DAYS))) == [1, 3, 3, 4, 4]
    )
    assert layer.read(DAYS, [202501]).inputFiles() == january_files
    assert len(january_files) == 1
    assert [folder[-6:] for folder in layer.unused_folders(DAYS)] == [
        "202502",
        "202503",
    ]


def test_partition_pruning_keeps_unpartitioned_rows(spark, open_layer):
    layer = open_layer()
    layer.replace(replace(DAYS, month_of=None), days(spark, 1, 2))
    layer.append(DAYS, days(spark, 3, 4))
    assert ids(layer.read(DAYS, [202503])) == [1, 2, 3]
    assert ids(spark.sql(layer.as_sql(DAYS))) == [1, 2, 3, 4]


def test_layer_opens_latest_release(open_layer):
    for expected_release in range(20):
        layer = open_layer()
        assert layer.release == expected_release
        layer.publish()


def test_compaction_merges_appended_files(spark, open_layer):
    layer = open_layer()
    for note_id in (1, 2, 3):
        layer.append(NOTES, notes(spark, note_id))
    layer.compact(NOTES)
    assert (ids(layer.read(NOTES)), len(layer.read(NOTES).inputFiles())) == (
        [1, 2, 3],
        1,
    )


def test_compaction_skips_partitions_within_folder_limit(spark, open_layer):
    layer = open_layer()
    for months in ((1, 2), (1, 2), (2,)):
        layer.append(DAYS, days(spark, *months))
    layer.compact(DAYS, most_folders=2)
    assert [len(layer.folders(DAYS, [month])) for month in (202501, 202502)] == [2, 1]
    assert ids(layer.read(DAYS)) == [1, 1, 2, 2, 2]


def test_second_concurrent_writer_fails_to_publish(spark, open_layer):
    first_writer = open_layer()
    second_writer = open_layer()
    first_writer.replace(NOTES, notes(spark, 1))
    first_writer.publish()
    with pytest.raises(FileExistsError):
        second_writer.publish()
    assert ids(open_layer().read(NOTES)) == [1]


def test_conform_enforces_column_names_and_types(spark):
    conformed_df = NOTES.conform(
        spark.sql("SELECT 'a' AS text, true AS extra, 1S AS id")
    )
    assert (conformed_df.dtypes, sorted_rows(conformed_df)) == (
        [("id", "bigint"), ("text", "string")],
        [(1, "a")],
    )
    with pytest.raises(LoadValidationError, match="lack the columns text"):
        NOTES.conform(spark.range(1))
    with pytest.raises(AnalysisException):
        NOTES.conform(spark.sql("SELECT 'one' AS id, 'a' AS text"))


def test_staging_writes_to_shared_folder_and_cleans_up_on_exit(spark):
    with staged(spark.range(3)) as staged_df:
        staged_file = Path(urlparse(staged_df.inputFiles()[0]).path)
        assert ids(staged_df) == [0, 1, 2]
        assert staged_file.is_relative_to(urlparse(get_shared_folder(spark)).path)
    assert not staged_file.parent.exists()


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(fake_spark)

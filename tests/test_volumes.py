"""Test that large tables are shuffled with compact rows and bounded partition sizes, without changing results."""

from __future__ import annotations

import re
from datetime import date

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from carelens.crosscheck import load_crosscheck_queries
from carelens.operators import sizes
from carelens.operators.packing import Packing
from carelens.plans.star import TEXT_CODECS
from carelens.schemas import Table
from tests.support import assert_same_rows, get_final_plan, run_sql, settings


@pytest.fixture
def large(spark):
    """Disable automatic broadcast joins so that every table is treated as large."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def written(spark, monkeypatch):
    """Capture every DataFrame written through `DataFrame.write`."""
    df_class, written_dfs = type(spark.range(0)), []
    get_writer = df_class.write.fget
    monkeypatch.setattr(
        df_class, "write", property(lambda df: written_dfs.append(df) or get_writer(df))
    )
    return written_dfs


@pytest.fixture
def twenty_tasks(odd_extract, monkeypatch):
    """Patch `ROWS_PER_TASK` so that the appointments in the edge-case extract need twenty tasks."""
    monkeypatch.setattr(
        sizes,
        "ROWS_PER_TASK",
        run_sql(odd_extract, "FROM appointments").num_rows / 19.5,
    )


def get_shuffle_columns(*dfs) -> list[set[str]]:
    """Return the input columns of each shuffle in the DataFrames' physical plans."""
    explain = dfs[0].sparkSession._jvm.PythonSQLUtils.explainString
    plans = "".join(explain(df._jdf.queryExecution(), "formatted") for df in dfs)
    return [
        set(re.findall(r"(\w+)#", columns))
        for columns in re.findall(r"\) Exchange\nInput (.*)", plans)
    ]


def get_fixed_partition_counts(df, keys: str) -> list[int]:
    """Return the partition count of each shuffle on `keys` that AQE cannot coalesce."""
    plan = re.sub(r"#\d+L?", "", get_final_plan(df))
    return [
        int(count)
        for count in re.findall(
            rf"partitioning\({keys}, (\d+)\), REPARTITION_BY_NUM", plan
        )
    ]


def assert_matches_reference_sql(actual, source_dir: str, job) -> None:
    assert_same_rows(
        actual, run_sql(source_dir, load_crosscheck_queries()[job.__name__])
    )


def test_packing_round_trips_edge_case_values(spark, large):
    # The malformed times and statuses are synthetic test data.
    columns = {
        "wide": [-(2**63), 2**63 - 1, 0, None, 1, 2],
        "low": [-(2**63), -(2**63) + 7, None, None, None, -(2**63) + 1],
        "high": [2**63 - 1, 2**62, None, 2**62 + 5, 2**62, 2**62],
        "small": pa.array([-(2**31), 2**31 - 1, 0, 1, 2, 3], pa.int32()),
        "absent": pa.array([None] * 6, pa.int32()),
        "same": [4] * 6,
        "flag": [True, False, None, True, True, False],
        "day": [
            date.min,
            date.max,
            None,
            date(1969, 12, 31),
            date(1582, 10, 10),
            date(2024, 2, 29),
        ],
        "start_time": ["00:00:00", "23:59:59", None, "08:00:00\n", "08:61:00", "noon"],
        "status": ["Completed", "Scheduled", "noshow", "NoShow ", "", None],
    }
    df = spark.createDataFrame(pa.table(columns)).repartition(2)
    packed_df, unpack = Packing(df, texts=TEXT_CODECS).pack(df)
    assert set(packed_df.columns) & set(columns) == {
        "wide",
        "absent",
        "start_time",
        "status",
    }
    assert_same_rows(unpack(packed_df.repartition(3)), df)


def test_packing_rejects_out_of_range_value(spark, large):
    packed_df, _ = Packing(spark.range(4)).pack(spark.range(5))
    with pytest.raises(PySparkException, match="changed while it was read"):
        packed_df.collect()


def test_sequential_ids_compress_to_under_one_byte_each(spark, warehouse):
    raw_layer = warehouse.raw()
    table = Table("ids", {"id": "bigint"})
    raw_layer.replace(table, spark.range(10**12, 10**12 + 100_000))
    assert raw_layer.read(table).count() == 100_000
    assert sizes.estimate_size_bytes(raw_layer.read(table)) < 100_000

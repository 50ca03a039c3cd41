"""Shared fixtures for the Spark session, source extracts and warehouse."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from carelens.session import build_session
from carelens.warehouse.layout import Warehouse
from tests.odd_rows import generate_edge_case_tables
from tests.support import EXTRACT_TABLES, write_extract


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A local session in a time zone with daylight saving. Results must not depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def network_extract() -> str:
    """A realistic extract of about 34,000 appointment rows."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_extract(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A small extract of edge cases: ties, boundary values and unusual text."""
    return write_extract(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_extract(tmp_path_factory: pytest.TempPathFactory) -> str:
    """An extract in which every table is empty."""
    return write_extract(
        tmp_path_factory.mktemp("empty"), **{table.name: [] for table in EXTRACT_TABLES}
    )


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    """A new, empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))

"""Test the output of the warehouse load jobs."""

from __future__ import annotations
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from carelens.plans.star import DIMENSIONS
from carelens.warehouse import dimensions as dimension_jobs
from tests.support import assert_same_rows, run_sql


@pytest.mark.parametrize(
    "dimension", DIMENSIONS, ids=lambda dimension: dimension.subject
)
def test_dimensions_load_current_rows_with_contiguous_surrogate_keys(
    spark, odd_extract, dimension
):
    actual = getattr(dimension_jobs, dimension.table.name)(spark, odd_extract).toArrow()
    source_table = (
        "latest_patients" if dimension.is_versioned else dimension.source.name
    )
    expected = run_sql(
        odd_extract, f"WITH $loaded SELECT * EXCLUDE created_at FROM {source_table}"
    )
    assert_same_rows(actual.drop([dimension.key]), expected)
    assert sorted(actual[dimension.key].to_pylist()) == list(
        range(1, actual.num_rows + 1)
    )

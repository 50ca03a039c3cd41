"""Test that sketch- and sample-based estimates are within their stated error bounds of the exact results."""

from __future__ import annotations

import math

import pytest

from carelens.analysis.rollups import distinct_patients_approx
from tests.support import records, run_sql, sorted_rows


@pytest.fixture(params=["network_extract", "odd_extract", "empty_extract"])
def extract(request) -> str:
    return request.getfixturevalue(request.param)


def approx_estimate(exact_count: int):
    return pytest.approx(exact_count, rel=0.05)


def test_approx_distinct_patient_counts_are_within_tolerance(spark, extract):
    exact_sql = """
        WITH $loaded, $visits, in_periods AS (
            SELECT clinic_id, patient_id, unnest(['month', 'quarter', 'year']) AS grain, unnest([
                strftime(month_start, '%Y-%m'),
                year(month_start) || '-Q' || quarter(month_start),
                strftime(month_start, '%Y')
            ]) AS label
            FROM kpi_visits WHERE outcome = 'completed'
        )
        SELECT clinic_id, grain, label, count(*), count(DISTINCT patient_id) FROM in_periods GROUP BY ALL
    """
    expected = [
        (*row[:4], approx_estimate(row[4]))
        for row in sorted_rows(run_sql(extract, exact_sql))
    ]
    assert sorted_rows(distinct_patients_approx(spark, extract)) == expected

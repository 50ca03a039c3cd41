"""Test the mart and heatmap jobs against hand-calculated results for ten appointments."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from carelens.dashboard.heatmap import (
    heatmap_cell_share,
    heatmap_matrix,
    no_show_heatmap,
)
from carelens.warehouse.mart import (
    appointment_detail,
    appointment_kpi,
    fact_appointment,
)
from tests.support import (
    make_appointment,
    patient,
    provider,
    sorted_rows,
    write_extract,
)

# Fields: patient_id, provider_id, booked_date, appointment_date, start_time, status.
VISITS = (
    (1, 1, "2025-12-24", "2025-12-31", "08:00:00", "Completed"),
    (2, 1, "2025-12-30", "2025-12-31", "09:30:00", "NoShow"),
    (3, 1, "2025-12-31", "2025-12-31", "10:00:00", "Canceled"),
    (1, 2, "2025-12-02", "2026-01-01", "12:00:00", "NoShow"),
    (2, 2, "2026-02-14", "2026-02-24", "14:00:00", "Rescheduled"),
    (3, 10, "2025-02-20", "2025-02-25", "16:00:00", "NoShow"),
    (
        1,
        10,
        "2024-08-23",
        "2026-01-04",
        "17:30:00",
        "Completed",
    ),  # booked_date before the calendar range
    (
        1,
        11,
        "2026-03-20",
        "2026-03-27",
        "11:30:00",
        "Completed",
    ),  # appointment_date after the calendar range
    (99, 9, "2026-01-01", "2026-01-05", "13:30:00", "NoShow"),  # unknown patient
    (
        2,
        9,
        "2026-01-08",
        "2026-01-05",
        "07:30:00",
        "No Show",
    ),  # invalid status and negative wait
)


@pytest.fixture(scope="module")
def example(tmp_path_factory) -> str:
    appointments = [
        make_appointment(
            appointment_id,
            patient_id=patient_id,
            provider_id=provider_id,
            booked_date=date.fromisoformat(booked_date),
            appointment_date=date.fromisoformat(visit_date),
            start_time=start,
            status=status,
        )
        for appointment_id, (
            patient_id,
            provider_id,
            booked_date,
            visit_date,
            start,
            status,
        ) in enumerate(VISITS, 1)
    ]
    return write_extract(
        tmp_path_factory.mktemp("example"),
        appointments=appointments,
        patients=[patient(patient_id) for patient_id in (1, 2, 3)],
        providers=[
            provider(provider_id, f"Team {provider_id}")
            for provider_id in (1, 2, 9, 10, 11)
        ],
    )


def test_fact_table_keeps_all_dates_and_drops_only_unknown_ids(spark, example):
    wait_days_by_id = dict(
        sorted_rows(fact_appointment(spark, example), "appointment_id", "wait_days")
    )
    assert wait_days_by_id == {
        1: 7,
        2: 1,
        3: 0,
        4: 30,
        5: 10,
        6: 5,
        7: 499,
        8: 7,
        10: -3,
    }


def test_kpi_view_requires_appointment_date_in_calendar_range(spark, example):
    rows_by_date = {
        row.appointment_date: row for row in appointment_kpi(spark, example).collect()
    }
    assert (
        len(rows_by_date),
        sum(row.appt_count for row in rows_by_date.values()),
    ) == (6, 8)
    expected_pct = Decimal("33.33")
    assert rows_by_date[date(2025, 12, 31)][9:] == (
        3,
        1,
        1,
        1,
        expected_pct,
        expected_pct,
        expected_pct,
        Decimal("2.67"),
    )


def test_detail_view_also_requires_booked_date_in_calendar_range(spark, example):
    assert sorted(
        row.appointment_id for row in appointment_detail(spark, example).collect()
    ) == [1, 2, 3, 4, 5, 6, 10]


def test_as_of_date_shifts_calendar_range(spark, example):
    assert 8 in {
        row.appointment_id
        for row in appointment_detail(spark, example, as_of=date(2026, 2, 25)).collect()
    }


def test_heatmap_cells(spark, example):
    assert sorted_rows(
        no_show_heatmap(spark, example), "day_name", "hour_bucket", "rate_label"
    ) == [
        ("Monday", "8-10", "0%"),
        ("Thursday", "12-2", "100%"),
        ("Tuesday", "2-4", "0%"),
        ("Tuesday", "4-6", "100%"),
        ("Wednesday", "10-12", "0%"),
        ("Wednesday", "8-10", "50%"),
    ]


def test_heatmap_matrix_distinguishes_empty_cell_from_zero_rate(spark, example):
    wednesday_row = (
        heatmap_matrix(spark, example).where("day_name = 'Wednesday'").first()
    )
    assert tuple(wednesday_row) == ("Wednesday", 3, 0.5, 0.0, None, None, None)


def test_cell_shares_are_relative_to_weekday_total(spark, example):
    wednesday_df = heatmap_cell_share(spark, example).where("day_name = 'Wednesday'")
    assert sorted_rows(wednesday_df, "hour_bucket", "cell_share") == [
        ("10-12", 1 / 3),
        ("8-10", 2 / 3),
    ]

"""Test report jobs on small synthetic datasets, with expected values calculated by hand from each job's requirements."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, timedelta

import pytest

from carelens.functions.ratios import percent_label
from carelens.jobs import discover_jobs
from carelens.warehouse.history import PATIENT_HISTORY
from tests.support import (
    DEFAULT_CREATED_AT,
    Record,
    make_appointment,
    clinic,
    patient,
    provider,
    shift,
    sorted_rows,
    write_extract,
)

LATER_CREATED_AT = DEFAULT_CREATED_AT + timedelta(hours=1)


@pytest.fixture
def report(spark, tmp_path) -> Callable[..., list[tuple]]:
    return lambda job_name, **tables: sorted_rows(
        discover_jobs()[job_name](spark, write_extract(tmp_path / "source", **tables))
    )


def june_date(day: int) -> date:
    return date(2025, 6, day)


def make_june_appointment(
    appointment_id: int, day: int, status: str = "Completed", **overrides
) -> Record:
    return make_appointment(
        appointment_id, appointment_date=june_date(day), status=status, **overrides
    )


def test_freed_slot_refill_matches_only_later_bookings_at_most_once(report):
    def make_cancellation(
        appointment_id: int, day: int, canceled_day: int, **overrides
    ) -> Record:
        return make_june_appointment(
            appointment_id,
            day,
            "Canceled",
            created_at=datetime(2025, 6, canceled_day, 15),
            **overrides,
        )

    booked_before_cancellation = [
        make_cancellation(1, 20, canceled_day=19),
        make_june_appointment(2, 20, booked_date=june_date(18)),
    ]
    two_cancellations_one_refill = [
        make_cancellation(3, 21, 10),
        make_cancellation(4, 21, 16, duration_mins=45),
        make_june_appointment(5, 21, booked_date=june_date(17)),
    ]
    same_day_refill = [
        make_cancellation(6, 22, canceled_day=22),
        make_june_appointment(7, 22, booked_date=june_date(22)),
        make_june_appointment(8, 22, booked_date=june_date(22)),
    ]
    assert report(
        "freed_slot_refill",
        appointments=booked_before_cancellation
        + two_cancellations_one_refill
        + same_day_refill,
    ) == [
        (1, "1-2", 1, 0, 0.0, 20),
        (1, "3-7", 1, 0, 0.0, 45),
        (1, "8+", 1, 1, 1.0, 0),
        (1, "same day or later", 1, 1, 1.0, 0),
    ]


def test_percent_label_does_not_overflow_at_ten_trillion_rows(spark):
    label_expr = percent_label(f"{10**13}L * 505", f"10000 * {10**13}L", 1)
    assert spark.sql(f"SELECT {label_expr}").first()[0] == "5.1%"


def test_kpi_restatement_includes_records_created_after_month_close(report):
    appointments = [
        make_june_appointment(1, 10, "Scheduled", created_at=datetime(2025, 6, 1)),
        make_june_appointment(1, 10, "NoShow", created_at=datetime(2025, 7, 6)),
        make_june_appointment(2, 11, created_at=datetime(2025, 7, 5, 23, 59)),
        make_june_appointment(3, 12, created_at=datetime(2025, 8, 1)),
        make_june_appointment(4, 13, created_at=datetime(2025, 9, 1)),
    ]
    assert report("kpi_restatement", appointments=appointments) == [
        (1, june_date(1), 2, 0, 4, 1, 0.25)
    ]


def test_control_chart_flags_no_show_rate_increase_from_10_to_30_percent(report):
    baseline_week = [
        make_june_appointment(n, 2, "NoShow" if n < 10 else "Completed")
        for n in range(100)
    ]
    spike_week = [
        make_june_appointment(100 + n, 15, "NoShow" if n < 30 else "Completed")
        for n in range(100)
    ]
    z_score = pytest.approx(0.2 / (0.2 * 0.8 * 0.02) ** 0.5)
    assert report(
        "no_show_control_chart",
        appointments=[
            *baseline_week,
            *spike_week,
            make_june_appointment(200, 15, "Scheduled"),
        ],
    ) == [
        (1, june_date(2), 100, 10, 0.1, None, None, False),
        (1, june_date(9), 100, 30, 0.3, 0.1, z_score, True),
    ]


def test_no_show_by_continuity_weights_patients_equally(report):
    single_provider_with_no_show = [
        make_june_appointment(n, 2, "NoShow" if n == 0 else "Completed")
        for n in range(4)
    ]
    single_provider_completed = [
        make_june_appointment(10 + n, 2, patient_id=2) for n in range(6)
    ]
    multi_provider_no_shows = [
        make_june_appointment(20 + n, 2, "NoShow", patient_id=3, provider_id=1 + n // 2)
        for n in range(3)
    ]
    appointments = [
        *single_provider_with_no_show,
        *single_provider_completed,
        *multi_provider_no_shows,
        make_june_appointment(30, 2, patient_id=4),
        make_june_appointment(31, 2, patient_id=4),
    ]
    lookups = {
        "patients": [patient(n) for n in (1, 2, 3, 4)],
        "providers": [provider(1), provider(2)],
    }
    assert report("no_show_by_continuity", appointments=appointments, **lookups) == [
        ("100", 2, 10, 1, 0.1, 0.125),
        ("50-74", 1, 3, 3, 1.0, 1.0),
    ]


def test_reschedule_chain_ends_at_first_non_rescheduled_appointment(report):
    appointments = [
        *(
            make_june_appointment(n, day, "Rescheduled")
            for n, day in ((1, 1), (2, 5), (6, 20))
        ),
        make_june_appointment(3, 5, start_time="11:00:00"),
        make_june_appointment(4, 7, appt_type_id=2),
        make_june_appointment(5, 9, "NoShow"),
    ]
    expected = [
        (1, 5, 2, 8, "NoShow"),
        (2, 5, 1, 4, "NoShow"),
        (6, 6, 0, 0, "unresolved"),
    ]
    assert report("reschedule_chains", appointments=appointments) == expected


def test_attendance_history_ends_the_day_before_the_booking(report):
    appointments = [
        make_june_appointment(1, 2, "NoShow"),
        make_june_appointment(2, 4, booked_date=june_date(2)),
        make_june_appointment(3, 9, booked_date=june_date(5)),
    ]
    appointments.append(make_june_appointment(4, 4, booked_date=june_date(30)))
    assert report("patient_attendance_history", appointments=appointments) == [
        (1, 1, 0, 0, 0, None),
        (2, 1, 0, 0, 0, None),
        (3, 1, 3, 2, 1, june_date(2)),
        (4, 1, 1, 0, 1, june_date(2)),
    ]


def test_return_visit_is_first_completed_appointment_on_a_later_day(report):
    appointments = [
        make_june_appointment(1, 2, "NoShow"),
        make_june_appointment(2, 2),
        make_june_appointment(3, 6),
        make_june_appointment(5, 6, "Canceled"),
    ]
    appointments.append(
        make_june_appointment(4, 6, start_time="08:00:00", provider_id=2)
    )
    expected = [(1, 1, "NoShow", 4, 4, False), (5, 1, "Canceled", None, None, None)]
    assert report("return_after_missed_visit", appointments=appointments) == expected


def test_kpi_cube_counts_distinct_patients_per_subtotal(report):
    appointments = [
        make_june_appointment(1, 2, "NoShow"),
        make_june_appointment(2, 2, clinic_id=2),
        make_june_appointment(3, 2, clinic_id=2),
        make_june_appointment(4, 2, "Canceled", patient_id=2),
    ]
    lookups = {
        "clinics": [clinic(1), clinic(2, "B")],
        "patients": [patient(1), patient(2)],
    }
    rows = report("kpi_cube", appointments=appointments, **lookups)
    assert len(rows) == 4 * 2 + 4
    assert [row for row in rows if row[0] in (3, 7)] == [
        (3, "Alder House", "(all)", "(all)", 2, 2, 0.5, 0.5, 0.0),
        (3, "B", "(all)", "(all)", 2, 1, 0.0, 0.0, 1.0),
        (7, "(all)", "(all)", "(all)", 4, 2, 0.25, 0.25, 0.5),
    ]


def test_change_report_lists_changed_columns_and_ignores_stale_updates(report):
    updates = [
        make_june_appointment(1, 3, "NoShow"),
        make_june_appointment(2, 2, clinic_id=9, created_at=LATER_CREATED_AT),
        make_june_appointment(3, 2, "NoShow", created_at=datetime(2025, 1, 1)),
        make_june_appointment(5, 2),
    ]
    assert report(
        "rebuild_change_report",
        appointments=[
            make_june_appointment(1, 2),
            make_june_appointment(2, 2),
            make_june_appointment(3, 2),
            make_june_appointment(4, 2, patient_id=2),
        ],
        appointment_updates=updates,
        patients=[patient(1), patient(2)],
        patient_updates=[patient(2, zip_code="")],
    ) == [
        (1, "changed", "appointment_date,status,wait_days"),
        (2, "removed", None),
        (4, "changed", "zip_code"),
        (5, "added", None),
    ]


def test_primary_key_check_detects_join_fanout_from_duplicate_patients(report):
    appointments = [
        make_june_appointment(1, 2),
        make_june_appointment(1, 2, created_at=LATER_CREATED_AT),
        make_june_appointment(2, 2),
        make_june_appointment(3, 2, clinic_id=9),
        make_june_appointment(3, 2, clinic_id=9),
    ]
    assert report(
        "check_primary_keys", appointments=appointments, patients=[patient(1)] * 3
    ) == [
        ("appointments", 1, 2, 2),
        ("appointments", 3, 2, 1),
        ("fact_appointment", 1, 6, 2),
        ("fact_appointment", 2, 3, 1),
        ("patients", 1, 3, 1),
    ]


def test_capacity_counts_overlaps_once_and_splits_weeks_on_monday(report):
    shifts = [
        shift(1, datetime(2025, 6, 8, 20), datetime(2025, 6, 8, 23)),
        shift(2, datetime(2025, 6, 8, 22), datetime(2025, 6, 9, 1, 0, 59)),
        shift(3, datetime(2025, 6, 20, 9), datetime(2025, 6, 20, 8)),
    ]
    appointments = [
        make_june_appointment(1, 8, start_time="23:30:00", duration_mins=60),
        make_june_appointment(2, 8, "NoShow", start_time="23:20:00"),
        make_june_appointment(3, 8, "Canceled", start_time="21:00:00"),
        make_june_appointment(4, 29, start_time="23:50:00"),
    ]
    assert report(
        "provider_capacity_utilization",
        appointments=appointments,
        provider_rosters=shifts,
    ) == [
        (1, june_date(2), 240, 200, 80, 60, 20, 0.25),
        (1, june_date(9), 60, 30, 0, 0, 0, 0.0),
        (1, june_date(23), 0, 0, 20, 20, 0, None),
    ]


def test_openings_are_generated_from_contiguous_free_intervals(report):
    shifts = [
        shift(1, datetime(2026, 2, 24, 22), datetime(2026, 2, 25, 1)),
        shift(2, datetime(2026, 3, 1, 23, 15), datetime(2026, 3, 1, 23, 50)),
        shift(3, datetime(2026, 3, 1, 23, 50), datetime(2026, 3, 2, 0, 45)),
    ]
    overnight_appointment = make_appointment(
        1, appointment_date=date(2026, 2, 24), start_time="23:50:00"
    )
    providers = [provider(1), provider(2), provider(3, active_flag=False)]
    assert report(
        "provider_next_openings",
        appointments=[overnight_appointment],
        provider_rosters=shifts,
        providers=providers,
    ) == [
        (
            1,
            "Allergy",
            4,
            datetime(2026, 2, 25, 0, 10),
            datetime(2026, 3, 1, 23, 45),
            5,
        ),
        (2, "Allergy", 0, None, None, None),
    ]


def test_off_roster_bookings_counts_only_minutes_outside_provider_shifts(report):
    shifts = [
        shift(1, datetime(2025, 6, 8, 22), datetime(2025, 6, 8, 23)),
        shift(2, datetime(2025, 6, 8, 22), datetime(2025, 6, 8, 23)),
        shift(
            3, datetime(2025, 6, 8, 23), datetime(2025, 6, 9, 0, 10, 30), clinic_id=2
        ),
    ]
    appointments = [
        make_june_appointment(1, 8, start_time="22:50:00"),
        make_june_appointment(2, 8, start_time="21:50:00"),
        make_june_appointment(3, 8, start_time="23:30:00", duration_mins=60),
        make_june_appointment(4, 8, "Canceled"),
        make_june_appointment(5, 8, start_time="22:00:00", provider_id=2),
        make_appointment(6, appointment_date=date(2026, 2, 25), status="Scheduled"),
    ]
    assert report(
        "off_roster_bookings", appointments=appointments, provider_rosters=shifts
    ) == [
        (2, 1, 1, datetime(2025, 6, 8, 21, 50), 20, 10, False, False),
        (3, 1, 1, datetime(2025, 6, 8, 23, 30), 60, 20, False, False),
        (5, 2, 1, datetime(2025, 6, 8, 22), 20, 20, True, False),
        (6, 1, 1, datetime(2026, 2, 25, 9), 20, 20, True, True),
    ]


def test_only_overlapping_shifts_at_different_clinics_conflict(report):
    shifts = [
        shift(1, datetime(2025, 6, 8, 20), datetime(2025, 6, 9, 1)),
        shift(2, datetime(2025, 6, 8, 21), datetime(2025, 6, 8, 23, 30)),
        shift(3, datetime(2025, 6, 8, 18), datetime(2025, 6, 8, 20), clinic_id=2),
        shift(4, datetime(2025, 6, 8, 23), datetime(2025, 6, 9, 0, 30), clinic_id=2),
        shift(
            5, datetime(2025, 6, 8, 23, 15), datetime(2025, 6, 8, 23, 20), clinic_id=3
        ),
        shift(
            6,
            datetime(2025, 6, 8, 20),
            datetime(2025, 6, 9, 1),
            provider_id=2,
            clinic_id=4,
        ),
    ]
    assert report("roster_clinic_conflicts", provider_rosters=shifts) == [
        (1, june_date(2), 60, datetime(2025, 6, 8, 23), 3),
        (1, june_date(9), 30, datetime(2025, 6, 9), 2),
    ]


def test_hourly_fill_rate_counts_double_bookings_once_and_stops_at_reporting_date(
    report,
):
    shifts = [
        shift(1, datetime(2025, 6, 10, 9, 30), datetime(2025, 6, 10, 11)),
        shift(2, datetime(2026, 2, 23, 23, 20), datetime(2026, 2, 24, 2)),
        shift(3, datetime(2025, 6, 10, 9), datetime(2025, 6, 10, 11), provider_id=2),
    ]
    appointments = [
        make_june_appointment(1, 10),
        make_june_appointment(2, 10, start_time="09:45:00", duration_mins=30),
        make_june_appointment(3, 10, start_time="09:50:00"),
    ]
    assert report(
        "roster_fill_by_hour", appointments=appointments, provider_rosters=shifts
    ) == [
        ("Allergy", "Monday", 23, 1, 40, 0, 0.0),
        ("Allergy", "Tuesday", 9, 1, 30, 15, 0.5),
        ("Allergy", "Tuesday", 10, 1, 60, 15, 0.25),
    ]


def test_late_arriving_patient_update_splits_scd2_period_and_rerun_is_idempotent(
    spark, warehouse, tmp_path
):
    initial_ts, late_arriving_ts, latest_ts = (
        datetime(2025, 6, day, 9) for day in (5, 10, 20)
    )
    source_dir = write_extract(
        tmp_path / "source",
        patients=[
            patient(1, created_at=initial_ts),
            patient(1, created_at=latest_ts),
            patient(1, created_at=latest_ts),
        ],
        patient_updates=[patient(1, zip_code="00000", created_at=late_arriving_ts)],
        appointments=[
            make_june_appointment(1, 1),
            make_june_appointment(2, 10, start_time="08:59:59"),
            make_june_appointment(3, 10),
            make_june_appointment(4, 25, patient_id=2),
        ],
    )
    folders_per_run = []
    for _ in range(2):
        history_df = discover_jobs()["patient_history_dimension"](
            spark, source_dir, warehouse.root
        )
        assert sorted_rows(
            history_df, "valid_from", "valid_to", "is_current", "zip_code", "appt_count"
        ) == [
            (initial_ts, late_arriving_ts, False, None, 2),
            (late_arriving_ts, latest_ts, False, "00000", 1),
            (latest_ts, None, True, None, 0),
        ]
        folders_per_run.append(warehouse.layer("history").folders(PATIENT_HISTORY))
    assert folders_per_run[0] == folders_per_run[1]

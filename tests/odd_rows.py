"""Generate a small extract of edge-case rows. All names, numbers and malformed lines are synthetic test data."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from tests.support import (
    Record,
    make_appointment,
    appt_type,
    clinic,
    patient,
    provider,
    shift,
)

WALK_IN_PATIENT_ID = 0
MAX_ID = 2**63 - 1

NAMES = (
    "Team 10",
    "team 9",
    "Team 9",
    "Team 009",
    "Team 9 ",
    "Team 10",
    "Team 0",
    "Team !",
    "Team 123456789012345678901234567890",
    "",
    "(all)",
    ' Ash, "Birch" \\ Cedar ',
    'two\nlines\r\nand\ra "quote"',
    "Île-Æsir 日本 😀",
    "\\N",
)
STATUSES = (
    *["Completed", "NoShow"] * 8,
    *["Rescheduled"] * 7,
    *["Canceled", "Scheduled"] * 2,
    *(
        "NOSHOW  ",
        "canceled ",
        " NoShow",
        "NoShow\t",
        "NoShow\n",
        "No Show",
        "Cancelled",
        "re_scheduled",
        "Annulé",
        "",
    ),
)
REASONS = (
    *(None, None, "", "  ", "\t"),
    *(
        "No ride",
        " NO\t\r\n RIDE ",
        "Patient request",
        'Said "no", twice\\',
        "Fiancé",
        "x" * 100,
    ),
)
TIMES = (
    *("00:00:00", "08:00:00", "09:40:00", "09:40:30", "09:59:59"),
    *("10:00:00", "12:00:00", "15:59:59", "16:00:00", "23:50:00"),
)
DURATIONS = (*[20] * 8, 1, 10, 100, 0, -15, 1440, 5000)
BIRTH_DATES = (
    date(1900, 1, 1),
    date(1, 1, 1),
    date(1904, 3, 1),
    date(1960, 2, 29),
    date(2008, 2, 29),
    date(2007, 3, 1),
    date(2025, 3, 2),
    date(2113, 1, 1),
)
ZIP_CODES = (
    None,
    "",
    "02134",
    "02134-0001",
    "0213",
    "02134\n",
    " 02134",
    "UNKNOWN",
    "٠٢١٣٤",
    "\\N",
)
# Covers the bounds of both calendars, a year boundary, leap-day birthdays, the outreach year and a pre-epoch date.
BOUNDARY_DATES = (
    date(2024, 8, 24),
    date(2024, 9, 24),
    date(2024, 12, 31),
    date(2025, 2, 25),
    *[date(2025, 3, 1)] * 3,
    date(2025, 3, 9),
    date(2025, 5, 29),
    *[date(2025, 12, 31)] * 3,
    date(2026, 2, 24),
    date(2026, 3, 1),
    date(2026, 3, 26),
    date(2026, 4, 23),
    date(1969, 12, 31),
)

VALID_LINE = (
    "1,2,3,4,5,2025-06-01,2025-06-10,09:00:00,20,Completed,,2025-03-09 02:30:00"
)
VALID_FIELDS = VALID_LINE.split(",")
VALID_FORM = {
    "patient_id": "-07",
    "mrn": "",
    "dob": "2000-02-29",
    "gender": "F",
    "zip_code": "",
    "created_at": "2025-03-09 02:30:00",
}
EDGE_CASE_NUMBERS = (
    *("-0", "007", "+1", " 1", "1 ", "1.0", "1e3", "-", "٣"),
    *("2147483648", str(MAX_ID), str(MAX_ID + 1), str(-MAX_ID - 1), "0" * 40 + "1"),
)
EDGE_CASE_DATES = (
    "0000-01-01",
    "0001-01-01",
    "1582-10-10",
    "2024-02-29",
    "2025-02-29",
    "2025-6-1",
    "2025-06",
    "9999-12-31",
)
EDGE_CASE_TIMES = ("24:00:00", "23:59:60", "9:00:00", "23:59:59", "09:00", "09:00:00.5")
EDGE_CASE_TEXTS = (
    *(
        "",
        " ",
        '""',
        '" "',
        '""""',
        '"a,b"',
        '"a""b"',
        '"""a"""',
        'a"b',
        '"a"b',
        '"a',
        ' "a"',
        '"a" ',
        "a,b",
    ),
    *("a\\", '"a\\"', '"a\\""b"', "#", "null", "\\N", "a￿b", "\0", "a\0b", "﻿a", "a b"),
    *("😀" * 20, "😀" * 21, "x" * 100, "x" * 101, '"' + '""' * 9000 + '"'),
)
EDGE_CASE_TIMESTAMPS = (
    *(f"{day} 00:00:00" for day in EDGE_CASE_DATES),
    *(f"2025-06-01 {time}" for time in EDGE_CASE_TIMES),
    *("2025-06-01T09:00:00", "2025-06-01", "2025-06-01  09:00:00"),
)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[Record]]:
    """Generate rows for every extract table, keyed by table name."""
    draw = random.Random(seed)
    patients = _generate_versions(draw, _generate_patient, [*range(-2, 40), MAX_ID])
    appointments = _generate_versions(
        draw, _generate_appointment, [*range(-5, 1500), MAX_ID]
    )
    appointments.append(
        make_appointment(-MAX_ID, duration_mins=2**31 - 1, provider_id=2)
    )
    return {
        "clinics": [
            clinic(
                clinic_id, NAMES[-clinic_id], state_code=draw.choice(("QA", "qa", ""))
            )
            for clinic_id in range(7)
        ],
        "providers": [
            provider(
                provider_id,
                name,
                specialty=draw.choice(("Allergy", "allergy", "")),
                active_flag=provider_id % 5 != 4,
            )
            for provider_id, name in enumerate(NAMES)
        ],
        "appointment_types": [
            appt_type(1),
            appt_type(2, minutes=0),
            appt_type(3, "(all)", -(2**31)),
            appt_type(9, ""),
        ],
        "patients": patients,
        "appointments": appointments,
        "patient_updates": _generate_updates(
            draw, _generate_patient, patients, range(40, 44)
        ),
        "appointment_updates": _generate_updates(
            draw, _generate_appointment, appointments, range(1500, 1600)
        ),
        "appointment_lines": _lines(),
        "patient_intake": _generate_intake_forms(),
        "provider_rosters": [
            _generate_shift(draw, shift_id) for shift_id in range(900)
        ],
    }


def _generate_patient(draw: random.Random, patient_id: int) -> Record:
    return patient(
        patient_id,
        mrn=draw.choice(
            (
                "",
                "  ",
                f"t-{draw.randrange(15)}",
                f" T-{draw.randrange(15)} ",
                f"U-{patient_id % 1000}",
            )
        ),
        dob=draw.choice(BIRTH_DATES),
        gender=draw.choice(("Female", "Female", "Female", "female ", " Female", "")),
        zip_code=draw.choice((*ZIP_CODES, *["02134"] * 8)),
        created_at=datetime(2025, 3, 9, 2, 30)
        + timedelta(microseconds=draw.randrange(10**6)),
    )


def _generate_appointment(draw: random.Random, appointment_id: int) -> Record:
    appointment_date = draw.choice(BOUNDARY_DATES) + timedelta(
        days=draw.choice((-1, 0, 0, 1))
    )
    created_date = appointment_date + timedelta(
        days=draw.choice((-40, -8, -3, -2, 0, 0, 1, 5, 7, 8, 30, 31))
    )
    return make_appointment(
        appointment_id,
        patient_id=draw.choice(
            (WALK_IN_PATIENT_ID, draw.randrange(-2, 46), draw.randrange(-2, 46))
        ),
        provider_id=draw.choice(
            (0, draw.randrange(len(NAMES) + 1), draw.randrange(len(NAMES)))
        ),
        clinic_id=draw.choice((1, draw.randrange(8), draw.randrange(7))),
        appt_type_id=draw.choice((*[1] * 12, 2, 2, 3, 3, 4, 9)),
        booked_date=appointment_date
        - timedelta(days=draw.choice((-3, 0, 0, 1, 7, 8, 14, 15, 30, 31, 90, 91))),
        appointment_date=appointment_date,
        start_time=draw.choice(TIMES),
        duration_mins=draw.choice(DURATIONS),
        status=draw.choice(STATUSES),
        cancel_reason=draw.choice(REASONS),
        created_at=datetime(
            created_date.year,
            created_date.month,
            created_date.day,
            2,
            59,
            59,
            draw.randrange(10**6),
        ),
    )


def _generate_shift(draw: random.Random, shift_id: int) -> Record:
    """Generate a shift that may overlap or adjoin others, cross a day or week boundary, or end before it starts."""
    day = draw.choice(BOUNDARY_DATES) + timedelta(days=draw.choice((-1, 0, 1)))
    opens_at = datetime(
        day.year,
        day.month,
        day.day,
        draw.choice((0, 2, 8, 12, 20)),
        0,
        0,
        draw.choice((0, 0, 0, 999)),
    )
    hours = draw.choice((4, 4, 4, 8, 0.4, 1e-6, 0, -3, 200))
    return shift(
        shift_id,
        opens_at,
        opens_at + timedelta(hours=hours),
        draw.randrange(len(NAMES) + 2),
        shift_id % 3,
    )


def _generate_versions(draw: random.Random, row_factory, ids) -> list[Record]:
    """Generate one to three independent versions per ID, plus some exact duplicates, in random order."""
    rows = [
        row_factory(draw, record_id)
        for record_id in ids
        for _ in range(draw.choice((1, 1, 2, 3)))
    ]
    rows += draw.sample(rows, len(rows) // 10)
    return draw.sample(rows, len(rows))


def _generate_updates(
    draw: random.Random, row_factory, existing_rows: list[Record], new_ids
) -> list[Record]:
    """Generate inserts, newer and stale versions, exact replays, and conflicting rows that tie on `created_at`."""
    id_column = next(iter(existing_rows[0]))
    distinct_rows = list(
        {(row[id_column], row["created_at"]): row for row in existing_rows}.values()
    )
    sampled_rows = draw.sample(distinct_rows, len(distinct_rows) // 3)
    tied_rows = [
        {**row_factory(draw, row[id_column]), "created_at": row["created_at"]}
        for row in sampled_rows[0::3]
    ]
    return [
        *_generate_versions(
            draw,
            row_factory,
            [*new_ids, *(row[id_column] for row in sampled_rows[1::3])],
        ),
        *tied_rows,
        *sampled_rows[2::3],
    ]


def _lines() -> list[Record]:
    """Generate CSV lines with edge-case values in one field at a time, plus blank, header and malformed lines."""
    edge_cases_by_field = (
        *[EDGE_CASE_NUMBERS] * 5,
        EDGE_CASE_DATES,
        EDGE_CASE_DATES,
        EDGE_CASE_TIMES,
        EDGE_CASE_NUMBERS,
        EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS,
        EDGE_CASE_TIMESTAMPS,
    )
    texts = ["", " ", "appointment_id,patient_id", "appointment_id"]
    texts += [
        VALID_LINE,
        VALID_LINE,
        VALID_LINE + ",",
        VALID_LINE[:30],
        VALID_LINE.replace(",", ";"),
    ]
    for position, values in enumerate(edge_cases_by_field):
        for value in (*values, "", '""', f'"{VALID_FIELDS[position]}"'):
            texts.append(
                ",".join(
                    (*VALID_FIELDS[:position], value, *VALID_FIELDS[position + 1 :])
                )
            )
    file_names = ("", "desk a.csv", "Desk A.csv")
    lines = [
        {"line_id": i, "file_name": file_names[i % 3], "line_text": text}
        for i, text in enumerate(texts)
    ]
    return [*lines, {"line_id": -1, "file_name": "blank.csv", "line_text": ""}]


def _generate_intake_forms() -> list[Record]:
    length_edge_cases = ("😀" * 10, "😀" * 11, " " * 20, " " * 21)
    edge_cases_by_field = {
        "patient_id": EDGE_CASE_NUMBERS,
        "dob": EDGE_CASE_DATES,
        "created_at": EDGE_CASE_TIMESTAMPS,
    }
    mutated_forms = [
        {**VALID_FORM, field: value}
        for field, valid_value in VALID_FORM.items()
        for value in (
            *edge_cases_by_field.get(field, length_edge_cases),
            None,
            "",
            valid_value + "\n",
        )
    ]
    return [
        {"intake_id": 100 - i, **form}
        for i, form in enumerate([VALID_FORM, VALID_FORM, *mutated_forms])
    ]

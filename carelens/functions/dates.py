"""Date and time SQL expressions. None depends on the session time zone or locale."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

# Days from booking to visit. A booking recorded after the visit gives a negative wait.
WAIT_DAYS = "datediff(appointment_date, booked_date)"


def date_literal(day: date) -> str:
    """Format `day` as a SQL date literal."""
    return f"DATE '{day.isoformat()}'"


def label_at(index: str, labels: Sequence[str]) -> str:
    """Look up the label at a zero-based `index`."""
    return f"array({', '.join(map(repr, labels))})[{index}]"


def date_key(day: str) -> str:
    """Convert a date to a yyyymmdd integer key."""
    return f"(year({day}) * 10000 + month({day}) * 100 + day({day}))"


def month_key(day: str) -> str:
    """Convert a date to a yyyymm integer key."""
    return f"(year({day}) * 100 + month({day}))"


def month_start(day: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({day}, 'month')"


def week_start(day: str) -> str:
    """Truncate a date to the Monday of its week."""
    return f"date_sub({day}, weekday({day}))"


def day_name(day: str) -> str:
    """Return the full English weekday name."""
    return label_at(f"weekday({day})", DAY_NAMES)


def date_parts(day: str) -> dict[str, str]:
    """Return expressions for year, month, full English month name and quarter, keyed by column name."""
    return {
        "cal_year": f"year({day})",
        "cal_month": f"month({day})",
        "month_name": label_at(f"month({day}) - 1", MONTH_NAMES),
        "cal_quarter": f"quarter({day})",
    }


def sunday_week(day: str) -> str:
    """Return the dashboard's week number, 1 to 54. Weeks start on Sunday and week 1 contains 1 January."""
    return f"CAST((dayofyear({day}) - dayofweek({day}) + 13) div 7 AS int)"


def explode_periods(day: str, grains: Sequence[str]) -> str:
    """Return a generator expression that explodes a date into one (period_grain, period_label) row per grain."""
    label_exprs = {
        "month": f"format_string('%04d-%02d', year({day}), month({day}))",
        "quarter": f"format_string('%04d-Q%d', year({day}), quarter({day}))",
        "year": f"format_string('%04d', year({day}))",
        "total": "'all'",
    }
    stack_args = ", ".join(f"'{grain}', {label_exprs[grain]}" for grain in grains)
    return f"stack({len(grains)}, {stack_args}) AS (period_grain, period_label)"


def age_in_years(birth_date: str, day: str) -> str:
    """Return age in whole years on `day`, or null before birth. Leap-day birthdays fall on 1 March in non-leap years."""
    return f"IF({birth_date} <= {day}, ({date_key(day)} - {date_key(birth_date)}) div 10000, NULL)"


def hour_of_day(time: str) -> str:
    """Extract the hour from an HH:mm:ss string."""
    return f"CAST(substr({time}, 1, 2) AS int)"


def second_of_day(time: str) -> str:
    """Convert an HH:mm:ss string to seconds since midnight."""
    minute, second = (
        f"CAST(substr({time}, {position}, 2) AS int)" for position in (4, 7)
    )
    return f"({hour_of_day(time)} * 3600 + {minute} * 60 + {second})"


def clock_second(time: str) -> str:
    """Return `second_of_day` for a valid HH:mm:ss string, else null, so values round-trip through `clock_text`."""
    return rf"IF({time} RLIKE r'\A(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z', {second_of_day(time)}, NULL)"


def clock_text(second: str) -> str:
    """Format seconds since midnight as HH:mm:ss."""
    parts = (f"{second} div 3600", f"{second} div 60 % 60", f"{second} % 60")
    padded = ", ".join(f"lpad(CAST({part} AS string), 2, '0')" for part in parts)
    return f"concat_ws(':', {padded})"


def timeline_second(day: str, second: str) -> str:
    """Combine a date and seconds since midnight into epoch seconds, with no time zone conversion."""
    return f"(unix_date({day}) * {SECONDS_PER_DAY}L + {second})"


def timeline_timestamp(epoch_offset: str, unit: str = "SECOND") -> str:
    """Convert a `timeline_second` value, or a `timeline_micro` value if `unit` is MICROSECOND, to a local timestamp."""
    return f"timestampadd({unit}, {epoch_offset}, TIMESTAMP_NTZ '1970-01-01 00:00:00')"


def timeline_micro(timestamp: str) -> str:
    """Convert a local timestamp to microseconds since the same epoch as `timeline_second`."""
    minute_start = timeline_second(
        f"CAST({timestamp} AS date)",
        f"hour({timestamp}) * 3600 + minute({timestamp}) * 60",
    )
    return f"({minute_start} * {MICROS_PER_SECOND} + CAST(extract(SECOND FROM {timestamp}) * {MICROS_PER_SECOND} AS bigint))"


def hour_start(timestamp: str) -> str:
    """Truncate a local timestamp to the hour. Avoids `date_trunc`, which converts through the session time zone."""
    return f"timestampadd(HOUR, hour({timestamp}), CAST(CAST({timestamp} AS date) AS timestamp_ntz))"

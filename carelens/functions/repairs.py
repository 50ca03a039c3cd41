"""Warehouse data cleansing rules for invalid booking dates and missing cancel reasons."""

from __future__ import annotations

from carelens.functions.status import is_canceled_or_rescheduled

DEFAULT_CANCEL_REASON = "Patient request"
ASSUMED_WAIT_DAYS = 7


def repair_booked_date(
    booked_date: str, visit_date: str, assumed_wait_days: int = ASSUMED_WAIT_DAYS
) -> str:
    """Replace a booking date later than the visit with the date `assumed_wait_days` before the visit."""
    return f"IF({booked_date} > {visit_date}, date_sub({visit_date}, {assumed_wait_days}), {booked_date})"


def repair_cancel_reason(status: str, reason: str) -> str:
    """Fill a missing reason with the default if canceled or rescheduled; return null for any other status."""
    return f"IF({is_canceled_or_rescheduled(status)}, coalesce({reason}, '{DEFAULT_CANCEL_REASON}'), NULL)"

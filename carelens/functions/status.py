"""SQL expressions that classify, encode and normalize free-text appointment statuses."""

from __future__ import annotations

COMPLETED = "Completed"
NO_SHOW = "NoShow"
CANCELED = "Canceled"
RESCHEDULED = "Rescheduled"

# The four statuses used by the KPIs, keyed by flag column name.
STATUS_BY_FLAG = {
    "is_completed": COMPLETED,
    "is_no_show": NO_SHOW,
    "is_canceled": CANCELED,
    "is_rescheduled": RESCHEDULED,
}

# The values the scheduling system writes by convention. Open visits have status Scheduled.
STANDARD_STATUSES = (*STATUS_BY_FLAG.values(), "Scheduled")

# Spellings accepted during normalization, mapped to their canonical status.
STATUS_ALIASES = {
    **{status: status for status in STATUS_BY_FLAG.values()},
    "Cancelled": CANCELED,
}


def has_status(status: str, *values: str) -> str:
    """Check whether `status` is one of `values`, ignoring only case and trailing spaces."""
    return rf"({status} RLIKE r'(?i)\A(?:{'|'.join(values)}) *\z')"


def is_canceled_or_rescheduled(status: str) -> str:
    """Check whether the appointment was canceled or rescheduled."""
    return has_status(status, CANCELED, RESCHEDULED)


def status_flags(status: str) -> dict[str, str]:
    """Return the four status flag expressions, keyed by name. Any other status, such as 'No Show', sets no flag."""
    return {flag: has_status(status, value) for flag, value in STATUS_BY_FLAG.items()}


def outcome_code(status: str) -> str:
    """Encode the status as a tinyint to reduce shuffle size: 1 to 4 for the KPI statuses, otherwise 0."""
    branches = (
        f"WHEN {has_status(status, value)} THEN {code}Y"
        for code, value in enumerate(STATUS_BY_FLAG.values(), 1)
    )
    return f"CASE {' '.join(branches)} ELSE 0Y END"


def outcome_flags(outcome: str) -> dict[str, str]:
    """Decode an `outcome_code` into the four status flag expressions, keyed by name."""
    return {
        flag: f"({outcome} = {code}Y)" for code, flag in enumerate(STATUS_BY_FLAG, 1)
    }


def word_number(status: str) -> str:
    """Encode `status` as its index in `STANDARD_STATUSES`, or null if there is no exact match."""
    branches = (
        f"WHEN '{value}' THEN {index}" for index, value in enumerate(STANDARD_STATUSES)
    )
    return f"CASE {status} {' '.join(branches)} END"


def numbered_word(number: str) -> str:
    """Decode an index produced by `word_number` back to its status string."""
    branches = (
        f"WHEN {index} THEN '{value}'" for index, value in enumerate(STANDARD_STATUSES)
    )
    return f"CASE {number} {' '.join(branches)} END"


def to_kpi_status(status: str) -> str:
    """Map `status` to the canonical status used by the KPIs, or null if none matches."""
    branches = (
        f"WHEN {has_status(status, value)} THEN '{value}'"
        for value in STATUS_BY_FLAG.values()
    )
    return f"CASE {' '.join(branches)} END"


def normalize_status(status: str) -> str:
    """Map `status` to its canonical value by case-insensitive match on its ASCII letters only; null if none matches."""
    non_letters = "[^a-z]*+"
    branches = (
        rf"WHEN {status} RLIKE r'(?i)\A{non_letters}{non_letters.join(alias)}{non_letters}\z' THEN '{canonical}'"
        for alias, canonical in STATUS_ALIASES.items()
    )
    return f"CASE {' '.join(branches)} END"

"""SQL expressions that normalize names, ZIP codes and free text."""

from __future__ import annotations


def natural_order_key(name: str) -> str:
    """Build a case-insensitive natural sort key that orders digit runs numerically: 'team 9' < 'Team 10'.

    Each digit run is stripped of leading zeros and prefixed with its length. Runs of any size then
    sort as if zero-padded to a fixed width, while the key stays short.
    """
    tokens = f"regexp_extract_all(lower({name}), '[0-9]+|[^0-9]+', 0)"
    digits = "trim(LEADING '0' FROM piece)"
    numeric_key = f"concat(lpad(CAST(length({digits}) AS string), 10, '0'), {digits})"
    return f"array_join(transform({tokens}, piece -> IF(piece RLIKE '^[0-9]', {numeric_key}, piece)), '')"


def five_digit_zip(zip_code: str) -> str:
    """Return the first five digits of a well-formed ZIP or ZIP+4 code, otherwise 'unknown'."""
    return rf"IF({zip_code} RLIKE r'\A[0-9]{{5}}(-[0-9]{{4}})?\z', substr({zip_code}, 1, 5), 'unknown')"


def normalize_text(text: str) -> str:
    """Lowercase the text, collapse whitespace to single spaces and trim it."""
    return rf"trim(regexp_replace(lower({text}), r'[ \t\r\n]+', ' '))"

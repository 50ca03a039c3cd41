"""Strict casts from strings. Spark's built-in casts trim spaces and accept partial dates; loads must not."""

from __future__ import annotations

from carelens.schemas import Table

_INTEGER_PATTERN = "-?[0-9]+"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

# The only accepted string format for each data type.
TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "boolean": "(?:true|false)",
    "date": _DATE_PATTERN,
    "timestamp_ntz": f"{_DATE_PATTERN} {_TIME_PATTERN}",
}


def get_column_pattern(table: Table, column: str) -> str | None:
    """Return the regex that the column's raw values must match, or None if any string is valid."""
    return (
        _TIME_PATTERN
        if column in table.clock_times
        else TYPE_PATTERNS.get(table.columns[column])
    )


def strict_cast(table: Table, column: str) -> str:
    """Cast a string column to its declared type. Malformed, invalid and out-of-range values become null."""
    pattern = get_column_pattern(table, column)
    if pattern is None:
        return column
    return rf"IF({column} RLIKE r'\A{pattern}\z', try_cast({column} AS {table.columns[column]}), NULL)"


def strict_casts(table: Table) -> dict[str, str]:
    """Return a `strict_cast` expression for every column of `table`, keyed by column name."""
    return {column: strict_cast(table, column) for column in table.columns}

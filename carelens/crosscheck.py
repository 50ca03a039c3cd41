"""DuckDB reference queries for independently validating job output.

Each query is named after its job, lives in the `sql` directory of the job's package, and reads the
source tables as views. The queries favor readability over scalability. A `$name` placeholder expands
to the common table expressions (CTEs) of that name in `plans/sql`.
"""

from __future__ import annotations

from importlib.resources import files
from string import Template

_SQL_JOB_PACKAGES = ("warehouse", "dashboard", "quality", "analysis", "streaming")
# `$visits` uses the calendar range for the default reporting date; `$later_visits` uses the range a month later.
_CALENDAR_RANGES = {
    "visits": "DATE '2024-08-24' AND DATE '2026-03-26'",
    "later_visits": "DATE '2024-09-24' AND DATE '2026-04-23'",
}


def expand_shared_ctes(statement: str) -> str:
    """Replace the `$name` placeholders in a SQL statement with the shared CTEs."""
    shared_ctes = _read_sql_statements("plans")
    visit_ctes = {
        name: Template(shared_ctes["visits"]).substitute(calendar=date_range)
        for name, date_range in _CALENDAR_RANGES.items()
    }
    return Template(statement).substitute(shared_ctes | visit_ctes)


def load_crosscheck_queries() -> dict[str, str]:
    """Load all reference queries with shared CTEs expanded, keyed by job name."""
    return {
        name: expand_shared_ctes(sql)
        for package in _SQL_JOB_PACKAGES
        for name, sql in _read_sql_statements(package).items()
    }


def _read_sql_statements(package: str) -> dict[str, str]:
    sql_files = sorted(
        (files("carelens") / package / "sql").iterdir(), key=lambda path: path.name
    )
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8").strip()
        for path in sql_files
    }

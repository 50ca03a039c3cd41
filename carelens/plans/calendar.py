"""The reporting calendar, which defines the date range that the views cover."""

from __future__ import annotations

from calendar import monthrange
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from carelens.functions import named_exprs
from carelens.functions.dates import date_key, date_literal, date_parts, day_name

# Default reporting date for jobs. The CLI passes today's date instead.
DEFAULT_AS_OF = date(2026, 2, 24)


@dataclass(frozen=True)
class Calendar:
    """An inclusive date range."""

    first: date
    last: date

    @classmethod
    def around(
        cls, as_of: date, months_back: int = 18, days_ahead: int = 30
    ) -> Calendar:
        """Build the calendar for a reporting date. The start day is clamped to the end of a shorter month."""
        year, month_index = divmod(as_of.year * 12 + as_of.month - 1 - months_back, 12)
        day = min(as_of.day, monthrange(year, month_index + 1)[1])
        return cls(date(year, month_index + 1, day), as_of + timedelta(days=days_ahead))

    def days(self) -> set[date]:
        """Return every date in the range."""
        return {
            self.first + timedelta(days=offset)
            for offset in range((self.last - self.first).days + 1)
        }

    def covers(self, *columns: str) -> str:
        """Return a SQL predicate that checks that all the date `columns` are within the range."""
        between = f"BETWEEN {date_literal(self.first)} AND {date_literal(self.last)}"
        return f"({' AND '.join(f'{column} {between}' for column in columns)})"

    def dimension_rows(self, spark: SparkSession) -> DataFrame:
        """Build the date dimension, with one row per day.

        `day_of_week` is a legacy column derived from the ISO week number, so it is constant within
        a week. It is kept for existing consumers; the actual weekday is `iso_day_of_week`.
        """
        days_df = spark.sql(
            f"SELECT explode(sequence({date_literal(self.first)}, {date_literal(self.last)})) AS day"
        )
        return days_df.select(
            *named_exprs(
                date_key=date_key("day"),
                cal_date="day",
                **date_parts("day"),
                week_of_year="weekofyear(day)",
                day_of_week="weekofyear(day) % 7 + 1",
                day_name=day_name("day"),
                iso_day_of_week="weekday(day) + 1",
            )
        )

"""Ratios of integers. Rounding uses integer arithmetic, so ties are not affected by floating-point error."""

from __future__ import annotations


def ratio(numerator: str, denominator: str) -> str:
    """Return the unrounded ratio, or null when the denominator is 0."""
    return f"try_divide({numerator}, {denominator})"


def rounded_ratio(numerator: str, denominator: str, digits: int, places: int) -> str:
    """Return the ratio as decimal(digits, places), rounded half away from zero, or null when the denominator is 0."""
    rounding_offset = f"IF({numerator} < 0, -1, 1) * ({denominator})"
    unscaled_value = f"({2 * 10**places} * ({numerator}) + {rounding_offset}) div nullif(2 * ({denominator}), 0)"
    return f"CAST(({unscaled_value}) * 1E-{places}BD AS decimal({digits}, {places}))"


def percent(numerator: str, denominator: str, places: int = 2) -> str:
    """Return the ratio as a percentage, rounded to `places` decimal places."""
    return rounded_ratio(f"100 * ({numerator})", denominator, 3 + places, places)


def percent_label(numerator: str, denominator: str, places: int) -> str:
    """Format the rounded percentage for display, such as '9.0%'. The result is exact for any two bigints."""
    numerator, denominator = (
        f"CAST({operand} AS decimal(38, 0))" for operand in (numerator, denominator)
    )
    return f"concat(CAST({percent(numerator, denominator, places)} AS string), '%')"


def sum_hundredths(column: str) -> str:
    """Return the exact sum, in hundredths, of a decimal column with scale 2."""
    return f"sum(CAST({column} * 100 AS bigint))"


def unrounded_mean(column: str) -> str:
    """Return the unrounded mean of a decimal column with scale 2; `avg` would keep only six decimal places."""
    return ratio(sum_hundredths(column), f"100 * count({column})")

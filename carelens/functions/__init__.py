"""Shared business logic, defined once as Spark SQL expression strings.

Each function takes and returns SQL expressions, so the DataFrame jobs and the views published to
the catalog share one definition. All of them compile to built-in Spark expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def named_exprs(**exprs: str) -> list[Column]:
    """Convert SQL expressions to columns aliased by keyword, for `select`, `groupBy` and `agg`."""
    return [F.expr(f"{expr} AS {name}") for name, expr in exprs.items()]

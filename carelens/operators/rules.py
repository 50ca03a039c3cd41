"""Validate rows against a table schema. Parquet does not enforce constraints, so loads run these checks instead."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from carelens.functions.casts import strict_cast, get_column_pattern
from carelens.schemas import LoadValidationError, Table


class Rule(NamedTuple):
    """A validation rule for one column, with a SQL predicate that matches violating rows."""

    column: str
    name: str
    broken_if: str


def value_rules(table: Table) -> list[Rule]:
    """Return the table's not-null and maximum-length rules."""
    required_columns = [name for name in table.columns if name not in table.optional]
    return [
        *(Rule(name, "not_null", f"{name} IS NULL") for name in required_columns),
        *(
            Rule(name, "max_length", f"length({name}) > {limit}")
            for name, limit in table.max_lengths.items()
        ),
    ]


def text_rules(table: Table) -> list[Rule]:
    """Return all rules for raw string rows: the value rules plus type checks."""
    typed_columns = [name for name in table.columns if get_column_pattern(table, name)]
    return [
        *value_rules(table),
        *(
            Rule(
                name,
                "type",
                f"{name} IS NOT NULL AND {strict_cast(table, name)} IS NULL",
            )
            for name in typed_columns
        ),
    ]


def violation_count_sql(table: Table) -> str:
    """Return a SQL aggregate that counts violations of the value rules."""
    return " + ".join(f"count_if({rule.broken_if})" for rule in value_rules(table))


def count_violations(df: DataFrame, table: Table) -> int:
    """Count rule violations in a typed DataFrame in one scan. Fails if a column has an incompatible type."""
    return table.conform(df).selectExpr(violation_count_sql(table)).first()[0]


def require_valid(df: DataFrame, table: Table) -> None:
    """Raise `LoadValidationError` if any value violates a rule."""
    if violations := count_violations(df, table):
        raise LoadValidationError(
            f"Values break the schema: {violations} in {table.name}."
        )


def require_unique(df: DataFrame, table: Table) -> None:
    """Raise `LoadValidationError` if any of the table's unique columns contains duplicates."""
    keys_sql = ", ".join(table.unique)
    # Multiple keys share one shuffle, distinguished by position. A single key needs no position column.
    keys_df = df.selectExpr(
        f"posexplode(array({keys_sql}))"
        if len(table.unique) > 1
        else f"{keys_sql} AS col"
    )
    for duplicate in (
        keys_df.groupBy(*keys_df.columns).count().where("count > 1").take(1)
    ):
        column = table.unique[duplicate.asDict().get("pos", 0)]
        raise LoadValidationError(
            f"{table.name} would have {duplicate['count']} rows with {column} {duplicate.col}."
        )


def require_new_keys(new_df: DataFrame, stored_df: DataFrame, table: Table) -> None:
    """Raise `LoadValidationError` if a new row's unique key already exists. Only the stored key columns are read."""
    for key in table.unique:
        for (value,) in (
            stored_df.select(key).join(new_df.select(key), key, "semi").take(1)
        ):
            raise LoadValidationError(
                f"{table.name} already has a row with {key} {value}."
            )

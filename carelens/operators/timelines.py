"""Lag and as-of lookups that avoid shuffling all of a key's rows to one task."""

from __future__ import annotations

from pyspark.sql import DataFrame

from carelens.functions import named_exprs


def with_previous(
    df: DataFrame,
    key: str,
    position: str,
    value: str,
    output_column: str,
    *,
    stride: int,
) -> DataFrame:
    """Add `output_column` with the last non-null `value` among rows with the same key and a lower `position`.

    This is an as-of lookup if only some rows have a value, and a lag if all do. Windows run within
    buckets of `stride` positions, and one summary row per bucket carries values forward to later buckets.

    Args:
        position: An integer expression that is unique within each key.
    """
    bucketed_df = df.select(
        "*",
        *named_exprs(
            _position=position, _value=value, _stride=f"({position}) div {stride}"
        ),
    )

    def previous_value_sql(partition_by: str, order_by: str) -> str:
        frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return f"last(_value, true) OVER (PARTITION BY {partition_by} ORDER BY {order_by} {frame})"

    carry_forward_df = (
        bucketed_df.groupBy(key, "_stride")
        .agg(
            *named_exprs(
                _value="max_by(_value, _position) FILTER (WHERE _value IS NOT NULL)"
            )
        )
        .select(
            key, "_stride", *named_exprs(_carried=previous_value_sql(key, "_stride"))
        )
    )
    previous_expr = f"coalesce({previous_value_sql(f'{key}, _stride', '_position')}, _carried) AS {output_column}"
    return bucketed_df.join(carry_forward_df, [key, "_stride"]).selectExpr(
        *df.columns, previous_expr
    )

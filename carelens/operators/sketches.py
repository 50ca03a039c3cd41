"""Approximate distinct counts using fixed-size, mergeable HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame

from carelens.functions import named_exprs

# 2**14 registers give a standard error of about 0.8%, and small counts are close to exact.
_REGISTER_BITS = 14
# Pre-merge sketches in this many groups, so that no single task receives a sketch from every other task.
_MERGE_GROUPS = 256


def sketch_sql(value_expr: str) -> str:
    """Return a SQL aggregate that builds a sketch from an integer expression."""
    return f"hll_sketch_agg({value_expr}, {_REGISTER_BITS})"


def merged_estimate_sql(sketch_column: str) -> str:
    """Return a SQL aggregate that merges a column of sketches and estimates the distinct count."""
    return f"hll_sketch_estimate(hll_union_agg({sketch_column}, true))"


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column of `df` with its `row_count`, `null_count` and `approx_distinct`, in a single pass."""
    partial_aggs = {"row_count": "count(*)"}
    summaries = []
    for index, name in enumerate(df.columns):
        # Hash first to support any type, and to count empty strings, which a sketch would skip.
        partial_aggs[f"sketch_{index}"] = sketch_sql(
            f"IF({name} IS NULL, NULL, xxhash64({name}))"
        )
        partial_aggs[f"nulls_{index}"] = f"count_if({name} IS NULL)"
        summaries.append(f"""struct(
                '{name}' AS column_name,
                coalesce(sum(row_count), 0) AS row_count,
                coalesce(sum(nulls_{index}), 0) AS null_count,
                {merged_estimate_sql(f"sketch_{index}")} AS approx_distinct
            )""")
    return (
        df.selectExpr("*", f"spark_partition_id() % {_MERGE_GROUPS} AS _group")
        .groupBy("_group")
        .agg(*named_exprs(**partial_aggs))
        .selectExpr(f"array({', '.join(summaries)}) AS columns")
        .selectExpr("inline(columns)")
    )

"""Helpers for safely referencing user-supplied columns and applying Arrow UDFs to text columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from carelens.llm.arrays import iter_text_slices


def column(name: str) -> Column:
    """Return the column with this exact name, quoted to allow dots and backticks."""
    return col("`{}`".format(name.replace("`", "``")))


def columns_except(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the column names of `df` that are not in `names`. Matching is case-insensitive, as in Spark."""
    excluded = {name.lower() for name in names}
    return [name for name in df.columns if name.lower() not in excluded]


def map_texts(
    text: Column, func: Callable[[pa.Array], pa.Array], data_type: str
) -> Column:
    """Apply `func` as an Arrow UDF to the UTF-8 bytes of `text`, in small batches of whole texts."""

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(batch) for batch in iter_text_slices(texts)])

    return arrow_udf(apply_in_batches, data_type)(text.cast("string").cast("binary"))

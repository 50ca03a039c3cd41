"""Deduplication of append-only tables and change detection for incoming batches."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from carelens.functions import named_exprs
from carelens.operators.packing import NOT_PACKED, Packing
from carelens.operators.sizes import fits_broadcast
from carelens.session import staged


def latest(
    df: DataFrame, key: str, *, order: str = "created_at", whole_row: bool = False
) -> DataFrame:
    """Return the latest row by `order` for each `key`. Tied rows are assumed to be duplicates.

    Uses an aggregate rather than a window, so partial aggregation reduces each key to one row per
    task before the shuffle. Rows without strings are aggregated column by column, which avoids a
    sort and allows column pruning. `whole_row` aggregates the columns as one struct instead, so
    that several branches of one query reuse a single shuffle.
    """
    value_columns = [name for name in df.columns if name != key]
    grouped = df.groupBy(key)
    if whole_row or any(dtype == "string" for _, dtype in df.dtypes):
        latest_df = grouped.agg(
            *named_exprs(newest=f"max_by(struct({', '.join(value_columns)}), {order})")
        )
        return latest_df.selectExpr(key, "newest.*")
    return grouped.agg(
        *named_exprs(**{name: f"max_by({name}, {order})" for name in value_columns})
    )


@dataclass(frozen=True)
class Changes:
    """The rows that a batch deletes (`withdrawn`) and inserts (`added`). An update appears in both."""

    withdrawn: DataFrame
    added: DataFrame

    def where(self, condition: str) -> Changes:
        """Filter both the deleted and the inserted rows by `condition`."""
        return Changes(self.withdrawn.where(condition), self.added.where(condition))

    def signed(self) -> DataFrame:
        """Union both sides, with `sign` -1 for deleted rows and 1 for inserted rows."""
        return self.withdrawn.selectExpr("*", "-1 AS sign").unionByName(
            self.added.selectExpr("*", "1 AS sign")
        )


def compute_changes(stored: DataFrame, desired_df: DataFrame) -> Changes:
    """Diff two full snapshots with the same columns, returning the changes from `stored` to `desired_df`."""
    diff_df = (
        Changes(stored, desired_df)
        .signed()
        .groupBy(*stored.columns)
        .agg(F.sum("sign").alias("sign"))
    )
    return Changes(
        diff_df.where("sign < 0").drop("sign"), diff_df.where("sign > 0").drop("sign")
    )


def find_matching_rows(
    stored: DataFrame,
    batch_df: DataFrame,
    keys: Sequence[str],
    packing: Packing | None = None,
) -> DataFrame:
    """Return the stored rows whose `keys` occur in `batch_df`, which should be staged and deduplicated.

    The batch's range on the first key is pushed down to the Parquet reader for data skipping. Spark
    broadcasts a batch whose files are small, which avoids shuffling the stored table. Otherwise
    `packing`, if given, packs the stored rows to reduce the shuffle size.
    """
    min_key, max_key = batch_df.selectExpr(
        f"CAST(min({keys[0]}) AS string)", f"CAST(max({keys[0]}) AS string)"
    ).first()
    key_type = batch_df.schema[keys[0]].dataType
    pruned_df = stored.where(
        col(keys[0]).between(lit(min_key).cast(key_type), lit(max_key).cast(key_type))
    )
    keys_df = batch_df.selectExpr(*keys)
    df, unpack = (
        packing.pack(pruned_df, *keys)
        if packing and not fits_broadcast(keys_df)
        else (pruned_df, NOT_PACKED)
    )
    return unpack(df.join(keys_df, list(keys), "semi"))


@contextmanager
def changes_from(
    stored: DataFrame, offered: DataFrame, key: str, packing: Packing | None = None
) -> Iterator[Changes]:
    """Yield the changes needed to upsert `offered` into `stored`. Both need one row per `key` and the same columns.

    The later `created_at` wins, and ties go to the incoming row. Stale rows and exact replays are
    ignored, so applying a batch is idempotent. `offered` is read more than once, so it should be
    staged. The changes are only valid inside the `with` block.
    """
    row_struct = f"struct({', '.join(stored.columns)})"
    old_df = find_matching_rows(stored, offered, [key], packing).selectExpr(
        key, f"{row_struct} AS old"
    )
    is_changed = "old IS NULL OR (new.created_at >= old.created_at AND new != old)"
    with staged(
        offered.selectExpr(key, f"{row_struct} AS new")
        .join(old_df, key, "left")
        .where(is_changed)
    ) as diff_df:
        yield Changes(
            diff_df.where("old IS NOT NULL").select("old.*"), diff_df.select("new.*")
        )

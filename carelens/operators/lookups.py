"""Skew-tolerant joins to lookup tables of any size."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, desc

from carelens.operators.sizes import (
    repartition_by_keys,
    estimate_size_bytes,
    fits_broadcast,
    get_shuffle_task_count,
)
from carelens.session import shuffle_partitions

# A key outside the 256 most frequent accounts for at most about 1/256 of the rows.
MAX_SALTED_KEYS = 256
# Hot keys are salted so that no salt bucket exceeds 1/_SALTS_PER_TASK of the average rows per task.
_SALTS_PER_TASK = 8
_SAMPLE_BYTES = 2**19
_MIN_SAMPLE_FRACTION = 1e-4


class HotKeys:
    """Detects skewed values for any number of join keys from one small random sample.

    Sampling runs lazily. It affects only the salting and the task count, never the join result.
    """

    def __init__(self, df: DataFrame, *keys: str) -> None:
        """Each key is a column name or a comma-separated list of column names."""
        self.rows = df
        self._keys = keys

    def salts(self, key: str) -> str | None:
        """Return SQL for the number of salt buckets for a row's key, or None if no value needs salting."""
        salt_groups = self._values_by_pieces[self._keys.index(key)].items()
        cases = " ".join(
            f"WHEN xxhash64({key}) IN ({', '.join(hashes)}) THEN {salt_count}"
            for salt_count, hashes in salt_groups
        )
        return f"CASE {cases} ELSE 1 END" if cases else None

    @property
    def tasks(self) -> int | None:
        """The number of tasks needed to shuffle the rows, or None if Spark's default is sufficient."""
        top_counts, fraction = self._probe
        return (
            get_shuffle_task_count(
                self.rows.sparkSession, top_counts[0]["count"] / fraction
            )
            if top_counts
            else None
        )

    @cached_property
    def _probe(self) -> tuple[list[Row], float]:
        """The sample's top value counts, preceded by a total-count row, and the sampling fraction."""
        hash_exprs = [f"xxhash64({key})" for key in self._keys]
        size_bytes = max(estimate_size_bytes(self.rows.selectExpr(hash_exprs[0])), 1)
        fraction = min(1.0, max(_MIN_SAMPLE_FRACTION, _SAMPLE_BYTES / size_bytes))
        # The trailing constant appears in every row, so its count is the sample size and sorts first.
        sample = self.rows.selectExpr(
            f"array({', '.join(hash_exprs)}, 0) AS hashes"
        ).sample(fraction, seed=0)
        counts = (
            sample.selectExpr("posexplode(hashes) AS (key, value)")
            .groupBy("key", "value")
            .count()
        )
        top_counts = (
            counts.where("count > 1")
            .orderBy(desc("count"), desc("key"), "value")
            .take(MAX_SALTED_KEYS * len(hash_exprs))
        )
        return top_counts, fraction

    @cached_property
    def _values_by_pieces(self) -> list[dict[int, list[str]]]:
        """Each key's hot value hashes by salt count. Counts are powers of two to limit the CASE branches."""
        top_counts, _ = self._probe
        total_salts = _SALTS_PER_TASK * max(
            shuffle_partitions(self.rows.sparkSession), self.tasks or 1
        )
        hot_hashes = [defaultdict(list) for _ in self._keys]
        for key_index, value_hash, count in top_counts[1:]:
            if (required_salts := total_salts * count / top_counts[0]["count"]) > 1:
                hot_hashes[key_index][2 ** math.ceil(math.log2(required_salts))].append(
                    f"{value_hash}L"
                )
        return hot_hashes


def salt_sql(spread_by: str, salt_count_sql: str) -> str:
    """Return SQL for a row's salt. It is non-nullable, so Spark adds no null filter for it in a join."""
    return f"coalesce(CAST(pmod(xxhash64({spread_by}), {salt_count_sql}) AS int), 0)"


def explode_salts_sql(salt_count_sql: str) -> str:
    """Return a SQL generator expression that replicates a lookup row once per salt of its key."""
    return f"explode(sequence(0, {salt_count_sql} - 1))"


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: str = "appointment_id",
    origin: DataFrame | HotKeys | None = None,
) -> DataFrame:
    """Join `df` to a lookup, choosing the join strategy by size. The result matches a plain join.

    A small lookup is broadcast. If only `df` is small, as in a micro-batch, the lookup is filtered to
    its keys with a semi join before the shuffle. If both are large, hot keys are salted.

    Args:
        how: "inner", "left", "semi" or "anti". Only the last two allow duplicate keys in the lookup.
        spread_by: An expression over `df`, hashed for the salt, that varies among rows with the same key.
        origin: The DataFrame that `df` derives from, if cheaper to scan. It must contain every key in `df`.
            Pass a `HotKeys` instance to reuse one sample across several joins.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    hot_keys = (
        origin
        if isinstance(origin, HotKeys)
        else HotKeys(df if origin is None else origin, ", ".join(join_keys))
    )
    is_filter_join = how in ("semi", "anti")
    if is_filter_join:
        lookup = lookup.selectExpr(*join_keys)
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), join_keys, how)
    if is_filter_join:
        lookup = lookup.distinct()
    if fits_broadcast(hot_keys.rows):
        return df.join(
            lookup.join(
                broadcast(hot_keys.rows.selectExpr(*join_keys)), join_keys, "semi"
            ),
            join_keys,
            how,
        )
    return _salted_join(df, lookup, join_keys, how, spread_by, hot_keys)


def flag_missing(
    df: DataFrame,
    lookup: DataFrame,
    on: str,
    flag_col: str,
    *,
    spread_by: str = "appointment_id",
    origin: DataFrame | HotKeys | None = None,
) -> DataFrame:
    """Add the boolean column `flag_col`, true where the row's `on` value is absent from the lookup."""
    lookup_keys = (
        lookup.selectExpr(on).distinct().selectExpr(on, f"false AS {flag_col}")
    )
    return join_lookup(
        df, lookup_keys, on, "left", spread_by=spread_by, origin=origin
    ).fillna({flag_col: True})


def _salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: list[str],
    how: str,
    spread_by: str,
    hot_keys: HotKeys,
) -> DataFrame:
    """Join with hot keys salted across shuffle partitions, replicating only those keys' lookup rows.

    AQE cannot handle the skew when the lookup is itself aggregated on the join key, as most are.
    """
    salt_count_sql = hot_keys.salts(", ".join(join_keys))
    if not salt_count_sql:
        return repartition_by_keys(df, hot_keys.tasks, *join_keys).join(
            repartition_by_keys(lookup, hot_keys.tasks, *join_keys), join_keys, how
        )
    salted = df.selectExpr("*", f"{salt_sql(spread_by, salt_count_sql)} AS _salt")
    replicated_lookup = lookup.selectExpr(
        "*", f"{explode_salts_sql(salt_count_sql)} AS _salt"
    )
    on = [*join_keys, "_salt"]
    return (
        repartition_by_keys(salted, hot_keys.tasks, *on)
        .join(repartition_by_keys(replicated_lookup, hot_keys.tasks, *on), on, how)
        .drop("_salt")
    )

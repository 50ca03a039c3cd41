"""Bounded samples for fitting a model or an index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

_OVERSAMPLE_ROWS = 100


def sample_by_hash(
    df: DataFrame, key: str, sample_size: int, total_rows: int
) -> DataFrame:
    """Return up to `sample_size` rows with the smallest hashes of `key`, regardless of input order.

    Hashes far above the cutoff estimated from `total_rows` are filtered out first. Otherwise every task
    would send `sample_size` rows to the single task that applies the global limit.
    """
    key_hash = xxhash64(key)
    hash_cutoff = (
        min(
            2**64 * (2 * sample_size + _OVERSAMPLE_ROWS) // max(total_rows, 1),
            2**64 - 1,
        )
        - 2**63
    )
    return df.where(key_hash <= hash_cutoff).orderBy(key_hash).limit(sample_size)

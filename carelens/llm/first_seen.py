"""Distinguish the first occurrence of each 128-bit key in the corpus from its duplicates.

Each block deduplicates locally and emits each distinct key once. The earliest occurrence across blocks is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from carelens.llm.arrays import run_start_mask, to_records
from carelens.llm.blocks import Block, Inbox, MessageBatch, Topic

_KEY_OCCURRENCES = Topic(
    "claims",
    np.dtype([("high", "u8"), ("low", "u8"), ("order", "i8"), ("place", "u4")]),
)
_DUPLICATES = Topic("repeats", np.dtype("u4"))


def first_occurrence_mask(
    high: np.ndarray, low: np.ndarray, *sort_keys: np.ndarray
) -> np.ndarray:
    """Return a mask of each key's first occurrence, ordered by `sort_keys` and then by input position."""
    order = np.lexsort((*sort_keys, low, high))
    is_first = np.empty(len(order), bool)
    is_first[order] = run_start_mask(high[order], low[order])
    return is_first


def emit_key_occurrences(
    block: Block,
    high: np.ndarray,
    low: np.ndarray,
    doc_indices: np.ndarray,
    positions: np.ndarray,
) -> Iterator[MessageBatch]:
    """Emit the first occurrence of each key in the block, and the positions of local duplicates.

    `doc_indices` and `positions` locate each key within the block. `positions` must be ascending.
    """
    is_first = first_occurrence_mask(high, low)
    occurrences = to_records(
        _KEY_OCCURRENCES.dtype,
        high=high,
        low=low,
        order=block.order[doc_indices],
        place=positions,
    )[is_first]
    yield MessageBatch(
        _KEY_OCCURRENCES, block.address_of(occurrences["high"]), occurrences
    )
    duplicates = positions[~is_first].astype(_DUPLICATES.dtype)
    yield MessageBatch(_DUPLICATES, np.full(len(duplicates), block.address), duplicates)


def settle_claims(inbox: Inbox) -> Iterator[MessageBatch]:
    """Send each block the positions of its cross-block duplicates, along with those it found locally."""
    _, senders, occurrences, _ = inbox.read(_KEY_OCCURRENCES)
    is_dup = ~first_occurrence_mask(
        occurrences["high"], occurrences["low"], occurrences["order"]
    )
    local = inbox.read(_DUPLICATES)
    yield MessageBatch(
        _DUPLICATES,
        np.append(local.peers, senders[is_dup]),
        np.append(local.records, occurrences["place"][is_dup]),
    )


def get_duplicate_positions(inbox: Inbox) -> np.ndarray:
    """Return the sorted positions in a block whose key also occurs earlier in the corpus."""
    return np.sort(inbox.read(_DUPLICATES).records).astype(np.int64)

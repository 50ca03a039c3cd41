"""Corpus-wide substring deduplication using difference-cover anchors.

A difference cover of a period is a set of residues whose differences take every value modulo that
period (Burkhardt and Kärkkäinen, CPM 2003). For any two equal windows, there is an offset smaller than
the period at which both are on a cover position. So only short anchors at cover positions are hashed and
shuffled: 4 of every 13 positions by default. Each duplicated anchor is then extended in both directions
to the full windows that contain it, and only those windows are compared. No candidate pairs are generated.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from carelens.llm.arrays import (
    factorize,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    sum_lists,
    to_binary_array,
    to_list_array,
)
from carelens.llm.blocks import (
    BLOCK_BYTES,
    Block,
    PartitionedCorpus,
    Inbox,
    MessageBatch,
    Topic,
)
from carelens.llm.columns import column
from carelens.llm.first_seen import (
    emit_key_occurrences,
    get_duplicate_positions,
    settle_claims,
)
from carelens.llm.words import Words, hash_windows, hash_words

_ANCHORS = Topic("anchors", np.dtype("u8"))
_SHARED_FLAGS = Topic("shared", np.dtype(bool))
_MAX_SEARCH_PERIOD = 24
_OUTPUT_SCHEMA = "kept_text binary, n_words bigint, n_removed bigint, removed_spans array<struct<start: bigint, end: bigint>>"


def remove_repeated_passages(
    docs: DataFrame,
    *,
    window: int = 20,
    period: int = 13,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every word covered by a window that duplicates an earlier window in the corpus.

    Windows are ordered by document id, then by position. They are taken from the original input and
    compared by 128-bit hashes. Returns one row per input row, with the text column replaced by:

    - `kept_text`: the text without the removed words and their trailing whitespace;
    - `n_words` and `n_removed`;
    - `removed_spans`: the zero-based ranges of removed words, with `end` exclusive.

    Null text stays null and has no words. Text shorter than a window is never changed. Rows that
    share an id are separate documents in arbitrary order, and null ids are ordered last. Other
    columns are preserved unless their names collide with an output column.

    Args:
        window: The number of consecutive words in a passage.
        period: The period of the cover, at most `window`. It does not affect the result. A longer period
            uses fewer anchors, but they are shorter and produce more false positives.
        block_bytes: The bytes of text that one task holds in memory at a time.
    """
    if not 1 <= period <= window:
        raise ValueError("The period must lie between 1 and the window length.")
    cover = _AnchorCover(window, period)
    corpus = PartitionedCorpus(docs, id_column, text_column, block_bytes)
    shared_flags = corpus.answer(
        _flag_shared_anchors, corpus.ask(partial(_emit_anchors, cover))
    )
    duplicates = corpus.answer(
        settle_claims, corpus.ask(partial(_emit_candidate_windows, cover), shared_flags)
    )
    deduplicated_df = corpus.finish(
        partial(_remove_duplicate_windows, window), _OUTPUT_SCHEMA, duplicates
    )
    return deduplicated_df.withColumn("kept_text", column("kept_text").cast("string"))


def difference_cover(period: int) -> tuple[int, ...]:
    """Return a difference cover: minimal for short periods, otherwise about 2 * sqrt(period) residues."""
    if period > _MAX_SEARCH_PERIOD:
        root = isqrt(period - 1) + 1
        return tuple(
            sorted({*range(root), *(root * step % period for step in range(root + 1))})
        )
    candidates = (
        (0, *residues)
        for size in range(period)
        for residues in combinations(range(1, period), size)
    )
    return next(
        cover
        for cover in candidates
        if len({(a - b) % period for a in cover for b in cover}) == period
    )


class _AnchorCover:
    """Selects anchors and extends them to windows. Positions are word offsets within the whole block."""

    def __init__(self, window: int, period: int) -> None:
        self.window = window
        self._period = period
        self._anchor_length = window - period + 1
        self._on_cover = np.isin(np.arange(period), difference_cover(period))

    def anchors(
        self, word_hashes: np.ndarray, word_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and hashes of all anchors."""
        start_counts = np.maximum(word_counts - self._anchor_length + 1, 0)
        starts = concat_ranges(lengths_to_offsets(word_counts)[:-1], start_counts)[
            self._on_cover[concat_ranges(0, start_counts) % self._period]
        ]
        return starts, hash_windows(word_hashes, starts, self._anchor_length, seed=0)

    def windows_around(
        self, anchor_positions: np.ndarray, word_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and document index of each distinct window containing an anchor. Anchors must be sorted."""
        doc_offsets = lengths_to_offsets(word_counts)
        doc_indices = np.searchsorted(doc_offsets, anchor_positions, "right") - 1
        first_starts = np.maximum(
            anchor_positions - self._period + 1, doc_offsets[doc_indices]
        )
        last_starts = np.minimum(
            anchor_positions, doc_offsets[doc_indices + 1] - self.window
        )
        first_starts[1:] = np.maximum(first_starts[1:], last_starts[:-1] + 1)
        window_counts = np.maximum(last_starts - first_starts + 1, 0)
        return concat_ranges(first_starts, window_counts), np.repeat(
            doc_indices, window_counts
        )


def _emit_anchors(cover: _AnchorCover, block: Block) -> Iterator[MessageBatch]:
    distinct_anchors, _ = factorize(cover.anchors(*hash_words(block.texts()))[1])
    yield MessageBatch(_ANCHORS, block.address_of(distinct_anchors), distinct_anchors)


def _flag_shared_anchors(inbox: Inbox) -> Iterator[MessageBatch]:
    messages = inbox.read(_ANCHORS)
    _, anchor_codes = factorize(messages.records)
    yield MessageBatch(
        _SHARED_FLAGS, messages.peers, np.bincount(anchor_codes)[anchor_codes] > 1
    )


def _emit_candidate_windows(
    cover: _AnchorCover, block: Block, inbox: Inbox
) -> Iterator[MessageBatch]:
    """Emit an occurrence for each window containing an anchor duplicated within or across blocks."""
    word_hashes, word_counts = hash_words(block.texts())
    positions, anchor_hashes = cover.anchors(word_hashes, word_counts)
    distinct_anchors, anchor_codes = factorize(anchor_hashes)
    is_duplicated = block.answers_about(
        distinct_anchors, inbox.read(_SHARED_FLAGS)
    ).records | (np.bincount(anchor_codes) > 1)
    starts, doc_indices = cover.windows_around(
        positions[is_duplicated[anchor_codes]], word_counts
    )
    hash_high, hash_low = (
        hash_windows(word_hashes, starts, cover.window, seed) for seed in (1, 2)
    )
    return emit_key_occurrences(block, hash_high, hash_low, doc_indices, starts)


def _remove_duplicate_windows(
    window: int, block: Block, inbox: Inbox
) -> dict[str, pa.Array]:
    texts = block.texts()
    words = Words(texts)
    duplicate_starts = get_duplicate_positions(inbox)
    removed_positions = concat_ranges(
        duplicate_starts,
        np.minimum(np.diff(duplicate_starts, append=len(words.starts)), window),
    )
    doc_indices = parent_indices(words.counts)[removed_positions]

    run_starts = np.flatnonzero(
        run_start_mask(
            removed_positions - np.arange(len(removed_positions)), doc_indices
        )
    )
    span_doc = doc_indices[run_starts]
    span_start = removed_positions[run_starts]
    span_end = span_start + np.diff(run_starts, append=len(removed_positions))
    doc_start = lengths_to_offsets(words.counts)[span_doc]
    spans = pa.StructArray.from_arrays(
        [span_start - doc_start, span_end - doc_start], ["start", "end"]
    )
    spans_per_doc = np.bincount(span_doc, minlength=len(texts))

    byte_starts = words.starts[span_start]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[span_end], words.bounds[span_doc + 1]
    )
    boundaries = np.concatenate(
        [[0], np.column_stack([byte_starts, byte_ends]).ravel(), [len(words.data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    kept_texts = to_binary_array(
        words.data[keep_mask],
        words.bounds
        - lengths_to_offsets(sum_lists(byte_ends - byte_starts, spans_per_doc)),
    )
    return {
        "kept_text": pc.if_else(texts.is_valid(), kept_texts, None),
        "n_words": pa.array(words.counts),
        "n_removed": pa.array(np.bincount(doc_indices, minlength=len(texts))),
        "removed_spans": to_list_array(spans, spans_per_doc),
    }

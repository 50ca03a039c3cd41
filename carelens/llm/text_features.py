"""Document-level text quality features for any language with whitespace-delimited words."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from carelens.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    sum_lists,
)
from carelens.llm.words import Words, hash_windows

# Each byte class's share of a text is a feature. Non-ASCII characters are counted by their leading byte.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": b" \t\x0b\x0c\r",
    "line_feed": b"\n",
    "full_stop": b".",
    "pause": b",;:",
    "exclamation": b"!?",
    "quote": b"'\"()-",
    "layout": b"|<>[]{}/\\_=",
    "symbol": b"#$%&*+@^`~",
    "beyond_ascii": bytes(range(0xC0, 0x100)),
    "control": bytes([*range(0x09), *range(0x0E, 0x20), 0x7F]),
}
_BYTE_CLASS_MATRIX = np.array(
    [[value in members for members in _BYTE_CLASSES.values()] for value in range(256)],
    float,
)
_SENTENCE_END_BYTES = np.frombuffer(b'.!?"', np.uint8)

FEATURES = (
    *(f"{byte_class}_share" for byte_class in _BYTE_CLASSES),
    "doubled_byte_share",
    "words",
    "mean_word_length",
    "word_length_variance",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "top_word_share",
    "distinct_trigram_share",
    "top_trigram_share",
    "words_per_line",
    "distinct_line_share",
    "closed_line_share",
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of `FEATURES` per text. All features are 0 for null or empty text."""
    words = Words(texts)
    hashes = words.hashes()
    features = (
        _compute_byte_features(words)
        | _compute_word_features(words, hashes)
        | _compute_line_features(words, hashes)
    )
    return np.column_stack([features[name] for name in FEATURES]).astype(np.float32)


def _compute_byte_features(words: Words) -> dict[str, np.ndarray]:
    sizes = np.diff(words.bounds)
    histogram = np.bincount(
        np.repeat(256 * np.arange(len(sizes)), sizes) + words.data,
        minlength=256 * len(sizes),
    )
    shares = _safe_divide((histogram.reshape(-1, 256) @ _BYTE_CLASS_MATRIX).T, sizes)
    is_repeated_byte = ~run_start_mask(words.data) & words.in_word
    is_repeated_byte[words.starts] = False
    features = {
        f"{byte_class}_share": share for byte_class, share in zip(_BYTE_CLASSES, shares)
    }
    return features | {"doubled_byte_share": _mean_per_list(is_repeated_byte, sizes)}


def _compute_word_features(words: Words, hashes: np.ndarray) -> dict[str, np.ndarray]:
    lengths = words.ends - words.starts
    counts = words.counts
    trigram_counts = np.maximum(counts - 2, 0)
    trigrams = hash_windows(
        hashes,
        concat_ranges(lengths_to_offsets(counts)[:-1], trigram_counts),
        3,
        seed=0,
    )
    features = {
        "words": counts,
        "mean_word_length": _mean_per_list(lengths, counts),
        "word_length_variance": _mean_per_list(lengths**2, counts)
        - _mean_per_list(lengths, counts) ** 2,
        "short_word_share": _mean_per_list(lengths <= 3, counts),
        "long_word_share": _mean_per_list(lengths > 15, counts),
    }
    features["distinct_word_share"], features["top_word_share"] = (
        _compute_diversity_ratios(hashes, counts)
    )
    features["distinct_trigram_share"], features["top_trigram_share"] = (
        _compute_diversity_ratios(trigrams, trigram_counts)
    )
    return features


def _compute_line_features(words: Words, hashes: np.ndarray) -> dict[str, np.ndarray]:
    """Compute line-level features, ignoring blank lines."""
    line_indices = np.searchsorted(
        np.flatnonzero(words.data == ord("\n")), words.starts
    )
    doc_indices = parent_indices(words.counts)
    line_starts = np.flatnonzero(run_start_mask(line_indices, doc_indices))
    line_lengths = np.diff(line_starts, append=len(hashes))
    line_counts = np.bincount(doc_indices[line_starts], minlength=len(words.counts))
    last_bytes = words.data[words.ends[line_starts + line_lengths - 1] - 1]
    return {
        "words_per_line": _safe_divide(words.counts, line_counts),
        "distinct_line_share": _compute_diversity_ratios(
            sum_lists(hashes, line_lengths, np.uint64), line_counts
        )[0],
        "closed_line_share": _mean_per_list(
            np.isin(last_bytes, _SENTENCE_END_BYTES), line_counts
        ),
    }


def _compute_diversity_ratios(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's ratio of distinct items and the relative frequency of its most common item."""
    sorted_keys = np.sort(
        parent_indices(counts) << 32 | (hashes >> 32).astype(np.int64)
    )
    run_starts = np.flatnonzero(run_start_mask(sorted_keys))
    doc_indices = sorted_keys[run_starts] >> 32
    max_counts = np.zeros(len(counts), np.int64)
    np.maximum.at(max_counts, doc_indices, np.diff(run_starts, append=len(sorted_keys)))
    return _safe_divide(
        np.bincount(doc_indices, minlength=len(counts)), counts
    ), _safe_divide(max_counts, counts)


def _mean_per_list(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return _safe_divide(sum_lists(values, counts), counts)


def _safe_divide(numerators: np.ndarray, denominators: np.ndarray) -> np.ndarray:
    return numerators / np.maximum(denominators, 1)

"""Vectorized word splitting and hashing for batches of texts.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage return.
Those bytes never occur inside a multi-byte UTF-8 character, so texts do not need to be decoded.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from carelens.llm.arrays import flatten_bytes, mix64, iter_text_slices

_ODD_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_LONG_SPAN_BYTES = 64


class Words:
    """Word boundaries for a column of texts. Null texts have no words.

    Attributes:
        data, bounds: The concatenated bytes of all texts, and the offsets of the texts in that buffer.
        in_word: Whether each byte belongs to a word.
        starts, ends: The offsets of the words in `data`.
        counts: The word count of each text.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.bounds = flatten_bytes(texts)
        self.in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        padded = np.pad(self.in_word, 1)
        prev_in_word = padded[:-1]
        next_in_word = padded[1:]
        is_mid_word = prev_in_word & next_in_word
        is_mid_word[self.bounds] = False
        self.starts = np.flatnonzero(next_in_word ^ is_mid_word)
        self.ends = np.flatnonzero(prev_in_word ^ is_mid_word)
        self.counts = np.diff(np.searchsorted(self.starts, self.bounds))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words and the word count of each text."""
    hashes, counts = zip(
        *(
            (words.hashes(), words.counts)
            for words in map(Words, iter_text_slices(texts))
        )
    )
    return np.concatenate(hashes), np.concatenate(counts)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each full byte span. Short spans are hashed in vectorized eight-byte steps."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))
    lengths = ends - starts
    hashes = lengths.astype(np.uint64) * _ODD_MULTIPLIER
    hashes = mix64(
        hashes ^ uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    )
    pending_spans = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_SPAN_BYTES, 8):
        remaining_bytes = lengths[pending_spans] - offset
        next_chunks = (
            uint64_view[starts[pending_spans] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending_spans] = mix64(hashes[pending_spans] ^ next_chunks)
        pending_spans = pending_spans[remaining_bytes > 8]
    for span in pending_spans:
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] : ends[span]])
    return hashes


def hash_windows(
    word_hashes: np.ndarray, starts: np.ndarray, length: int, seed: int
) -> np.ndarray:
    """Combine word hashes into a 64-bit hash of the `length`-word window at each start position."""
    state = mix64(np.full(len(starts), seed, np.uint64))
    for offset in range(length):
        state ^= word_hashes[offset:][starts]
        state *= _ODD_MULTIPLIER
        state ^= state >> 32
    return state

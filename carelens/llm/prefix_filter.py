"""Candidate filters for an exact Jaccard self-join, based on PPJoin (Xiao, Wang, Lin and Yu, WWW 2008).

With tokens sorted in one global order, two similar sets must share a token in their prefixes (the
first few tokens of each). All tokens before the first shared one differ, which bounds the sizes and
positions that can still match. A 128-bit parity bitmap of the suffix bounds the remaining
differences (Sandes, Teodoro and Melo, 2017). None of the filters produces false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from carelens.llm.arrays import (
    distinct,
    factorize,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    mix64,
    sum_lists,
    to_records,
    slice_by_weight,
)
from carelens.llm.words import hash_words

POSTING_DTYPE = np.dtype(
    [
        ("token", "u4"),
        ("size", "u4"),
        ("place", "u4"),
        ("line", "u4"),
        ("order", "i8"),
        ("high", "u8"),
        ("low", "u8"),
    ]
)

_LOW_32_MASK = 2**32 - 1
_INITIAL_SCAN_SIZE = 16
_PAIR_BATCH_SIZE = 2**16


def is_similar(a: set[bytes], b: set[bytes], threshold: Fraction) -> bool:
    """Return whether the Jaccard similarity is at least `threshold`, using exact arithmetic."""
    overlap = len(a & b)
    return (
        overlap * threshold.denominator
        >= (len(a) + len(b) - overlap) * threshold.numerator
    )


class TokenSets:
    """The set of distinct words for each line in a batch.

    Attributes:
        vocabulary: Hashes of all distinct tokens.
        line_counts: Number of lines containing each token.
        sizes: Number of distinct tokens in each line.
    """

    def __init__(self, lines: pa.Array) -> None:
        hashes, counts = hash_words(lines)
        self.vocabulary, token_ids = factorize(hashes)
        pairs = distinct(parent_indices(counts) << 32 | token_ids)
        self._lines = pairs >> 32
        self._tokens = pairs & _LOW_32_MASK
        self.line_counts = np.bincount(self._tokens)
        self.sizes = np.bincount(self._lines, minlength=len(lines))

    def signatures(self) -> tuple[np.ndarray, np.ndarray]:
        """Return two 64-bit hashes of each line's token set."""
        halves = (self.vocabulary, mix64(self.vocabulary))
        return tuple(
            sum_lists(half[self._tokens], self.sizes, np.uint64) for half in halves
        )

    def prefix_counts(self, lines: np.ndarray, threshold: Fraction) -> np.ndarray:
        """Count how many of `lines` have each token in their prefix, using batch-local token frequencies."""
        _, positions = self._prefixes(lines, threshold)
        return np.bincount(
            self._by_rarity(self.line_counts)[positions], minlength=len(self.vocabulary)
        )

    def postings(
        self,
        lines: np.ndarray,
        frequencies: np.ndarray,
        threshold: Fraction,
        order: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the vocabulary index and a `POSTING_DTYPE` record for each prefix token of `lines`."""
        sorted_tokens = self._by_rarity(frequencies)
        offsets = lengths_to_offsets(self.sizes)
        line_ids, positions = self._prefixes(lines, threshold)
        token_bits = np.uint64(1) << (self.vocabulary & 63)
        in_high_half = self.vocabulary & 64 > 0
        suffix_bitmaps = {}
        for name, bits in (
            ("high", token_bits * in_high_half),
            ("low", token_bits * ~in_high_half),
        ):
            cumulative_xor = np.bitwise_xor.accumulate(bits[sorted_tokens])
            suffix_bitmaps[name] = (
                cumulative_xor[offsets[line_ids + 1] - 1] ^ cumulative_xor[positions]
            )
        token_ids = sorted_tokens[positions]
        return token_ids, to_records(
            POSTING_DTYPE,
            token=self.vocabulary[token_ids] & _LOW_32_MASK,
            size=self.sizes[line_ids],
            place=positions - offsets[line_ids],
            line=line_ids,
            order=order[line_ids],
            **suffix_bitmaps,
        )

    def _by_rarity(self, frequencies: np.ndarray) -> np.ndarray:
        """Return each line's tokens sorted by ascending frequency, breaking ties by hash."""
        by_hash = np.argsort(self.vocabulary)
        by_frequency = by_hash[np.argsort(frequencies[by_hash], kind="stable")]
        ranks = np.empty_like(by_frequency)
        ranks[by_frequency] = np.arange(len(by_frequency))
        return by_frequency[
            np.sort(self._lines << 32 | ranks[self._tokens]) & _LOW_32_MASK
        ]

    def _prefixes(
        self, lines: np.ndarray, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the line index and flat position of every prefix token. Each of `lines` must be non-empty."""
        lengths = self.sizes[lines] - _min_overlap(self.sizes[lines], threshold) + 1
        return np.repeat(lines, lengths), concat_ranges(
            lengths_to_offsets(self.sizes)[lines], lengths
        )


class PostingLists:
    """An inverted index over a subset of tokens, with postings sorted by token and set size.

    Attributes:
        blocks, lines: Each posting's source block and line index within that block.
    """

    def __init__(
        self, postings: np.ndarray, blocks: np.ndarray, threshold: Fraction
    ) -> None:
        keys = postings["token"].astype(np.int64) << 32 | postings["size"]
        by_key = np.argsort(keys, kind="stable")
        postings, keys, self.blocks = (
            postings.take(by_key),
            keys[by_key],
            blocks[by_key],
        )
        self.lines, self._order, self._sizes, self._places = (
            postings[name].astype(np.int64)
            for name in ("line", "order", "size", "place")
        )
        self._high = postings["high"].copy()
        self._low = postings["low"].copy()

        # Sets of sizes n and m are similar if they differ in at most (n + m) * diff_numerator / total tokens.
        self._total = threshold.denominator + threshold.numerator
        self._needed = threshold.numerator
        diff_numerator = threshold.denominator - threshold.numerator
        self._allowance = self._sizes * diff_numerator - self._places * self._total
        max_sizes = (
            self._sizes - self._places
        ) * self._total // self._needed - self._sizes
        token_keys = keys - self._sizes
        self._first = np.searchsorted(
            keys, token_keys + _min_overlap(self._sizes, threshold)
        )
        self._end = np.searchsorted(
            keys, token_keys + np.minimum(max_sizes, _LOW_32_MASK), "right"
        )

    def likeliest_candidates(self) -> tuple[np.ndarray, np.ndarray]:
        """Return index pairs that match each posting to one earlier candidate, if it has any.

        Posting lists are scanned in growing windows until a candidate is found, so the cost is roughly
        linear in the size of a large near-duplicate cluster.
        """
        candidates = np.full(len(self.lines), -1)
        probes = np.arange(len(candidates))
        cursors = self._first
        window_size = _INITIAL_SCAN_SIZE
        while len(probes):
            steps = np.clip(self._end[probes] - cursors, 0, window_size)
            for later, earlier, slack in self._scan(probes, cursors, steps):
                best_first = np.lexsort((-slack, later))
                best_pairs = best_first[run_start_mask(later[best_first])]
                candidates[later[best_pairs]] = earlier[best_pairs]
            is_pending = (candidates[probes] < 0) & (
                cursors + steps < self._end[probes]
            )
            probes = probes[is_pending]
            cursors = (cursors + steps)[is_pending]
            window_size = 4 * window_size
        matched_probes = np.flatnonzero(candidates >= 0)
        return matched_probes, candidates[matched_probes]

    def all_candidates(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return index pairs that match each probe to all of its earlier candidates."""
        starts = self._first[probes]
        later, earlier, _ = zip(
            *self._scan(probes, starts, np.maximum(self._end[probes] - starts, 0))
        )
        return np.concatenate(later), np.concatenate(earlier)

    def _scan(
        self, probes: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the pairs in the given posting ranges that pass every filter, along with their slack."""
        for batch in slice_by_weight(counts, _PAIR_BATCH_SIZE):
            a, b = np.repeat(probes[batch], counts[batch]), concat_ranges(
                starts[batch], counts[batch]
            )
            hamming_distance = np.bitwise_count(self._high[a] ^ self._high[b]).astype(
                np.int64
            )
            hamming_distance += np.bitwise_count(self._low[a] ^ self._low[b])
            slack = (
                self._allowance[a] + self._allowance[b] - hamming_distance * self._total
            )
            a, b, slack = (values[slack >= 0] for values in (a, b, slack))
            can_meet_overlap = (self._sizes[b] - self._places[b]) * self._total >= (
                self._sizes[a] + self._sizes[b]
            ) * self._needed
            is_candidate = can_meet_overlap & self._precedes(b, a)
            yield a[is_candidate], b[is_candidate], slack[is_candidate]

    def _precedes(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        tiebreaker = (self.blocks[a] << 32 | self.lines[a]) < (
            self.blocks[b] << 32 | self.lines[b]
        )
        return np.where(
            self._order[a] == self._order[b],
            tiebreaker,
            self._order[a] < self._order[b],
        )


def _min_overlap(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    return -(-sizes * threshold.numerator // threshold.denominator)

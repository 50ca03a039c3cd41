"""Remove near-duplicate lines using an exact set-similarity join.

1. Each block counts its tokens and emits its distinct token sets. Lines with a duplicate token set are
   marked for removal and skip the later stages, so boilerplate never reaches the join.
2. The remaining lines sort their tokens by ascending corpus frequency and emit prefix postings. Skewed
   posting lists are split into stripes, and each pair of stripes is compared in one task.
3. Each posting list selects one earlier candidate per line that passes the length and positional filters.
   The candidate's text is sent to the later line's block, which verifies the similarity on the actual words.
4. One match is enough, so the remaining candidates are generated only for lines whose first ones all failed.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from carelens.llm.arrays import (
    distinct,
    factorize,
    parent_indices,
    concat_ranges,
    mix64,
    sum_lists,
    to_list_array,
    to_records,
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
    first_occurrence_mask,
    get_duplicate_positions,
    settle_claims,
)
from carelens.llm.prefix_filter import (
    POSTING_DTYPE,
    PostingLists,
    TokenSets,
    is_similar,
)

STRIPE_POSTINGS = 2**14

_TOKEN_COUNTS = Topic(
    "counts", np.dtype([("token", "u8"), ("lines", "u4"), ("prefixes", "u4")])
)
_TOKEN_TOTALS = Topic("totals", np.dtype([("lines", "u8"), ("stripes", "u4")]))
_POSTINGS = Topic("postings", POSTING_DTYPE)
_CANDIDATE_PAIRS = Topic(
    "proposals", np.dtype([("line", "u4"), ("other_block", "u4"), ("other_line", "u4")])
)
_LINE_REQUESTS = Topic("wanted", np.dtype([("line", "u4"), ("by_block", "u4")]))
_LINE_RESPONSES = Topic("quotes", np.dtype("u4"))
_MATCHED = Topic("matched", np.dtype("u4"))
_UNDECIDED = Topic("undecided", np.dtype("u4"))
_FIRST_TILE_ADDRESS = 2**40
_OUTPUT_SCHEMA = (
    "kept_text binary, n_lines bigint, n_removed bigint, removed_lines array<int>"
)


def remove_similar_lines(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
    stripe_postings: int = STRIPE_POSTINGS,
) -> DataFrame:
    """Remove every line whose word set has a Jaccard similarity of at least `threshold` to an earlier line's.

    Text is split on line feeds. Lines are ordered by document id, then by position in the document,
    and the earlier line may itself be removed. Returns one row per input row, with the text replaced
    by `kept_text`, `n_lines`, `n_removed` and `removed_lines` (zero-based line numbers).

    Lines without words are always kept. Null text stays null and has no lines; empty text has one.
    Rows with the same id are treated as separate documents in arbitrary order, and null ids sort
    last. Other columns are preserved unless their names collide with an output column.

    Args:
        block_bytes: Bytes of text that one task holds in memory at a time.
        stripe_postings: Length above which a token's posting list is split. Does not affect the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    corpus = PartitionedCorpus(docs, id_column, text_column, block_bytes)
    token_stats = corpus.answer(
        partial(_sum_token_counts, stripe_postings),
        corpus.ask(partial(_count_tokens, min_similarity)),
    )
    postings = corpus.ask(partial(_emit_prefix_postings, min_similarity), token_stats)
    top_pairs = corpus.answer(partial(_emit_top_candidates, min_similarity), postings)
    match_results = corpus.ask(
        partial(_emit_match_results, min_similarity),
        top_pairs,
        corpus.ask(_send_requested_lines, top_pairs),
    )
    remaining_pairs = corpus.answer(
        partial(_emit_remaining_candidates, min_similarity), postings, match_results
    )
    messages = (
        token_stats,
        match_results,
        remaining_pairs,
        corpus.ask(_send_requested_lines, remaining_pairs),
    )
    result_df = corpus.finish(
        partial(_remove_duplicate_lines, min_similarity), _OUTPUT_SCHEMA, *messages
    )
    return result_df.withColumn("kept_text", column("kept_text").cast("string"))


def _split_lines(block: Block) -> tuple[pa.Array, np.ndarray]:
    """Return all lines in a block and the line count per document."""
    lines = pc.split_pattern(block.texts(), b"\n")
    return lines.flatten(), lines.value_lengths().fill_null(0).to_numpy()


def _count_tokens(threshold: Fraction, block: Block) -> Iterator[MessageBatch]:
    lines, lines_per_doc = _split_lines(block)
    token_sets = TokenSets(lines)
    nonblank_lines = np.flatnonzero(token_sets.sizes)
    high, low = (half[nonblank_lines] for half in token_sets.signatures())
    yield from emit_key_occurrences(
        block, high, low, parent_indices(lines_per_doc)[nonblank_lines], nonblank_lines
    )
    prefix_counts = token_sets.prefix_counts(
        nonblank_lines[first_occurrence_mask(high, low)], threshold
    )
    counts = to_records(
        _TOKEN_COUNTS.dtype,
        token=token_sets.vocabulary,
        lines=token_sets.line_counts,
        prefixes=prefix_counts,
    )
    yield MessageBatch(_TOKEN_COUNTS, block.address_of(token_sets.vocabulary), counts)


def _sum_token_counts(stripe_postings: int, inbox: Inbox) -> Iterator[MessageBatch]:
    yield from settle_claims(inbox)
    _, senders, counts, _ = inbox.read(_TOKEN_COUNTS)
    _, token_ids = factorize(counts["token"])
    line_counts, prefix_counts = (
        np.bincount(token_ids, counts[name])[token_ids]
        for name in ("lines", "prefixes")
    )
    yield MessageBatch(
        _TOKEN_TOTALS,
        senders,
        to_records(
            _TOKEN_TOTALS.dtype,
            lines=line_counts,
            stripes=prefix_counts // stripe_postings + 1,
        ),
    )


def _emit_prefix_postings(
    threshold: Fraction, block: Block, inbox: Inbox
) -> Iterator[MessageBatch]:
    lines, lines_per_doc = _split_lines(block)
    token_sets = TokenSets(lines)
    totals = block.answers_about(
        token_sets.vocabulary, inbox.read(_TOKEN_TOTALS)
    ).records
    is_eligible = token_sets.sizes > 0
    is_eligible[get_duplicate_positions(inbox)] = False
    order = np.repeat(block.order, lines_per_doc)
    token_ids, postings = token_sets.postings(
        np.flatnonzero(is_eligible), totals["lines"], threshold, order
    )
    hashes = token_sets.vocabulary[token_ids]
    stripe_counts = totals["stripes"][token_ids].astype(np.int64)
    is_single_stripe = stripe_counts == 1
    yield MessageBatch(
        _POSTINGS,
        block.address_of(hashes[is_single_stripe]),
        postings.compress(is_single_stripe),
    )

    skewed = np.flatnonzero(~is_single_stripe)
    replicas = np.repeat(skewed, stripe_counts[skewed])
    other_stripe = concat_ranges(0, stripe_counts[skewed])
    line_hashes = mix64(postings["line"][replicas] | np.uint64(block.address << 32))
    own_stripe = (line_hashes >> 1).astype(np.int64) % stripe_counts[replicas]
    tiles = (
        np.minimum(own_stripe, other_stripe) << 32
        | np.maximum(own_stripe, other_stripe)
    ).astype(np.uint64)
    addresses = _FIRST_TILE_ADDRESS + (mix64(hashes[replicas] ^ tiles) >> 24).astype(
        np.int64
    )
    yield MessageBatch(_POSTINGS, addresses, postings.take(replicas))


def _emit_top_candidates(threshold: Fraction, inbox: Inbox) -> Iterator[MessageBatch]:
    postings = inbox.read(_POSTINGS)
    index = PostingLists(postings.records, postings.peers, threshold)
    return _emit_candidate_pairs(index, *index.likeliest_candidates())


def _emit_remaining_candidates(
    threshold: Fraction, inbox: Inbox
) -> Iterator[MessageBatch]:
    unmatched = inbox.read(_UNDECIDED)
    if len(unmatched.peers) == 0:
        return
    unmatched_keys = unmatched.peers << 32 | unmatched.records
    _, senders, postings, _ = inbox.read(_POSTINGS)
    tokens = postings["token"]
    is_relevant = _is_in(
        tokens, tokens[_is_in(senders << 32 | postings["line"], unmatched_keys)]
    )
    index = PostingLists(postings[is_relevant], senders[is_relevant], threshold)
    later, earlier = index.all_candidates(
        np.flatnonzero(_is_in(index.blocks << 32 | index.lines, unmatched_keys))
    )
    # Skip postings with a single candidate, since it has already failed verification.
    has_more_candidates = np.bincount(later)[later] > 1
    yield from _emit_candidate_pairs(
        index, later[has_more_candidates], earlier[has_more_candidates]
    )


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(pa.array(values), pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )


def _emit_candidate_pairs(
    index: PostingLists, later: np.ndarray, earlier: np.ndarray
) -> Iterator[MessageBatch]:
    """Send each pair to the later line's block and request the earlier line's text for that block."""
    block = index.blocks[later]
    other_block = index.blocks[earlier]
    other_line = index.lines[earlier]
    pairs = to_records(
        _CANDIDATE_PAIRS.dtype,
        line=index.lines[later],
        other_block=other_block,
        other_line=other_line,
    )
    yield MessageBatch(_CANDIDATE_PAIRS, block, pairs)
    yield MessageBatch(
        _LINE_REQUESTS,
        other_block,
        to_records(_LINE_REQUESTS.dtype, line=other_line, by_block=block),
    )


def _send_requested_lines(block: Block, inbox: Inbox) -> Iterator[MessageBatch]:
    requests = inbox.read(_LINE_REQUESTS).records
    if len(requests):
        requesters, line_ids = np.divmod(
            distinct(requests["by_block"].astype(np.int64) << 32 | requests["line"]),
            2**32,
        )
        yield MessageBatch(
            _LINE_RESPONSES,
            requesters,
            line_ids.astype(_LINE_RESPONSES.dtype),
            _split_lines(block)[0].take(line_ids),
        )


def _verify_candidates(
    threshold: Fraction, lines: pa.Array, inbox: Inbox
) -> np.ndarray:
    """Return the indices of the block's lines that meet the threshold with at least one candidate."""
    responses = inbox.read(_LINE_RESPONSES)
    candidate_texts = dict(
        zip(
            zip(responses.peers.tolist(), responses.records.tolist()),
            responses.payloads.to_pylist(),
        )
    )
    verified = []
    for line_id, pairs in groupby(
        sorted(set(inbox.read(_CANDIDATE_PAIRS).records.tolist())), key=itemgetter(0)
    ):
        words = set(lines[line_id].as_py().split())
        if any(
            is_similar(words, set(candidate_texts[pair[1:]].split()), threshold)
            for pair in pairs
        ):
            verified.append(line_id)
    return np.array(verified, _MATCHED.dtype)


def _emit_match_results(
    threshold: Fraction, block: Block, inbox: Inbox
) -> Iterator[MessageBatch]:
    _, senders, pairs, _ = inbox.read(_CANDIDATE_PAIRS)
    if len(pairs):
        matched = _verify_candidates(threshold, _split_lines(block)[0], inbox)
        is_unmatched = ~_is_in(pairs["line"], matched)
        yield MessageBatch(_MATCHED, np.full(len(matched), block.address), matched)
        yield MessageBatch(
            _UNDECIDED, senders[is_unmatched], pairs["line"][is_unmatched]
        )


def _remove_duplicate_lines(
    threshold: Fraction, block: Block, inbox: Inbox
) -> dict[str, pa.Array]:
    lines, lines_per_doc = _split_lines(block)
    is_duplicate = np.zeros(len(lines), bool)
    for line_ids in (
        get_duplicate_positions(inbox),
        inbox.read(_MATCHED).records,
        _verify_candidates(threshold, lines, inbox),
    ):
        is_duplicate[line_ids] = True
    n_removed = sum_lists(is_duplicate, lines_per_doc)
    kept_text = pc.binary_join(
        to_list_array(lines.filter(~is_duplicate), lines_per_doc - n_removed),
        pa.scalar(b"\n", lines.type),
    )
    return {
        "kept_text": pc.if_else(lines_per_doc > 0, kept_text, None),
        "n_lines": pa.array(lines_per_doc),
        "n_removed": pa.array(n_removed),
        "removed_lines": to_list_array(
            concat_ranges(0, lines_per_doc)[is_duplicate], n_removed
        ),
    }

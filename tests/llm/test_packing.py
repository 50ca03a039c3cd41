"""Test document splitting against full-text tokenization, and sequence packing with invariants and examples."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from carelens.llm.chunk_table import resolve_tokenizer_path
from carelens.llm.packing import (
    assemble_sequences,
    best_two_fit,
    tokenize_into_pieces,
    pack_pieces,
)
from carelens.llm.queries import PACKING_TOKENIZER
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    preserves_passthrough_columns,
    assign_doc_ids,
    generate_text,
    with_passthrough_columns,
)


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return resolve_tokenizer_path(PACKING_TOKENIZER)


def pack_into_bins(lengths: list[int], capacity: int) -> list[list[int]]:
    length_counts = np.bincount(np.array(lengths, int), minlength=capacity + 1)
    return [
        bin_lengths
        for bin_lengths, count in best_two_fit(length_counts)
        for _ in range(count)
    ]


def validate_and_group_sequences(rows: list, capacity: int) -> dict[int, list]:
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        *offsets, total = accumulate((piece.length for piece in pieces), initial=0)
        assert [piece.offset for piece in pieces] == offsets and total <= capacity
    return sequences


def test_swap_uses_fewer_bins_than_greedy_packing():
    assert pack_into_bins([5, 4, 4, 3, 2, 2], 10) == [[5, 3, 2], [4, 4, 2]]


@given(st.lists(st.integers(1, 30), max_size=60))
def test_every_piece_is_packed_once_and_at_most_one_bin_is_half_empty(lengths):
    bins = pack_into_bins(lengths, 30)
    assert sorted(length for bin_lengths in bins for length in bin_lengths) == sorted(
        lengths
    )
    assert all(sum(bin_lengths) <= 30 for bin_lengths in bins)
    assert sum(sum(bin_lengths) <= 15 for bin_lengths in bins) <= 1


def test_packed_sequences_match_tokenizer_ids(spark, vocabulary):
    rng = random.Random(5)
    boundary_texts = ["a " * count for count in (62, 63, 64, 127, 128)]
    docs = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *boundary_texts,
            generate_text(rng, 9000),
            *(generate_text(rng, rng.randrange(25)) for _ in range(300)),
        ]
    )
    pieces_df = tokenize_into_pieces(
        make_docs_df(spark, docs), vocabulary, max_tokens=64, block_bytes=9000
    )
    packed_df = pack_pieces(pieces_df, max_tokens=64, shard_pieces=300)
    rows = packed_df.collect()

    tokenizer = Tokenizer.from_file(vocabulary)
    expected = []
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected += [
            (doc_id, start // 64, start, ids[start : start + 64])
            for start in range(0, len(ids), 64)
        ]
    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            np.frombuffer(row.token_bytes, "<u4").tolist(),
        )
        for row in rows
    ]
    assert sorted(actual) == sorted(expected)

    sequences = validate_and_group_sequences(rows, 64)
    assert len(sequences) <= 1.03 * sum(row.length for row in rows) / 64
    assert {
        row.sequence_id: bytes(row.token_bytes)
        for row in assemble_sequences(packed_df).collect()
    } == {
        sequence_id: b"".join(piece.token_bytes for piece in pieces)
        for sequence_id, pieces in sequences.items()
    }


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark, vocabulary):
    docs_df = with_passthrough_columns(
        make_docs_df(spark, [(1, "a b"), (1, "a b"), (None, None)]),
        "length",
        "piece",
        "offset",
    )
    rows = pack_pieces(tokenize_into_pieces(docs_df, vocabulary)).collect()
    assert sorted(row.length for row in rows) == [1, 3, 3]
    assert len(
        validate_and_group_sequences(rows, 2048)
    ) == 1 and preserves_passthrough_columns(rows)


def test_heavily_duplicated_rows_are_distributed_across_shards(spark):
    pieces_df = spark.range(12_000).selectExpr("IF(id % 2 = 0, 6, 4) AS length")
    rows = pack_pieces(pieces_df, max_tokens=10, shard_pieces=1000).collect()
    assert (
        len(rows) == 12_000
        and len(validate_and_group_sequences(rows, 10)) < 1.03 * 6000
    )


def test_invalid_lengths_get_null_offsets(spark):
    pieces_df = spark.createDataFrame(
        [(None,), (0,), (-3,), (11,), (10,)], "length int"
    )
    rows = pack_pieces(pieces_df, max_tokens=10).collect()
    assert {row.length: row.offset for row in rows} == {
        None: None,
        0: None,
        -3: None,
        11: None,
        10: 0,
    }


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        pack_pieces(tokenize_into_pieces(make_docs_df(spark, []), vocabulary)).collect()
        == []
    )


def test_rejects_tokenizer_that_encodes_whitespace(spark):
    with pytest.raises(ValueError, match="white space"):
        tokenize_into_pieces(
            make_docs_df(spark, []), resolve_tokenizer_path("byte_bpe_50k.json")
        )

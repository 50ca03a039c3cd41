"""Test SentencePiece encoding via the distinct-word lookup table against the library's full-text encoding."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from carelens.llm.chunk_table import resolve_tokenizer_path
from carelens.llm.queries import PIECE_MODEL
from carelens.llm.sentence_pieces import decode_ids, encode_texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    preserves_passthrough_columns,
    assign_doc_ids,
    generate_text,
    with_passthrough_columns,
)


@pytest.fixture(scope="module")
def model() -> str:
    return resolve_tokenizer_path(PIECE_MODEL)


@pytest.mark.parametrize("block_bytes", [20_000, 2**23])
def test_ids_and_decoded_texts_match_sentencepiece(spark, model, block_bytes):
    rng = random.Random(2)
    random_texts = [
        "".join(rng.choices("   ▁\n\tabeé漢.<s>", k=rng.randrange(40)))
        for _ in range(300)
    ]
    docs = assign_doc_ids([*EDGE_CASE_TEXTS, *random_texts, generate_text(rng, 30_000)])
    processor = SentencePieceProcessor(model_file=model)
    rows = encode_texts(
        make_docs_df(spark, docs), model, round_trip=True, block_bytes=block_bytes
    ).collect()
    assert {row.doc_id: row.ids for row in rows} == {
        doc_id: processor.encode(text or "") for doc_id, text in docs
    }
    assert [row.decoded for row in rows] == [
        processor.decode(row.ids) if row.ids else "" for row in rows
    ]


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark, model):
    docs_df = with_passthrough_columns(
        make_docs_df(spark, [(1, "a b"), (1, "a b"), (1, "c"), (None, "d")]),
        "ids",
        "decoded",
    )
    rows = decode_ids(encode_texts(docs_df, model), model).collect()
    assert sorted((row.decoded, row.doc_id) for row in rows) == [
        ("a b", 1),
        ("a b", 1),
        ("c", 1),
        ("d", None),
    ]
    assert preserves_passthrough_columns(rows)


@pytest.mark.parametrize("docs", [[], [(1, None), (2, "")]])
def test_empty_or_null_input_returns_no_token_ids(spark, model, docs):
    rows = decode_ids(encode_texts(make_docs_df(spark, docs), model), model).collect()
    assert sorted(rows) == [(doc_id, [], "") for doc_id, _ in docs]


def test_invalid_token_ids_decode_to_null(spark, model):
    ids_df = spark.createDataFrame(
        [(None,), ([5, None],), ([-1],), ([32_000],), ([],)], "ids array<int>"
    )
    assert [row.decoded for row in decode_ids(ids_df, model).collect()] == [
        None,
        None,
        None,
        None,
        "",
    ]


def test_rejects_model_with_piece_spanning_words(spark, model, tmp_path):
    piece = "of▁the".encode()
    entry = b"\x0a" + bytes([len(piece)]) + piece
    extended_model_path = tmp_path / "extended.model"
    extended_model_path.write_bytes(
        Path(model).read_bytes() + b"\x0a" + bytes([len(entry)]) + entry
    )
    with pytest.raises(ValueError, match="span words"):
        encode_texts(make_docs_df(spark, []), str(extended_model_path))

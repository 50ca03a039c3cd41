"""Test the built-in jobs on the sample tables against independent reference implementations."""

from __future__ import annotations

import re
import zlib
from hashlib import sha256
from html import unescape

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from carelens.llm import queries
from carelens.llm.chunk_table import resolve_tokenizer_path
from tests.llm.corpus import reference_simhash
from tests.support import assert_same_rows, get_final_plan, sorted_rows


def table(source_dir: str, table_name: str, key_column: str, value_column: str) -> dict:
    arrow_table = pq.read_table(f"{source_dir}/{table_name}.parquet")
    return dict(
        zip(arrow_table[key_column].to_pylist(), arrow_table[value_column].to_pylist())
    )


def sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(network_extract) -> dict[int, str]:
    return table(network_extract, "documents", "doc_id", "text")


def test_repeated_passages_match_reference_sql_and_scan_input_once(
    spark, network_extract
):
    connection = duckdb.connect()
    connection.register(
        "documents", pq.read_table(f"{network_extract}/documents.parquet")
    )
    result_df = queries.repeated_passages(spark, network_extract)
    assert_same_rows(
        result_df, connection.sql(queries.REPEATED_PASSAGES_SQL).to_arrow_table()
    )
    assert get_final_plan(result_df).count("FileScan") == 1


def test_fingerprints_are_formatted_as_sixteen_hex_digits(
    spark, network_extract, texts
):
    rows = queries.simhash_groups(spark, network_extract).collect()
    assert len(rows) == len(texts)
    assert all(
        row.fingerprint == f"{reference_simhash(texts[row.doc_id]):016x}"
        for row in rows[::5]
    )


def test_round_trip_digests_match_sentencepiece(spark, network_extract, texts):
    processor = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(queries.PIECE_MODEL)
    )
    expected = [
        (
            doc_id,
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(processor.decode(ids)),
        )
        for doc_id, ids in zip(texts, processor.encode(list(texts.values())))
    ]
    assert sorted_rows(
        queries.sentencepiece_round_trip(spark, network_extract)
    ) == sorted(expected)


def test_packing_matches_tokenizer_checksums_with_minimal_padding(
    spark, network_extract, texts
):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    expected = []
    for doc_id, encoding in zip(
        texts, tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    ):
        ids = np.array([*encoding.ids, 0], "<u4")
        expected += [
            (doc_id, start, zlib.crc32(ids[start : start + 2048]))
            for start in range(0, len(ids), 2048)
        ]
    packed_table = queries.packed_documents(spark, network_extract).toArrow()
    assert sorted_rows(packed_table, "doc_id", "start", "ids_crc32") == sorted(expected)
    assert (
        len(packed_table["sequence_id"].unique())
        <= 1.005 * packed_table["length"].to_numpy().sum() / 2048
    )


def test_predicts_held_out_quality_labels(spark, network_extract, texts):
    labels = table(network_extract, "labels", "doc_id", "quality")
    rows = queries.quality_scores(spark, network_extract).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in texts
    }
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) > 0.97
    )


def test_page_texts_match_article_element_text(spark, network_extract):
    def extract_article_text(html: str) -> str:
        blocks = re.split(
            "<[^>]*>", html[html.index("<article>") : html.index("</article>")]
        )
        return "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )

    pages = table(network_extract, "pages", "page_id", "html")
    expected = [
        (page_id, extract_article_text(html), len(extract_article_text(html)))
        for page_id, html in pages.items()
    ]
    assert sorted_rows(
        queries.page_texts(spark, network_extract), "page_id", "text", "n_chars"
    ) == sorted(expected)


def test_embedding_neighbours_meet_recall_target(spark, network_extract):
    embeddings = table(network_extract, "embeddings", "vec_id", "embedding")
    ids = np.array(list(embeddings))
    vectors = np.array(list(embeddings.values()))
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    expected = {
        (query_id, neighbour_id)
        for query_id, row in zip(ids, scores)
        if query_id % 20 == 0
        for neighbour_id in ids[np.argsort(-row)[:20]]
    }
    actual = sorted_rows(
        queries.embedding_neighbours(spark, network_extract), "query_id", "vec_id"
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.9 * len(expected)

"""Predefined queries that each apply one operator to a full table and return row-level results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    length,
    lit,
    regexp_replace,
    sha2,
    trim,
)

from carelens.llm.additive_model import AdditiveModel
from carelens.llm.chunk_table import resolve_tokenizer_path
from carelens.llm.hash_forest import find_nearest_neighbours
from carelens.llm.html_extraction import extract_main_text
from carelens.llm.line_dedup import remove_similar_lines
from carelens.llm.packing import tokenize_into_pieces, pack_pieces
from carelens.llm.quality import fit_quality_model, quality_score
from carelens.llm.sentence_pieces import encode_texts
from carelens.llm.simhash import group_near_duplicates
from carelens.llm.substring_dedup import remove_repeated_passages
from carelens.llm.tables import read_table
from carelens.operators.sizes import ensure_parallelism

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
QUALITY_THRESHOLD = 0.7

# DuckDB reference query for `repeated_passages` that compares every window by brute force.
REPEATED_PASSAGES_SQL = r"""
WITH docs AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead AS length
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
),
repeats AS (
    SELECT *, length = 20 AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS is_repeat
    FROM windows
),
kept AS (
    SELECT doc_id, place, word FROM repeats
    QUALIFY NOT bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING)
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept_text, '')) AS kept_sha256
FROM docs
LEFT JOIN (SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text FROM kept GROUP BY ALL)
    USING (doc_id)
"""

_HELD_OUT = "coalesce(crc32(CAST(doc_id AS string)) % 4 = 2, false)"


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove lines whose word-level Jaccard similarity to an earlier line is at least 0.8."""
    return remove_similar_lines(_texts(spark, source_dir))


def simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum id in its near-duplicate group."""
    groups_df = group_near_duplicates(_texts(spark, source_dir))
    return groups_df.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def sentencepiece_round_trip(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and SHA-256 digests of its token ids and decoded text."""
    model_path = resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    return encode_texts(
        _texts(spark, source_dir), model_path, round_trip=True
    ).selectExpr(
        "doc_id",
        "CAST(size(ids) AS bigint) AS n_tokens",
        "sha2(concat_ws(',', CAST(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's quality score, its predicted label and whether it is in the 25% holdout set."""
    docs_df = ensure_parallelism(_texts(spark, source_dir))
    score = quality_score(col("text"), train_quality_model(spark, source_dir))
    scored_df = docs_df.select(
        "doc_id", expr(_HELD_OUT).alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def train_quality_model(spark: SparkSession, source_dir: str) -> AdditiveModel:
    """Fit a document quality model on the labels outside the holdout set."""
    train_labels_df = read_table(spark, source_dir, "labels").where(f"NOT {_HELD_OUT}")
    return fit_quality_model(_texts(spark, source_dir), train_labels_df)


def packed_documents(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents into 2,048-token sequences and return the position of each piece."""
    return build_packing_plan(_texts(spark, source_dir), tokenizer_dir)


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the packed position of each document piece, with a checksum in place of its token ids."""
    pieces_df = tokenize_into_pieces(
        docs.select("doc_id", "text"),
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("token_bytes")).drop("token_bytes")
    )


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in characters."""
    pages_df = read_table(spark, source_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages_df).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each document's words in previously seen 20-word passages, and hash the remaining text."""
    single_spaced = trim(
        regexp_replace(coalesce("kept_text", lit("")), r"\s\s+|[\x09-\x0D]", " ")
    )
    return remove_repeated_passages(_texts(spark, source_dir)).select(
        "doc_id", "n_words", "n_removed", sha2(single_spaced, 256).alias("kept_sha256")
    )


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings_df = read_table(spark, source_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings_df, embeddings_df.where("vec_id % 20 = 0")
    )


def _texts(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "documents").select("doc_id", "text")

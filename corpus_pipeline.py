"""Turn raw documents into training sequences: filter, deduplicate by line, document and passage, then pack.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last
preserve their input columns, including extra ones, and update `n_chars` when the text changes. See each
operator for how it handles null and duplicate ids. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from carelens.llm.columns import column, columns_except
from carelens.llm.line_dedup import remove_similar_lines
from carelens.llm.quality import quality_score
from carelens.llm.queries import (
    QUALITY_THRESHOLD,
    train_quality_model,
    build_packing_plan,
)
from carelens.llm.simhash import drop_near_duplicates
from carelens.llm.substring_dedup import remove_repeated_passages
from carelens.llm.tables import read_table
from carelens.session import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a quality score below 0.7. Null text is scored as an empty string.

    The classifier is trained on the `documents` and `labels` tables. Without usable labels the model is constant,
    and no documents are dropped.
    """
    model = train_quality_model(spark, sf_dir)
    return (
        docs
        if model.is_constant
        else docs.where(quality_score(col("text"), model) >= QUALITY_THRESHOLD)
    )


def drop_similar_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents that lose all their words as a result."""
    return _rewrite_text(docs, remove_similar_lines)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each SimHash group. Texts without words form one group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of earlier passages of 20+ words, and drop documents that lose all their words as a result."""
    return _rewrite_text(docs, remove_repeated_passages)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in the packed 2,048-token sequences."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_similar_lines),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("substring_dedup", drop_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _rewrite_text(
    docs: DataFrame, deduplicate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Replace each text with its deduplicated version. Other columns are nested in a struct to avoid name collisions."""
    passthrough = struct(*map(column, columns_except(docs, ["text"]))).alias("rest")
    deduped_df = deduplicate(docs.select("doc_id", "text", passthrough))
    deduped_df = deduped_df.where(
        (col("n_removed") == 0) | col("kept_text").rlike(r"\S")
    )
    updated_columns = {
        "text": col("kept_text"),
        "n_chars": length("kept_text").cast("bigint"),
    }
    return deduped_df.select(
        *(
            updated_columns.get(name, col("rest")[name]).alias(name)
            for name in docs.columns
        )
    )

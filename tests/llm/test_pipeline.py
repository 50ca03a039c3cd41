"""Tests for the corpus pipeline stages, using a synthetic corpus with injected defects."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from carelens.session import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    corrupt_text,
    preserves_passthrough_columns,
    generate_text,
    with_passthrough_columns,
)

STAGES = dict(corpus_pipeline.STAGES)


def article(rng: random.Random, num_lines: int = 4) -> str:
    return "\n".join(generate_text(rng, rng.randint(40, 80)) for _ in range(num_lines))


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory) -> tuple[str, dict[int, str]]:
    """Write a corpus of clean documents (0-149), corrupted ones (150-199) and one duplicate of each type (200-203)."""
    rng = random.Random(13)
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    texts = {
        doc_id: article(rng) if doc_id < 150 else corrupt_text(rng, article(rng))
        for doc_id in range(200)
    }
    texts[200] = texts[0]
    texts[201] = f"{article(rng, 3)}\n{texts[1].splitlines()[0]} w1"
    texts[202] = texts[2].replace("\n", " ")
    texts[203] = f"{article(rng)} {' '.join(texts[3].split()[5:35])}"
    docs_df = make_docs_df(spark, list(texts.items())).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    labels_df = docs_df.where("doc_id < 200").selectExpr(
        "doc_id", "int(doc_id < 150) AS quality"
    )
    labels_df.write.parquet(f"{corpus_dir}/labels.parquet")
    return corpus_dir, texts


def test_each_stage_removes_target_defect_and_preserves_clean_documents(spark, planted):
    corpus_dir, texts = planted
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    texts_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        assert docs_df.dtypes == [
            ("doc_id", "bigint"),
            ("text", "string"),
            ("n_chars", "bigint"),
        ]
        rows = docs_df.collect()
        assert all(row.n_chars == len(row.text) for row in rows)
        texts_by_stage[name] = {row.doc_id: row.text for row in rows}
        assert all(
            texts_by_stage[name][doc_id] == texts[doc_id] for doc_id in range(150)
        )

    remaining_defect_ids = [
        sorted(stage_texts)[150:] for stage_texts in texts_by_stage.values()
    ]
    assert remaining_defect_ids == [
        [200, 201, 202, 203],
        [201, 202, 203],
        [201, 203],
        [201, 203],
    ]
    assert texts_by_stage["line_dedup"][202] == texts[202]
    assert texts_by_stage["line_dedup"][201] == texts[201].rsplit("\n", 1)[0]
    assert texts_by_stage["substring_dedup"][203].split() == texts[203].split()[:-30]
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, corpus_dir).collect()
    } == set(texts_by_stage["substring_dedup"])


@pytest.mark.parametrize(
    "labels", [[], [(0, None), (None, 1), (999, 0)]], ids=["none", "unusable"]
)
def test_classifier_keeps_all_documents_when_no_labels_are_usable(
    spark, tmp_path, labels
):
    docs_df = make_docs_df(spark, list(enumerate(EDGE_CASE_TEXTS)))
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert STAGES["quality_classifier"](spark, docs_df, str(tmp_path)).count() == len(
        EDGE_CASE_TEXTS
    )


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_column_collisions_and_empty_input(
    spark, planted, name
):
    corpus_dir, texts = planted
    docs = [*texts.items(), (0, texts[0]), *((None, text) for text in EDGE_CASE_TEXTS)]
    docs_df = with_passthrough_columns(
        make_docs_df(spark, docs),
        "rest",
        "kept_text",
        "n_removed",
        "fingerprint",
        "score",
    )
    result_df = STAGES[name](spark, docs_df, corpus_dir)
    rows = result_df.collect()
    assert {row.doc_id for row in rows} >= set(range(150))
    if name != "best_fit_packing":
        assert (
            result_df.dtypes == docs_df.dtypes
            and preserves_passthrough_columns(rows)
            and rows[0].kept_text == "kept_text"
        )
    assert STAGES[name](spark, docs_df.limit(0), corpus_dir).collect() == []

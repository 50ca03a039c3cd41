"""Tests for the quality classifier: hand-computed features and held-out accuracy."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from carelens.llm.additive_model import AdditiveModel, fit_additive_model
from carelens.llm.quality import fit_quality_model, quality_score
from carelens.llm.text_features import FEATURES, extract_text_features
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    corrupt_text,
    generate_text,
    with_passthrough_columns,
)


def test_features_match_hand_computed_values():
    features = dict(
        zip(FEATURES, extract_text_features(pa.array(["Go on.\n\nGo on.\nbooks"]))[0])
    )
    assert features["words"] == 5
    assert features["upper_case_share"] == pytest.approx(2 / 20)
    assert features["doubled_byte_share"] == pytest.approx(1 / 20)
    assert features["mean_word_length"] == 3
    assert features["top_word_share"] == pytest.approx(2 / 5)
    assert (
        features["distinct_line_share"]
        == features["closed_line_share"]
        == pytest.approx(2 / 3)
    )


def test_features_are_independent_of_batching():
    unbatched_features = np.vstack(
        [
            extract_text_features(pa.array([text], pa.string()))
            for text in EDGE_CASE_TEXTS
        ]
    )
    assert np.array_equal(
        extract_text_features(pa.array(EDGE_CASE_TEXTS)), unbatched_features
    )
    assert np.isfinite(unbatched_features).all() and not unbatched_features[:2].any()


def test_learning_feature_interaction_requires_pairwise_term():
    features = np.random.default_rng(0).normal(size=(6000, 4))
    labels = (features[:, 1] * features[:, 3] > 0).astype(float)
    main_effects_model, pairwise_model = (
        fit_additive_model(features[:4000], labels[:4000], pairs=num_pairs)
        for num_pairs in (0, 1)
    )
    assert (
        np.mean(
            (main_effects_model.probabilities(features[4000:]) > 0.5) == labels[4000:]
        )
        < 0.6
    )
    assert (
        np.mean((pairwise_model.probabilities(features[4000:]) > 0.5) == labels[4000:])
        > 0.95
    )
    assert (1, 3) in pairwise_model.tables
    restored_model = AdditiveModel.from_json(pairwise_model.to_json())
    assert np.array_equal(
        restored_model.probabilities(features), pairwise_model.probabilities(features)
    )


def test_classifies_held_out_documents_despite_noisy_and_invalid_labels(spark):
    rng = random.Random(7)
    is_clean = {doc_id: doc_id % 5 > 0 for doc_id in range(900)}
    texts = {doc_id: generate_text(rng, rng.randint(30, 300)) for doc_id in is_clean}
    docs = [
        (doc_id, text if is_clean[doc_id] else corrupt_text(rng, text))
        for doc_id, text in texts.items()
    ]
    docs = with_passthrough_columns(
        make_docs_df(
            spark, [*docs, *docs[:9], *((None, text) for text in EDGE_CASE_TEXTS)]
        ),
        "label",
        "features",
    )
    noisy_labels = [
        (doc_id, int(is_clean[doc_id] ^ (rng.random() < 0.03))) for doc_id in range(600)
    ]
    labels_df = spark.createDataFrame(
        [*noisy_labels, *noisy_labels[:9], (None, 1), (1, None), (2, 7)],
        "doc_id bigint, quality int",
    )

    model = fit_quality_model(docs, labels_df, max_rows=500)
    assert (
        fit_quality_model(docs.repartition(3), labels_df, max_rows=500).to_json()
        == model.to_json()
    )
    rows = docs.select(
        "doc_id", "text", quality_score(col("text"), model).alias("score")
    ).collect()
    assert (
        np.mean(
            [
                (row.score >= 0.7) == is_clean[row.doc_id]
                for row in rows
                if (row.doc_id or 0) >= 600
            ]
        )
        > 0.95
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert len({row.score for row in rows if not row.text}) == 1


def test_score_defaults_to_one_half_without_training_data(spark):
    model = fit_quality_model(
        make_docs_df(spark, []), spark.createDataFrame([], "doc_id bigint, quality int")
    )
    assert make_docs_df(spark, [(1, "a")]).select(
        quality_score(col("text"), model)
    ).collect() == [(0.5,)]
    assert (
        make_docs_df(spark, []).select(quality_score(col("text"), model)).collect()
        == []
    )

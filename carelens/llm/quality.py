"""Classify document quality with an additive model that uses only text features."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import approx_count_distinct, avg, broadcast, col, xxhash64

from carelens.llm.additive_model import AdditiveModel, fit_additive_model
from carelens.llm.arrays import to_list_array
from carelens.llm.columns import column, map_texts
from carelens.llm.sampling import sample_by_hash
from carelens.llm.text_features import FEATURES, extract_text_features

MAX_TRAINING_ROWS = 50_000


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = MAX_TRAINING_ROWS,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> AdditiveModel:
    """Train a binary classifier on the text of at most `max_rows` labelled documents.

    Samples the documents with the smallest id hashes. `max_rows` also bounds the broadcast labels and
    the feature matrix that the model is fitted on. Null ids and labels other than 0 and 1 are ignored.
    Multiple labels for one id are averaged, and each of its rows in `docs` is a training example.
    With no training examples, the model scores every text 0.5.
    """
    label = column(label_column).cast("double")
    valid_labels_df = labels.where(column(id_column).isNotNull() & label.isin(0, 1))
    mean_labels_df = valid_labels_df.groupBy(column(id_column).alias("id")).agg(
        avg(label).alias("label")
    )
    sampled_labels_df = sample_by_hash(
        mean_labels_df,
        "id",
        max_rows,
        valid_labels_df.agg(approx_count_distinct(column(id_column))).first()[0],
    )
    texts = docs.select(
        column(id_column).alias("id"), column(text_column).alias("text")
    )
    features = map_texts(col("text"), _extract_feature_lists, "array<float>").alias(
        "features"
    )
    examples_df = texts.join(broadcast(sampled_labels_df), "id").select(
        xxhash64("id").alias("draw"), features, "label"
    )
    sample = examples_df.orderBy("draw", "features").limit(max_rows).toArrow()
    feature_matrix = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(feature_matrix, sample["label"].to_numpy())


def quality_score(text: Column, model: AdditiveModel) -> Column:
    """Return the predicted probability of label 1 for the whole text. Null is scored as empty text.

    The score depends only on the text column, so duplicate texts get the same score.
    """
    return map_texts(
        text,
        lambda texts: pa.array(model.probabilities(extract_text_features(texts))),
        "double",
    )


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    return to_list_array(
        extract_text_features(texts).ravel(), np.full(len(texts), len(FEATURES))
    )

"""Tests common to block-based operators: passthrough columns, load balancing, recovery and task serialization."""

from __future__ import annotations

import random
import subprocess
import sys

import numpy as np
import pytest
from pyspark import cloudpickle

from carelens.llm.blocks import PartitionedCorpus, MessageBatch, Topic
from carelens.llm.line_dedup import _emit_prefix_postings, remove_similar_lines
from carelens.llm.packing import pack_pieces
from carelens.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import mutate_text, make_docs_df, assign_doc_ids, generate_text

TYPED_COLUMNS = (
    "TIMESTAMP '2025-03-09 03:30:00.000001' AS seen",
    "array(map('at', TIMESTAMP '2025-11-02 01:30:00')) AS nested",
    "1.50BD AS price",
    "INTERVAL 3 DAYS AS age",
    "X'00ff' AS raw",
)


def test_preserves_passthrough_columns_of_any_type(spark):
    df = spark.range(1, 4).selectExpr(
        "id AS doc_id", "id AS length", "'a' AS text", *TYPED_COLUMNS
    )
    expected_df = df.drop("text")
    for result_df in (remove_repeated_passages(df), pack_pieces(df)):
        assert (
            result_df.select(expected_df.columns).orderBy("doc_id").collect()
            == expected_df.collect()
        )


@pytest.mark.parametrize(
    "doc_id", ["id", "7", "bigint(NULL)"], ids=["own ids", "one id", "no id"]
)
def test_duplicates_are_balanced_across_blocks(spark, doc_id):
    size_topic = Topic("sizes", np.dtype("i8"))

    def report_size(block):
        yield MessageBatch(size_topic, np.array([0]), np.array([len(block.order)]))

    duplicates_df = spark.range(8000).selectExpr(
        f"{doc_id} AS doc_id", "'the same text' AS text"
    )
    reports = (
        PartitionedCorpus(duplicates_df, "doc_id", "text", block_bytes=80_000)
        .ask(report_size)
        .collect()
    )
    block_sizes = [np.frombuffer(row.records, size_topic.dtype)[0] for row in reports]
    assert sum(block_sizes) == 8000 and max(block_sizes) < 1200


@pytest.mark.parametrize("remove", [remove_similar_lines, remove_repeated_passages])
def test_keeps_one_intact_copy_of_row_duplicated_across_blocks(spark, remove):
    rng = random.Random(15)
    text = "\n".join(generate_text(rng, 30) for _ in range(4))
    rows = remove(make_docs_df(spark, [(3, text)] * 200), block_bytes=9000).collect()
    assert sorted(row.kept_text for row in rows) == [""] * 199 + [text]


def test_lost_shuffle_output_is_recomputed_deterministically(spark):
    rng = random.Random(14)
    original = generate_text(rng, 200)
    docs_df = make_docs_df(
        spark, assign_doc_ids([mutate_text(rng, original, 5) for _ in range(50)])
    )
    result_df = remove_repeated_passages(docs_df, block_bytes=9000)
    expected = sorted(result_df.collect())
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(result_df.collect()) == expected


def test_task_code_unpickles_without_library_installed(tmp_path):
    script = "import pickle, sys; sys.modules['carelens'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(_emit_prefix_postings),
        cwd=tmp_path,
        check=True,
    )

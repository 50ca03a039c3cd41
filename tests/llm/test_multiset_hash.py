"""Tests for multiset fingerprints: algebraic properties and accuracy against exact Jaccard similarity."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat_ws, lit

from carelens.llm.multiset_hash import (
    LANES,
    delete_paragraphs,
    fingerprint,
    insert_paragraphs,
    fingerprint_similarity,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    assign_doc_ids,
    generate_text,
)


def test_fingerprints_match_iff_multisets_match(spark):
    rng = random.Random(10)
    random_texts = [
        "\n".join(rng.choices(["a", "b", "a b", ""], k=rng.randrange(7)))
        for _ in range(200)
    ]
    docs_df = make_docs_df(
        spark,
        assign_doc_ids(
            [*EDGE_CASE_TEXTS, *random_texts, "a\n" * 65_536, "a\n" * 65_537]
        ),
    )
    rows = docs_df.select("text", fingerprint(col("text")).alias("print")).collect()
    pairs = {
        (
            frozenset(Counter(filter(None, (row.text or "").split("\n"))).items()),
            row.print,
        )
        for row in rows
    }
    assert len(pairs) == len(dict(pairs)) == len({digest for _, digest in pairs})
    assert dict(pairs)[frozenset()] == "0" * 8 * LANES


def test_incremental_insert_and_delete_match_full_recompute(spark):
    df = spark.createDataFrame(
        [(a, b) for a in EDGE_CASE_TEXTS for b in (None, "new\nnew\none")],
        "a string, b string",
    )
    before = fingerprint(col("a"))
    after = fingerprint(concat_ws("\n", "b", "a"))
    is_consistent = (insert_paragraphs(before, col("b")) == after) & (
        delete_paragraphs(after, col("b")) == before
    )
    assert df.select(is_consistent).distinct().collect() == [(True,)]


def test_lane_sums_wrap_on_overflow(spark):
    max_fingerprint = lit("f" * 8 * LANES)
    assert (
        spark.range(1)
        .select(
            delete_paragraphs(insert_paragraphs(max_fingerprint, lit("a")), lit("a"))
            == max_fingerprint
        )
        .first()[0]
    )


def test_similarity_approximates_paragraph_jaccard(spark):
    rng, pairs = random.Random(11), []
    for num_shared in [0, 4, 8, 11, 12] * 30:
        lines = [generate_text(rng, 8) for _ in range(24)]
        pairs.append(
            (
                num_shared / (24 - num_shared),
                "\n".join(lines[:12]),
                "\n".join(lines[12 - num_shared : 24 - num_shared]),
            )
        )
    pairs_df = spark.createDataFrame(pairs, "overlap double, a string, b string")
    similarity = fingerprint_similarity(fingerprint(col("a")), fingerprint(col("b")))
    for overlap, mean, minimum, maximum in (
        pairs_df.groupBy("overlap")
        .agg(avg(similarity), F.min(similarity), F.max(similarity))
        .collect()
    ):
        assert mean == pytest.approx(overlap, abs=0.05)
        assert 0 <= minimum and (
            minimum == maximum == 1 if overlap == 1 else maximum < 1
        )


def test_similarity_handles_empty_and_null_fingerprints(spark):
    empty = fingerprint(lit(""))
    non_empty = fingerprint(lit("a"))
    null = lit(None).cast("string")
    row = (
        spark.range(1)
        .select(
            fingerprint_similarity(empty, empty),
            fingerprint_similarity(empty, non_empty),
            fingerprint_similarity(non_empty, null),
        )
        .first()
    )
    assert row == (1.0, 0.0, None)
    assert make_docs_df(spark, []).select(fingerprint(col("text"))).collect() == []

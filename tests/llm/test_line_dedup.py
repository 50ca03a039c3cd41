"""Tests for line deduplication against a brute-force comparison of each line with all earlier lines."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest

from carelens.llm.line_dedup import remove_similar_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    Doc,
    mutate_text,
    make_docs_df,
    preserves_passthrough_columns,
    assign_doc_ids,
    generate_text,
    with_passthrough_columns,
    split_words,
)


def brute_force_removals(docs: list[Doc], threshold: Fraction) -> dict[int, list[int]]:
    seen, removed = set(), {}
    for doc_id, text in sorted(docs):
        removed[doc_id] = []
        for line_index, line in enumerate((text or "").split("\n")):
            words = frozenset(split_words(line))
            overlaps = ((len(words & other), len(words) + len(other)) for other in seen)
            if any(
                overlap and Fraction(overlap, total - overlap) >= threshold
                for overlap, total in overlaps
            ):
                removed[doc_id].append(line_index)
            seen.add(words)
    return removed


def make_near_threshold_docs() -> list[Doc]:
    rng = random.Random(6)
    lines = [generate_text(rng, rng.randint(1, 12), 12) for _ in range(300)] + [
        "",
        " ",
        "a common footer",
    ] * 30
    for length in (4, 5, 9, 10, 18, 40, 150, 900):
        original = generate_text(rng, length, 10**5)
        lines += [
            mutate_text(rng, original, rng.randint(0, 1 + length // 5))
            for _ in range(60)
        ]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 4]) for start in range(0, len(lines), 4)]
    return assign_doc_ids(
        [*EDGE_CASE_TEXTS, *texts, *texts[:5], generate_text(rng, 30_000, 10**5)]
    )


@pytest.mark.parametrize(
    ("threshold", "layout"),
    [
        (0.8, {}),
        (0.8, {"block_bytes": 60_000, "stripe_postings": 25}),
        (0.5, {"block_bytes": 200_000}),
        (1.0, {}),
    ],
)
def test_removed_lines_match_brute_force(spark, threshold, layout):
    docs = make_near_threshold_docs()
    expected = brute_force_removals(docs, Fraction(str(threshold)))
    result_df = remove_similar_lines(
        make_docs_df(spark, docs), threshold=threshold, **layout
    )
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    assert {doc_id: row.removed_lines for doc_id, row in rows_by_id.items()} == expected
    for doc_id, text in docs:
        lines = [] if text is None else text.split("\n")
        expected_text = "\n".join(
            line
            for line_index, line in enumerate(lines)
            if line_index not in expected[doc_id]
        )
        assert rows_by_id[doc_id][1:4] == (
            None if text is None else expected_text,
            len(lines),
            len(expected[doc_id]),
        )


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    docs = [(None, "d c b a e\nnew"), (7, "a b c d"), (7, "a b c d"), (None, None)]
    rows = remove_similar_lines(
        with_passthrough_columns(make_docs_df(spark, docs), "n_lines"), block_bytes=100
    ).collect()
    actual = sorted(
        ((row.doc_id, row.kept_text, row.n_lines) for row in rows), key=repr
    )
    assert actual == [(7, "", 1), (7, "a b c d", 1), (None, "new", 2), (None, None, 0)]
    assert preserves_passthrough_columns(rows)


def test_empty_input_returns_no_rows(spark):
    assert remove_similar_lines(make_docs_df(spark, [])).collect() == []


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        remove_similar_lines(make_docs_df(spark, []), threshold=0)

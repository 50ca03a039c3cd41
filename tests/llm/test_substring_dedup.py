"""Test substring deduplication against a brute-force sliding-window scan."""

from __future__ import annotations

import random

import pytest

from carelens.llm.substring_dedup import difference_cover, remove_repeated_passages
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


def brute_force_removals(docs: list[Doc], window: int) -> dict[int, set[int]]:
    seen, removed_positions = set(), {}
    for doc_id, text in sorted(docs):
        words, removed_positions[doc_id] = split_words(text), set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            if passage in seen:
                removed_positions[doc_id].update(range(start, start + window))
            seen.add(passage)
    return removed_positions


def make_shifted_passage_docs() -> list[Doc]:
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, "again " * 70, "a b c " * 30, generate_text(rng, 30_000)]
    for offset in range(40):
        passage = generate_text(rng, rng.choice([19, 20, 20, 21, 55]))
        texts += [
            f"{generate_text(rng, rng.randrange(14))} {passage}",
            f"{generate_text(rng, offset)}\n{passage}\t{generate_text(rng, 9)}",
        ]
    original = generate_text(rng, 150)
    return assign_doc_ids(
        [
            *texts,
            *(mutate_text(rng, original, i % 4) for i in range(40)),
            generate_text(rng, 3000, 3),
        ]
    )


@pytest.mark.parametrize("period", [*range(1, 30), 57, 100])
def test_difference_cover_generates_all_residues(period):
    cover = difference_cover(period)
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))
    assert len(cover) <= 2 * period**0.5 + 2


@pytest.mark.parametrize(
    ("window", "period", "block_bytes"),
    [(20, 13, 9000), (20, 13, 2**23), (5, 5, 30_000)],
)
def test_removal_matches_brute_force(spark, window, period, block_bytes):
    docs = make_shifted_passage_docs()
    expected = brute_force_removals(docs, window)
    result_df = remove_repeated_passages(
        make_docs_df(spark, docs), window=window, period=period, block_bytes=block_bytes
    )
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    assert len(rows_by_id) == len(docs)
    for doc_id, text in docs:
        row, words, removed_positions = (
            rows_by_id[doc_id],
            split_words(text),
            expected[doc_id],
        )
        assert (row.n_words, row.n_removed) == (len(words), len(removed_positions))
        assert {
            position for span in row.removed_spans for position in range(*span)
        } == removed_positions
        assert split_words(row.kept_text) == [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        assert removed_positions or row.kept_text == text


def test_preserves_whitespace_around_removed_passage(spark):
    docs_df = make_docs_df(spark, [(1, "a b c"), (2, " x\ty\na  b\nc z\n")])
    row = (
        remove_repeated_passages(docs_df, window=3, period=2)
        .where("doc_id = 2")
        .first()
    )
    assert (row.kept_text, row.removed_spans) == (" x\ty\nz\n", [(2, 5)])


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    docs_df = with_passthrough_columns(
        make_docs_df(
            spark, [(None, "a b c d"), (7, "a b c"), (7, "a b c"), (None, None)]
        ),
        "N_Words",
    )
    rows = remove_repeated_passages(
        docs_df, window=3, period=3, block_bytes=64
    ).collect()
    actual = sorted(
        ((row.doc_id, row.kept_text, row.n_words) for row in rows), key=repr
    )
    assert actual == [(7, "", 3), (7, "a b c", 3), (None, "d", 4), (None, None, 0)]
    assert preserves_passthrough_columns(rows)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_docs_df(spark, [])).collect() == []


def test_rejects_period_longer_than_window(spark):
    with pytest.raises(ValueError, match="period"):
        remove_repeated_passages(make_docs_df(spark, []), window=5)

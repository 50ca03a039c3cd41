"""Helpers for small synthetic test corpora, including edge cases that every operator must handle."""

from __future__ import annotations

import random
import re

import xxhash
from pyspark.sql import DataFrame, SparkSession

Doc = tuple[int | None, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "One  two ",
    "  leading and trailing  ",
    "no break and\x1cother\x85spaces",
    "naïve CAFÉ é İstanbul ΟΔΟΣ 漢字 🙂 \x00 end",
    "marker▁inside ▁ ▁▁two a▁ b",
    "special <|endoftext|> <s> a<|startoftext|>b it's 1234",
    "windows\r\nline\r\n\r\nends\r\n",
    "x" * 5000,
    "x" * 4999 + "y",
    " " * 70 + "indented",
]
PASSTHROUGH_COLUMNS = (
    "address",
    "others",
    "packed",
    "row",
    "id",
    "shard",
    "size",
    "identity",
    "_salt",
    "a.b c",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 2000) -> str:
    """Generate random text with a long-tailed word frequency distribution."""
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))


def mutate_text(rng: random.Random, text: str, num_edits: int) -> str:
    """Randomly replace, insert or delete up to `num_edits` words."""
    words = text.split(" ")
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = [
            f"e{rng.randrange(50)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def corrupt_text(rng: random.Random, text: str) -> str:
    """Return a low-quality variant of the text: all caps, a pipe-separated menu or one repeated phrase."""
    words = text.split(" ")
    return rng.choice(
        [
            "!! ".join(words).upper(),
            " | ".join(words),
            " ".join(words[:4] * (len(words) // 4)),
        ]
    )


def assign_doc_ids(texts: list[str | None], seed: int = 0) -> list[Doc]:
    """Assign each text a unique id. The ids are sparse, unordered and may be negative."""
    ids = random.Random(seed).sample(
        range(-50 * len(texts), 50 * len(texts)), len(texts)
    )
    return [(doc_id * 10**12, text) for doc_id, text in zip(ids, texts)]


def make_docs_df(spark: SparkSession, docs: list[Doc]) -> DataFrame:
    return spark.createDataFrame(docs, "doc_id bigint, text string")


def with_passthrough_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add string columns for `extra_columns` and for names that collide with operator internals or need quoting."""
    return df.selectExpr(
        "*",
        *(f"'{name}' AS `{name}`" for name in (*PASSTHROUGH_COLUMNS, *extra_columns)),
    )


def preserves_passthrough_columns(rows: list) -> bool:
    return bool(rows) and all(
        row[name] == name for row in rows for name in PASSTHROUGH_COLUMNS
    )

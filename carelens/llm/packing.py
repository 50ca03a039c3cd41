"""Pack tokenised documents into training sequences with best-two-fit bin packing, avoiding unnecessary splits.

Best-two-fit (Friesen and Langston, SIAM J. Discrete Math. 1991) fills a sequence with the longest
pieces that fit, then swaps its shortest piece for two unpacked ones if that leaves less unused capacity.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    expr,
    greatest,
    lit,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from carelens.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    to_binary_array,
    to_list_array,
)
from carelens.llm.blocks import BLOCK_BYTES, PartitionedCorpus
from carelens.llm.chunk_table import broadcast_vocabulary, encode_by_chunks
from carelens.llm.columns import column, columns_except
from carelens.llm.repeated_rows import add_salted_row_hash
from carelens.llm.words import Words
from carelens.session import materialize

SHARD_PIECES = 2**16

_ID_BYTES = 4
_SHARD_BYTES = 2**27
# Duplicate rows above this total weight would skew their shard's length distribution.
_MAX_DUPLICATE_BYTES = _SHARD_BYTES // 64
_WORD_BATCH_SIZE = 2**10
_WHITESPACE_PROBE_TEXT = " It's  two\twords,\n\nor 12 more.\r\n"


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    max_tokens: int = 2048,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenise each document, append `end_id`, and split it only if it exceeds `max_tokens`.

    Returns one row per piece, with the text replaced by `piece` (zero-based index), `start` (token
    offset in the document), `length` and `token_bytes` (little-endian unsigned 32-bit ids). Null or
    empty text produces one piece containing only `end_id`. Every row is treated as a document, even if
    its id is null or duplicated. Other columns are preserved unless their names collide with an output column.

    Args:
        tokenizer_path: Path to a `tokenizers` file. Each distinct word in the corpus is tokenised
            once, so the tokenizer must split on whitespace and discard it.
    """
    tokenizer = _WordTokenizer(docs.sparkSession, tokenizer_path)
    corpus = PartitionedCorpus(
        docs.drop("piece", "start", "length"), id_column, text_column, block_bytes
    )
    encoded_df = encode_by_chunks(
        corpus,
        tokenizer,
        partial(_split_into_pieces, max_tokens, end_id),
        "token_bytes array<binary>",
    )
    other_columns = [
        column(name) for name in columns_except(encoded_df, ["token_bytes"])
    ]
    return encoded_df.select(
        *other_columns, posexplode("token_bytes").alias("piece", "token_bytes")
    ).select(
        *other_columns,
        "piece",
        (col("piece").cast("bigint") * max_tokens).alias("start"),
        expr(f"octet_length(token_bytes) div {_ID_BYTES}").alias("length"),
        "token_bytes",
    )


def pack_pieces(
    pieces: DataFrame, *, max_tokens: int = 2048, shard_pieces: int = SHARD_PIECES
) -> DataFrame:
    """Bin-pack rows by `length`, assigning each a `sequence_id` and a contiguous `offset` in that sequence.

    Rows are hash-partitioned into shards of about `shard_pieces` rows, fewer if they include
    `token_bytes`. Each shard therefore follows the corpus's length distribution and is packed
    independently. Duplicate rows are packed once per occurrence and spread across all shards if there
    are many. The hash breaks ties between rows of equal length. Rows whose length is null or outside
    1 to `max_tokens` get nulls. Other columns are preserved unless their names collide with an output column.
    """
    column_names = columns_except(pieces, ["sequence_id", "offset"])
    length = col("length").cast("bigint")
    hashable_columns = [
        name
        for name, dtype in pieces.dtypes
        if name in column_names and "map<" not in dtype and "variant" not in dtype
    ]
    hashed_df = materialize(
        pieces.select(
            when(length.between(1, max_tokens), length).otherwise(0).alias("size"),
            xxhash64(*map(column, hashable_columns)).alias("row_hash"),
            struct(*map(column, column_names)).alias("row"),
        )
    )
    payload_bytes = col("size") * (_ID_BYTES if "token_bytes" in column_names else 0)
    weight = greatest(payload_bytes, lit(max(_SHARD_BYTES // shard_pieces, 1)))
    hashed_df, total_weight = add_salted_row_hash(
        hashed_df, weight, limit=_MAX_DUPLICATE_BYTES
    )
    n_shards = max(-(-total_weight // _SHARD_BYTES), 1)
    schema = (
        StructType([hashed_df.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )

    def pack(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        sizes = shard["size"].to_numpy()
        sequence_ids, offsets = _pack_shard(
            sizes, shard["row_hash"].to_numpy(), max_tokens
        )
        assignments = (
            pa.array(values, mask=sizes == 0)
            for values in (sequence_ids * n_shards + key[0].as_py(), offsets)
        )
        return pa.table([shard["row"], *assignments], schema.names).cast(
            to_arrow_schema(schema)
        )

    sharded_df = hashed_df.withColumn("shard", pmod("row_hash", lit(n_shards)))
    return (
        sharded_df.groupBy("shard")
        .applyInArrow(pack, schema)
        .select("row.*", "sequence_id", "offset")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence, with its `token_bytes` and piece `offsets`."""
    sorted_pieces = array_sort(collect_list(struct("offset", "token_bytes"))).alias(
        "pieces"
    )
    sequences_df = (
        packed_df.where("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_pieces)
    )
    return sequences_df.selectExpr(
        "sequence_id",
        "aggregate(pieces.token_bytes, X'', (head, piece) -> concat(head, piece)) AS token_bytes",
        "pieces.offset AS offsets",
    )


def best_two_fit(length_counts: np.ndarray) -> Iterator[tuple[list[int], int]]:
    """Pack `length_counts[n]` pieces of each length n >= 1 into bins of capacity `len(length_counts) - 1`.

    Yields each packing pattern (the piece lengths in a bin) and the number of bins that use it, so
    runtime scales with the number of lengths rather than the number of pieces.
    """
    length_counts = length_counts.copy()
    length_counts[0] = 0
    while length_counts.any():
        pattern, free_space = [], len(length_counts) - 1
        while len(candidate_lengths := np.flatnonzero(length_counts[: free_space + 1])):
            longest = int(candidate_lengths[-1])
            n_packed = min(int(length_counts[longest]), free_space // longest)
            pattern += [longest] * n_packed
            length_counts[longest] -= n_packed
            free_space -= longest * n_packed
        if free_space and len(pattern) > 1:
            pair = _find_best_fit_pair(length_counts, free_space + pattern[-1])
            if sum(pair) > pattern[-1]:
                length_counts[pattern.pop()] += 1
                np.subtract.at(length_counts, pair, 1)
                pattern += pair
        pattern_counts = Counter(pattern)
        n_repeats = min(
            int(length_counts[length]) // count
            for length, count in pattern_counts.items()
        )
        for length, count in pattern_counts.items():
            length_counts[length] -= n_repeats * count
        yield pattern, n_repeats + 1


def _find_best_fit_pair(length_counts: np.ndarray, capacity: int) -> list[int]:
    """Return the two piece lengths that best fill `capacity`, or an empty list if no pair fits.

    Ties go to the most balanced pair, which saves short pieces for later bins.
    """
    lengths = np.repeat(np.arange(capacity), np.minimum(length_counts[:capacity], 2))
    longer_indices = np.searchsorted(lengths, capacity - lengths, "right") - 1
    shorter_indices = np.flatnonzero(longer_indices > np.arange(len(lengths)))[::-1]
    if len(shorter_indices) == 0:
        return []
    best = shorter_indices[
        np.argmax(lengths[shorter_indices] + lengths[longer_indices[shorter_indices]])
    ]
    return [int(lengths[longer_indices[best]]), int(lengths[best])]


def _pack_shard(
    sizes: np.ndarray, hashes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's shard-local sequence id and its offset in that sequence."""
    length_counts = np.bincount(sizes, minlength=capacity + 1)
    sorted_indices = np.lexsort((hashes, sizes))
    cursors = lengths_to_offsets(length_counts)
    sequence_ids, offsets = np.zeros((2, len(sizes)), np.int64)
    next_id = 0
    for pattern, n_bins in best_two_fit(length_counts):
        for length, offset in zip(pattern, lengths_to_offsets(pattern)):
            piece_indices = sorted_indices[cursors[length] : cursors[length] + n_bins]
            cursors[length] += n_bins
            sequence_ids[piece_indices], offsets[piece_indices] = (
                np.arange(next_id, next_id + n_bins),
                offset,
            )
        next_id += n_bins
    return sequence_ids, offsets


def _split_into_pieces(
    max_tokens: int, end_id: int, ids: np.ndarray, counts: np.ndarray
) -> dict[str, pa.Array]:
    ids_with_eos = np.insert(ids.astype("<u4"), np.cumsum(counts), end_id)
    piece_counts = counts // max_tokens + 1
    starts = np.repeat(
        lengths_to_offsets(counts + 1)[:-1], piece_counts
    ) + max_tokens * concat_ranges(0, piece_counts)
    return {
        "token_bytes": to_list_array(
            to_binary_array(ids_with_eos, np.append(starts, len(ids_with_eos))),
            piece_counts,
        )
    }


class _WordTokenizer:
    """Wrapper that applies a `tokenizers` tokenizer word by word. Each task loads it lazily."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._file = broadcast_vocabulary(spark, path)
        tokenizer = self._load()
        text_encoding = tokenizer.encode(
            _WHITESPACE_PROBE_TEXT, add_special_tokens=False
        )
        word_encoding = tokenizer.encode(
            _WHITESPACE_PROBE_TEXT.split(),
            is_pretokenized=True,
            add_special_tokens=False,
        )
        if text_encoding.ids != word_encoding.ids:
            raise ValueError(
                f"{path} encodes white space, so words cannot be tokenised one by one."
            )
        self.id_type = np.min_scalar_type(max(tokenizer.get_vocab().values()))

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._file.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return self._load()

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the words of all texts and the word count per text."""
        words = Words(texts)
        return (
            to_binary_array(
                words.data[words.in_word], lengths_to_offsets(words.ends - words.starts)
            ),
            words.counts,
        )

    def segment(self, chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all words and the token count per word."""
        ids, counts = [], []
        for start in range(0, len(chunks), _WORD_BATCH_SIZE):
            words = (
                b" ".join(chunks[start : start + _WORD_BATCH_SIZE])
                .decode(errors="replace")
                .split(" ")
            )
            encoding = self._tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.int64))
            counts.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(words))
            )
        return np.concatenate(ids), np.concatenate(counts)

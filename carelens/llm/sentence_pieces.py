"""SentencePiece encoding and decoding. Encoding uses a lookup table of distinct words.

SentencePiece marks whitespace with ▁. If no piece has a marker after a non-marker character, no piece
crosses a word boundary, so each word can be tokenized independently.
"""

from __future__ import annotations

from functools import cached_property
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from carelens.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    sum_lists,
    to_binary_array,
    to_list_array,
)
from carelens.llm.blocks import BLOCK_BYTES, PartitionedCorpus
from carelens.llm.chunk_table import broadcast_vocabulary, encode_by_chunks
from carelens.llm.columns import column

_SPACE_MARKER = "▁"
_SPACE = ord(" ")
# Tokenization is cheap, so this job can afford a higher compression level for shuffled data.
_ZSTD_LEVEL = 5
# A protobuf normalizer_spec with no character map, no dummy prefix and no trimming. Appending it to a
# model overrides those three settings, so already normalised text is left unchanged.
_NO_NORMALISATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


def encode_texts(
    docs: DataFrame,
    model_path: str,
    *,
    round_trip: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Replace each row's text with `ids`, the token ids from the sentencepiece library, without BOS or EOS.

    Null or empty text produces no tokens. Every row is encoded, even if its document id is null or
    duplicated. Other columns are preserved unless their names collide with an output column.

    Args:
        round_trip: Also add `decoded`, as `decode_ids` would, without a second Python worker per task.

    Raises:
        ValueError: If the model has a piece that can cross a word boundary.
    """
    model = _LazySentencePieceModel(docs.sparkSession, model_path)
    if model.crosses_words:
        raise ValueError(
            f"{model_path} has pieces that span words, so words cannot be segmented one by one."
        )
    corpus = PartitionedCorpus(
        docs,
        id_column,
        text_column,
        block_bytes,
        prepare=model.normalise,
        zstd_level=_ZSTD_LEVEL,
    )

    def build_output_columns(
        ids: np.ndarray, counts: np.ndarray
    ) -> dict[str, pa.Array]:
        id_lists = to_list_array(ids.astype(np.int32), counts)
        return (
            {"ids": id_lists, "decoded": model.decode(id_lists)}
            if round_trip
            else {"ids": id_lists}
        )

    return encode_by_chunks(
        corpus,
        model,
        build_output_columns,
        "ids array<int>, decoded string" if round_trip else "ids array<int>",
    )


def decode_ids(df: DataFrame, model_path: str, *, ids_column: str = "ids") -> DataFrame:
    """Decode each row's token ids with the sentencepiece library, adding or replacing the `decoded` column.

    An empty list decodes to an empty string. The result is null if the list is null or has a null or unknown id.
    """
    model = _LazySentencePieceModel(df.sparkSession, model_path)

    def decode(ids: pa.Array) -> pa.Array:
        return model.decode(ids)

    return df.withColumn("decoded", arrow_udf(decode, "string")(column(ids_column)))


class _LazySentencePieceModel:
    """A SentencePiece model that each task loads on first use."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._proto = broadcast_vocabulary(spark, path)
        processor = SentencePieceProcessor(model_proto=self._proto.value)
        self._size = processor.vocab_size()
        pieces = processor.id_to_piece(list(range(self._size)))
        self.crosses_words = any(
            _SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in pieces
        )
        self.id_type = np.min_scalar_type(self._size - 1)

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._proto.value)

    @cached_property
    def _segmenter(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._proto.value + _NO_NORMALISATION)

    def normalise(self, text: bytes) -> bytes:
        """Apply the model's normalisation and replace each whitespace marker with a space."""
        return self._processor.normalize(text).replace(_SPACE_MARKER.encode(), b" ")

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split normalised texts into words with their leading spaces, and count the words per text."""
        data, text_offsets = flatten_bytes(texts)
        is_space = data == _SPACE
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return to_binary_array(data, word_offsets), np.diff(
            np.searchsorted(word_offsets, text_offsets)
        )

    def segment(self, chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize words and return the flattened token ids and the token count per word."""
        ids = self._segmenter.encode(chunks, num_threads=1)
        return np.fromiter(chain.from_iterable(ids), np.int64), np.fromiter(
            map(len, ids), np.int64
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids, returning null if the list is null or has a null or unknown id."""
        counts = id_lists.value_lengths().fill_null(0).to_numpy()
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        has_invalid_id = sum_lists((ids < 0) | (ids >= self._size), counts, bool)
        valid_mask = (
            id_lists.is_valid().to_numpy(zero_copy_only=False) & ~has_invalid_id
        )
        texts = [
            (
                (self._processor.decode(ids[start:end].tolist()) or "")
                if is_valid
                else None
            )
            for is_valid, (start, end) in zip(
                valid_mask, pairwise(lengths_to_offsets(counts))
            )
        ]
        return pa.array(texts, pa.string())

"""Tokenise a corpus by encoding each distinct text chunk only once.

A chunk is a span whose boundaries no token can cross, such as a word. Each block of documents emits
its distinct chunks, which are shuffled by hash and encoded once per corpus. The blocks then map the
token ids back to their chunk positions. The lookup table is never broadcast or collected.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from carelens.llm.arrays import flatten_bytes, lengths_to_offsets, to_binary_array
from carelens.llm.blocks import Block, PartitionedCorpus, Inbox, MessageBatch, Topic
from carelens.llm.words import hash_spans

MAX_VOCABULARY_BYTES = 2**26

_CHUNKS = Topic("chunks")
_IDS = Topic("ids")


class ChunkTokenizer(Protocol):
    """A tokenizer that encodes a text by concatenating the token ids of its chunks."""

    id_type: np.dtype

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all chunks in order and the chunk count per text."""

    def segment(self, chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return all token ids in order and the token count per chunk."""


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory` (default: the `TOKENIZER_DIR` environment variable)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return os.path.join(directory, name)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a vocabulary file's bytes so that executors do not need a local copy."""
    if os.path.getsize(path) > MAX_VOCABULARY_BYTES:
        raise ValueError(
            f"{path} is larger than the {MAX_VOCABULARY_BYTES} bytes allowed for a vocabulary."
        )
    return spark.sparkContext.broadcast(Path(path).read_bytes())


def encode_by_chunks(
    corpus: PartitionedCorpus,
    tokenizer: ChunkTokenizer,
    build_columns: Callable[[np.ndarray, np.ndarray], Mapping[str, pa.Array]],
    schema: str,
) -> DataFrame:
    """Tokenise every document. `build_columns` maps a block's token ids and per-document counts to `schema` columns."""
    table = corpus.answer(
        partial(_encode_distinct_chunks, tokenizer),
        corpus.ask(partial(_emit_chunks, tokenizer)),
    )
    return corpus.finish(
        lambda block, inbox: build_columns(
            *_assemble_token_ids(tokenizer, block, inbox)
        ),
        schema,
        table,
    )


def _emit_chunks(tokenizer: ChunkTokenizer, block: Block) -> Iterator[MessageBatch]:
    chunks = tokenizer.split(block.texts())[0].dictionary_encode().dictionary
    yield MessageBatch(_CHUNKS, block.address_of(_hashes(chunks)), payloads=chunks)


def _encode_distinct_chunks(
    tokenizer: ChunkTokenizer, inbox: Inbox
) -> Iterator[MessageBatch]:
    requests = inbox.read(_CHUNKS)
    chunks = requests.payloads.dictionary_encode()
    ids, counts = tokenizer.segment(chunks.dictionary.to_pylist())
    table = to_binary_array(ids.astype(tokenizer.id_type), lengths_to_offsets(counts))
    yield MessageBatch(_IDS, requests.peers, payloads=table.take(chunks.indices))


def _assemble_token_ids(
    tokenizer: ChunkTokenizer, block: Block, inbox: Inbox
) -> tuple[np.ndarray, np.ndarray]:
    chunks, counts = tokenizer.split(block.texts())
    chunks = chunks.dictionary_encode()
    table = block.answers_about(_hashes(chunks.dictionary), inbox.read(_IDS)).payloads
    data, offsets = flatten_bytes(table.take(chunks.indices))
    return (
        data.view(tokenizer.id_type),
        np.diff(offsets[lengths_to_offsets(counts)]) // tokenizer.id_type.itemsize,
    )


def _hashes(chunks: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(chunks)
    return hash_spans(data, offsets[:-1], offsets[1:])

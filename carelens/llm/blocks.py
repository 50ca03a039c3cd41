"""Message passing for corpus-wide lookups that shuffles the document text only once.

Documents are partitioned into blocks of a few megabytes by a hash of id and text, so duplicates spread
evenly. Each block sends requests for its distinct keys (`ask`). Requests are grouped by key hash and
processed (`answer`), and the responses are cogrouped with the requesting block. Each block sends a key
only once, even a hot key. Records for the same group are batched into one row to avoid a Spark row per word.

All steps are lazy and reuse the same shuffle of the texts. A block's content and order depend only on
the stored data, so Spark can recompute any step after losing an executor.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from carelens.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    run_start_mask,
    to_binary_array,
)
from carelens.llm.columns import column, columns_except, map_texts
from carelens.llm.repeated_rows import add_salted_row_hash
from carelens.session import shuffle_partitions

BLOCK_BYTES = 2**23

_MIN_BLOCK_BYTES = 2**18
_BYTES_PER_ROW = 64
_BLOCKS_PER_TASK = 16
_NULL_ID_SORT_KEY = 2**63 - 1
_MIN_COMPRESSION_BYTES = 2**9
_CONTENT_COLUMNS = ("records", "lengths", "payloads")
_ENVELOPE_ARROW_SCHEMA = pa.schema(
    {
        "address": pa.int64(),
        "sender": pa.int64(),
        "topic": pa.string(),
        "compressed": pa.bool_(),
    }
    | dict.fromkeys(_CONTENT_COLUMNS, pa.binary())
)
_ENVELOPE_SPARK_SCHEMA = from_arrow_schema(_ENVELOPE_ARROW_SCHEMA)


class Topic(NamedTuple):
    """A message type. Each message holds a fixed-width record of `dtype`, a variable-length payload, or both."""

    name: str
    dtype: np.dtype | None = None


class MessageBatch(NamedTuple):
    """Messages for one topic. `peers` holds destination addresses when sending and sender addresses when receiving."""

    topic: Topic
    peers: np.ndarray
    records: np.ndarray | None = None
    payloads: pa.Array | None = None


Step = Callable[..., Iterable[MessageBatch]]


class Inbox:
    """The messages received at one address."""

    def __init__(self, envelopes: pa.Table) -> None:
        self._parcels = envelopes

    def read(self, topic: Topic) -> MessageBatch:
        """Decode the messages for a topic, ordered by sender and then by send order."""
        envelopes = self._parcels.filter(pc.equal(self._parcels["topic"], topic.name))
        decompressed = _transcode_contents(
            envelopes.filter(envelopes["compressed"]),
            zstandard.ZstdDecompressor().decompress,
        )
        envelopes = pa.concat_tables(
            [envelopes.filter(pc.invert(envelopes["compressed"])), decompressed]
        ).sort_by("sender")
        length_bytes, length_offsets = flatten_bytes(envelopes["lengths"])
        payloads = to_binary_array(
            flatten_bytes(envelopes["payloads"])[0],
            lengths_to_offsets(length_bytes.view(np.uint32)),
        )
        records = None
        counts = np.diff(length_offsets) // 4
        if topic.dtype is not None:
            record_bytes, record_offsets = flatten_bytes(envelopes["records"])
            records = record_bytes.view(topic.dtype)
            counts = np.diff(record_offsets) // topic.dtype.itemsize
        return MessageBatch(
            topic, np.repeat(envelopes["sender"].to_numpy(), counts), records, payloads
        )


class Block:
    """The documents of one block in corpus order: sorted by id, nulls last.

    Attributes:
        address: The block's index, used to route messages to it.
        order: Each document's id, or the maximum int64 value if the id is null.
    """

    def __init__(self, rows: pa.Table, count: int) -> None:
        self.rows = rows.sort_by(
            [("corpus_order", "ascending"), ("packed", "ascending")]
        )
        self.address = rows["address"][0].as_py()
        self.order = self.rows["corpus_order"].to_numpy()
        self._count = count

    def texts(self) -> pa.Array:
        """Return the decompressed texts as UTF-8 bytes, preserving nulls."""
        decompress = zstandard.ZstdDecompressor().decompress
        return pa.array(
            [blob and decompress(blob) for blob in self.rows["packed"].to_pylist()],
            pa.large_binary(),
        )

    def address_of(self, hashes: np.ndarray) -> np.ndarray:
        """Map 64-bit key hashes to the addresses that handle their requests. The mapping is the same in every block."""
        return ((hashes >> 32) * self._count >> 32).astype(np.int64)

    def answers_about(
        self, hashes: np.ndarray, responses: MessageBatch
    ) -> MessageBatch:
        """Reorder responses to align with `hashes`. Assumes each address sent one response per key, in request order."""
        addresses = self.address_of(hashes)
        send_order = _stable_argsort(addresses)
        if not np.array_equal(addresses[send_order], responses.peers):
            raise RuntimeError(
                "The documents changed while they were being read; store them first."
            )
        inverse_order = np.empty_like(send_order)
        inverse_order[send_order] = np.arange(len(send_order))
        if responses.records is None:
            return MessageBatch(
                responses.topic,
                addresses,
                payloads=responses.payloads.take(inverse_order),
            )
        return MessageBatch(
            responses.topic, addresses, responses.records.take(inverse_order)
        )


class PartitionedCorpus:
    """A corpus hash-partitioned into blocks. The constructor scans the texts once to compute their total size."""

    def __init__(
        self,
        docs: DataFrame,
        id_column: str,
        text_column: str,
        block_bytes: int,
        prepare: Callable[[bytes], bytes] = bytes,
        zstd_level: int = 1,
    ) -> None:
        """`prepare` is applied once to each non-null text, before the shuffle."""
        self._zstd_level = zstd_level
        spark = docs.sparkSession
        self._others = docs.select(*map(column, columns_except(docs, [text_column])))
        df = docs.select(
            column(id_column).alias("id"),
            column(text_column).cast("string").alias("text"),
            struct(*map(column, self._others.columns)).alias("others"),
        ).withColumn("row_hash", xxhash64("id", "text"))
        row_bytes = coalesce(octet_length("text"), lit(0)) + _BYTES_PER_ROW
        df, total_bytes = add_salted_row_hash(df, row_bytes, limit=block_bytes // 2)
        min_parallel_blocks = min(
            2 * spark.sparkContext.defaultParallelism, total_bytes // _MIN_BLOCK_BYTES
        )
        self._count = max(math.ceil(total_bytes / block_bytes), min_parallel_blocks, 1)
        self._tasks = min(
            self._count, max(shuffle_partitions(spark), self._count // _BLOCKS_PER_TASK)
        )

        def compress_texts(texts: pa.Array) -> pa.Array:
            compress = zstandard.ZstdCompressor(zstd_level).compress
            return pa.array(
                [
                    None if raw is None else compress(prepare(raw))
                    for raw in texts.to_pylist()
                ],
                pa.binary(),
            )

        self._rows = df.select(
            pmod("row_hash", lit(self._count)).alias("address"),
            coalesce(col("id").cast("bigint"), lit(_NULL_ID_SORT_KEY)).alias(
                "corpus_order"
            ),
            map_texts(col("text"), compress_texts, "binary").alias("packed"),
            "others",
        ).repartition(self._tasks, "address")

    def ask(self, step: Step, *received: DataFrame) -> DataFrame:
        """Return the messages emitted by `step(block)` for each block, or by `step(block, inbox)` if given `received`."""
        num_blocks = self._count
        if not received:
            return self._send(lambda rows: step(Block(rows, num_blocks)), self._rows)
        incoming = reduce(DataFrame.union, received)
        return self._send(
            lambda rows, envelopes: step(Block(rows, num_blocks), Inbox(envelopes)),
            self._rows,
            incoming,
        )

    def answer(self, step: Step, *received: DataFrame) -> DataFrame:
        """Group one or two message DataFrames by address and return the messages `step(inbox)` emits for each group."""
        return self._send(
            lambda *envelopes: step(Inbox(pa.concat_tables(envelopes))), *received
        )

    def finish(
        self,
        step: Callable[[Block, Inbox], Mapping[str, pa.Array]],
        output_ddl: str,
        *received: DataFrame,
    ) -> DataFrame:
        """Return every column but the text, plus the `output_ddl` columns from `step`, replacing any of the same name."""
        num_blocks = self._count
        output_schema = StructType.fromDDL(output_ddl)
        schema = StructType([self._rows.schema["others"], *output_schema])
        arrow_schema = to_arrow_schema(schema)

        def finalize_block(rows: pa.Table, envelopes: pa.Table) -> pa.Table:
            if rows.num_rows == 0:
                return arrow_schema.empty_table()
            block = Block(rows, num_blocks)
            return pa.table(
                {"others": block.rows["others"], **step(block, Inbox(envelopes))}
            ).cast(arrow_schema)

        cogrouped = self._rows.groupBy("address").cogroup(
            reduce(DataFrame.union, received).groupBy("address")
        )
        passthrough_cols = [
            col("others")[name].alias(name)
            for name in columns_except(self._others, output_schema.names)
        ]
        return cogrouped.applyInArrow(finalize_block, schema).select(
            *passthrough_cols, *output_schema.names
        )

    def _send(
        self, step: Step, left: DataFrame, right: DataFrame | None = None
    ) -> DataFrame:
        zstd_level = self._zstd_level

        def process_group(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
            return _to_envelopes(key[0].as_py(), step(rows), zstd_level)

        def process_cogroup(
            key: tuple[pa.Scalar, ...], left_rows: pa.Table, right_rows: pa.Table
        ) -> pa.Table:
            return _to_envelopes(
                key[0].as_py(), step(left_rows, right_rows), zstd_level
            )

        if right is None:
            outgoing = left.groupBy("address").applyInArrow(
                process_group, _ENVELOPE_SPARK_SCHEMA
            )
        else:
            outgoing = (
                left.groupBy("address")
                .cogroup(right.groupBy("address"))
                .applyInArrow(process_cogroup, _ENVELOPE_SPARK_SCHEMA)
            )
        return outgoing.repartition(self._tasks, "address")


def _to_envelopes(
    sender: int, outgoing: Iterable[MessageBatch], zstd_level: int
) -> pa.Table:
    """Serialize messages into one row per topic and address, compressed if the rows are large enough to benefit."""
    tables = [_ENVELOPE_ARROW_SCHEMA.empty_table()]
    for topic, addresses, records, payloads in outgoing:
        order = _stable_argsort(addresses)
        addresses = addresses[order]
        group_starts = np.flatnonzero(run_start_mask(addresses))
        group_offsets = np.append(group_starts, len(order))
        content = dict.fromkeys(_CONTENT_COLUMNS, pa.repeat(b"", len(group_starts)))
        if records is not None:
            content["records"] = to_binary_array(records.take(order), group_offsets)
        if payloads is not None:
            data, offsets = flatten_bytes(payloads.take(order))
            content["lengths"] = to_binary_array(
                np.diff(offsets).astype(np.uint32), group_offsets
            )
            content["payloads"] = to_binary_array(data, offsets[group_offsets])
        should_compress = sum(
            array.nbytes for array in content.values()
        ) > _MIN_COMPRESSION_BYTES * len(group_starts)
        header = {"sender": sender, "topic": topic.name, "compressed": should_compress}
        header_cols = {
            name: pa.repeat(value, len(group_starts)) for name, value in header.items()
        }
        envelopes = pa.table(
            {"address": addresses[group_starts]} | header_cols | content
        ).cast(_ENVELOPE_ARROW_SCHEMA)
        tables.append(
            _transcode_contents(
                envelopes, zstandard.ZstdCompressor(zstd_level).compress
            )
            if should_compress
            else envelopes
        )
    return pa.concat_tables(tables)


def _transcode_contents(
    envelopes: pa.Table, convert: Callable[[bytes], bytes]
) -> pa.Table:
    contents = {
        name: [blob and convert(blob) for blob in envelopes[name].to_pylist()]
        for name in _CONTENT_COLUMNS
    }
    return pa.table(
        {name: contents.get(name, envelopes[name]) for name in envelopes.column_names},
        envelopes.schema,
    )


def _stable_argsort(addresses: np.ndarray) -> np.ndarray:
    """Return stable sort indices, downcasting the addresses first because NumPy radix-sorts small integer types."""
    return np.argsort(
        addresses.astype(np.min_scalar_type(addresses.max(initial=0))), kind="stable"
    )

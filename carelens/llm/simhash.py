"""Near-duplicate document detection using SimHash (Charikar, STOC 2002) and a vantage-point tree."""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat_ws, count, expr, struct, xxhash64

from carelens.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges
from carelens.llm.columns import column, columns_except, map_texts
from carelens.llm.vantage_tree import SHARD_SIZE, link_fingerprints
from carelens.llm.words import Words
from carelens.operators.components import find_connected_components
from carelens.operators.lookups import join_lookup
from carelens.operators.sizes import ensure_parallelism
from carelens.session import materialize

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash as a bigint, keeping the bits set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased, and a shingle is consecutive words joined by a space. Duplicate shingles
    count each time. Text shorter than `shingle_words` is one shingle. Null or wordless text hashes to 0.
    """
    return map_texts(text, partial(_compute_fingerprints, shingle_words), "bigint")


def group_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance `max_distance`.

    Returns one row per input row, with the text column replaced by:

    - `fingerprint`: see `simhash`;
    - `component_id`: the minimum id in the group, which is null only if all of its ids are null;
    - `component_fingerprint`: the minimum fingerprint in the group, which identifies it even without ids.

    Texts without words all have fingerprint 0 and fall into one group. Rows that share an id are separate
    documents. Other columns are preserved unless their names collide with an output column. Fingerprints
    are deduplicated before the search, and skewed ones are salted when the groups are joined back.
    """
    passthrough_columns = columns_except(
        docs, [text_column, "fingerprint", "component_id", "component_fingerprint"]
    )
    fingerprinted_df = materialize(
        ensure_parallelism(docs).select(
            column(id_column).alias("id"),
            simhash(column(text_column), shingle_words).alias("fingerprint"),
            struct(*map(column, passthrough_columns)).alias("others"),
        )
    )
    nodes_df = materialize(
        fingerprinted_df.groupBy("fingerprint").agg(
            F.min("id").alias("id"), count("*").alias("copies")
        )
    )
    edges_df = link_fingerprints(
        nodes_df.select("fingerprint"), max_distance, shard_size
    )
    components_df = find_connected_components(edges_df).withColumnRenamed(
        "node", "fingerprint"
    )
    duplicate_nodes_df = materialize(
        nodes_df.join(components_df, "fingerprint", "left")
        .where("copies > 1 OR component IS NOT NULL")
        .selectExpr(
            "fingerprint", "id", "coalesce(component, fingerprint) AS component"
        )
    )
    component_mins_df = duplicate_nodes_df.groupBy("component").agg(
        F.min("id").alias("least_id"), F.min("fingerprint").alias("least")
    )
    groups_df = materialize(
        join_lookup(
            duplicate_nodes_df.drop("id"),
            component_mins_df,
            "component",
            spread_by="fingerprint",
        )
    )
    return join_lookup(
        fingerprinted_df, groups_df, "fingerprint", "left", spread_by="id"
    ).select(
        "others.*",
        "fingerprint",
        coalesce("least_id", "id").alias("component_id"),
        coalesce("least", "fingerprint").alias("component_fingerprint"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, unchanged, from each group found by `group_near_duplicates`.

    The row with the minimum id is kept, with null ids ordered last. Ties between rows with the same
    id are broken by a hash of the text.
    """
    doc_id = column(id_column)
    text = column(text_column)
    row_key = concat_ws(":", xxhash64(text), doc_id)
    groups_df = group_near_duplicates(
        docs.select(
            doc_id.alias("doc_id"), text.alias("text"), row_key.alias("identity")
        ),
        shingle_words=shingle_words,
        max_distance=max_distance,
    )
    canonical_key = expr(
        "min_by(identity, struct(doc_id IS NULL, doc_id, identity)) AS identity"
    )
    canonical_keys_df = groups_df.groupBy("component_fingerprint").agg(canonical_key)
    keyed_df = docs.select(
        row_key.alias("identity"), struct(*map(column, docs.columns)).alias("row")
    )
    if not groups_df.groupBy("identity").count().where("count > 1").isEmpty():
        # Rows are deduplicated map-side before the shuffle, at the cost of sorting the texts in each task.
        keyed_df = keyed_df.dropDuplicates(["identity"])
    # Spark would push a semi join below the deduplication and shuffle the texts twice, so use an inner join.
    return keyed_df.join(canonical_keys_df, "identity").select("row.*")


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = Words(texts)
    offsets = lengths_to_offsets(words.ends - words.starts + 1)
    in_word = np.ones(offsets[-1], bool)
    in_word[offsets[1:] - 1] = False
    normalised = np.full(offsets[-1], ord(" "), np.uint8)
    normalised[in_word] = words.data[words.in_word]
    normalised = normalised.tobytes().lower()

    shingle_widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(words.counts > 0, words.counts - shingle_widths + 1, 0)
    doc_indices = parent_indices(shingle_counts)
    first_words = concat_ranges(lengths_to_offsets(words.counts)[:-1], shingle_counts)
    starts = offsets[first_words]
    ends = offsets[first_words + shingle_widths[doc_indices]] - 1
    hashes = np.empty(len(doc_indices), "<u8")
    for batch_start in range(0, len(doc_indices), _SHINGLE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _SHINGLE_BATCH_SIZE)
        shingles = [
            normalised[start:end]
            for start, end in zip(starts[batch].tolist(), ends[batch].tolist())
        ]
        hashes[batch] = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
        )

    # Deriving bit counts from per-byte histograms takes 8 passes over the hashes instead of 64.
    hash_bytes = hashes.view(np.uint8).reshape(-1, 8).T
    histograms = (
        np.bincount(256 * doc_indices + values, minlength=256 * len(texts))
        for values in hash_bytes
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ _BYTE_TO_BITS for histogram in histograms]
    )
    return pa.array(
        np.packbits(2 * bit_counts > shingle_counts[:, None], bitorder="little").view(
            "<i8"
        )
    )

"""Document fingerprints that ignore the order of paragraphs and can be updated without the text.

Each paragraph is hashed to a vector of 64 signed 16-bit numbers, and a fingerprint is the sum of
those vectors modulo 2^32, written in hex: an additive multiset hash (Bellare and Micciancio,
EUROCRYPT 1997). Adding or subtracting fingerprints inserts or deletes paragraphs. The vectors of
different paragraphs are nearly orthogonal, so two sums also show how much their texts share.

Accidental collisions are negligible, but the sum is not meant to resist forgery. Everything here is a
built-in column expression, so each row stands alone and no other column matters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    conv,
    greatest,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract_all,
    sha2,
    shiftleft,
    shiftright,
    split,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
    zip_with,
)

LANES = 64

_ENTRY_BITS = 16
_LANE_BITS = 32
_LANE_DIGITS = _LANE_BITS // 4


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text's paragraphs, which are its non-empty lines. Repeats count.

    A null text is taken as empty, and the fingerprint of both is all zeros.
    """
    paragraphs = array_remove(split(coalesce(text, lit("")), "\n"), "")
    digests = transform(paragraphs, lambda paragraph: unhex(sha2(paragraph, 256)))

    def add_vector(sums: Column, digest: Column) -> Column:
        return transform(
            sums,
            lambda total, lane: total
            + shiftright(xxhash64(lane, digest), 64 - _ENTRY_BITS),
        )

    return _to_hex(
        aggregate(digests, array_repeat(lit(0).cast("bigint"), LANES), add_vector)
    )


def insert_paragraphs(known: Column, text: Column) -> Column:
    """The fingerprint after the paragraphs of `text` are added anywhere. A null fingerprint stays null."""
    return _to_hex(
        zip_with(
            _to_lanes(known), _to_lanes(fingerprint(text)), lambda old, new: old + new
        )
    )


def delete_paragraphs(known: Column, text: Column) -> Column:
    """The fingerprint after one occurrence of each paragraph of `text` is taken out."""
    return _to_hex(
        zip_with(
            _to_lanes(known), _to_lanes(fingerprint(text)), lambda old, gone: old - gone
        )
    )


def fingerprint_similarity(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1, or null if either is null.

    It is exactly 1 for equal fingerprints. Otherwise it is the Tanimoto coefficient of the two sums,
    which estimates the shared paragraphs' part of all paragraphs with a standard error below 0.1.
    """
    products = zip_with(
        _to_lanes(a).cast("array<double>"),
        _to_lanes(b).cast("array<double>"),
        lambda x, y: array(x * y, x * x + y * y - x * y),
    )
    tanimoto = aggregate(
        products,
        array(lit(0.0), lit(0.0)),
        lambda sums, lane: array(sums[0] + lane[0], sums[1] + lane[1]),
        lambda sums: greatest(try_divide(sums[0], sums[1]), lit(0.0)),
    )
    return when(a == b, 1.0).when(a != b, tanimoto)


def _to_hex(lanes: Column) -> Column:
    digits = transform(
        lanes,
        lambda total: lpad(F.hex(pmod(total, lit(2**_LANE_BITS))), _LANE_DIGITS, "0"),
    )
    return lower(array_join(digits, ""))


def _to_lanes(hex_text: Column) -> Column:
    """The sums as the residues nearest to zero."""
    spare_bits = 64 - _LANE_BITS
    lanes = regexp_extract_all(hex_text, lit(f".{{{_LANE_DIGITS}}}"), 0)
    return transform(
        lanes,
        lambda digits: shiftright(
            shiftleft(conv(digits, 16, 10).cast("bigint"), spare_bits), spare_bits
        ),
    )

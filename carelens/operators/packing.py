"""Bit-pack columns to reduce shuffle size, as Spark uses eight bytes per column however small its values are."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.operators.sizes import fits_broadcast
from carelens.session import run_concurrently

_WORD_BITS = 64
_MAX_VALUE_RANGE = 2**62

# SQL templates per data type: (encode to an integer, decode back to the original type).
_CONVERSIONS = {
    "bigint": ("{}", "{}"),
    "int": ("{}", "CAST({} AS int)"),
    "boolean": ("CAST({} AS int)", "({} = 1)"),
    "date": ("unix_date({})", "date_from_unix_date(CAST({} AS int))"),
}


@dataclass(frozen=True)
class ColumnCodec:
    """Encodes a column's values as integers from `least` to `greatest`. Unsupported strings encode to null."""

    encode: Callable[[str], str]
    decode: Callable[[str], str]
    least: int
    greatest: int
    has_nulls: bool = True

    @property
    def bits(self) -> int:
        """Bit width needed for the value range, including a null sentinel if the column has nulls."""
        return max((self.greatest - self.least + self.has_nulls).bit_length(), 1)

    def to_bits(self, encoded_sql: str, offset: int) -> str:
        """Return SQL that shifts an encoded value to its bit offset in a word. Null is stored as all ones."""
        return f"shiftleft(coalesce({encoded_sql} - ({self.least}L), {2**self.bits - 1}L), {offset})"

    def holds(self, encoded_sql: str) -> str:
        """Return a SQL predicate checking that an encoded value is in range, or is null where nulls are allowed."""
        return f"coalesce({encoded_sql} >= {self.least}L AND {encoded_sql} <= {self.greatest}L, {self.has_nulls})"

    def from_bits(self, word: str, offset: int) -> str:
        """Return SQL that extracts and decodes the value at a bit offset in a word."""
        mask = f"{2**self.bits - 1}L"
        # A word is never null. The coalesce tells Spark so, which stops a later join recomputing it for a null check.
        bits_sql = f"(shiftrightunsigned(coalesce({word}, 0L), {offset}) & {mask})"
        decoded_sql = self.decode(f"({bits_sql} + ({self.least}L))")
        return (
            f"IF({bits_sql} = {mask}, NULL, {decoded_sql})"
            if self.has_nulls
            else decoded_sql
        )


@dataclass(frozen=True)
class UnpackSpec:
    """Metadata for unpacking rows: original columns, packed word columns, and SQL to decode each packed value."""

    columns: Sequence[str]
    words: Sequence[str]
    values: Mapping[str, str]

    def __call__(self, packed_df: DataFrame) -> DataFrame:
        """Restore the original columns, followed by any columns added since packing."""
        added_cols = [
            name
            for name in packed_df.columns
            if name not in (*self.words, *self.columns)
        ]
        return self.only(packed_df, *self.values).selectExpr(*self.columns, *added_cols)

    def only(self, packed_df: DataFrame, *col_names: str) -> DataFrame:
        """Unpack only the named columns, e.g. for a join or filter, keeping the packed words."""
        decoded_cols = {
            name: F.expr(self.values[name]) for name in col_names if name in self.values
        }
        return packed_df.withColumns(decoded_cols) if decoded_cols else packed_df


NOT_PACKED = UnpackSpec((), (), {})


class Packing:
    """Losslessly bit-packs a table's small-range columns into a few 64-bit words.

    A single lazy scan determines each column's bit width. A table that is small enough to broadcast
    does not justify the cost of that scan, and is left unpacked.
    """

    def __init__(
        self,
        table: DataFrame,
        *lookups: DataFrame,
        texts: Mapping[str, ColumnCodec] | None = None,
    ) -> None:
        """`lookups` supply the columns added by joins, and `texts` maps string columns to their codecs."""
        self._table = table
        self._lookups = lookups
        self._texts = dict(texts or {})

    def pack(self, rows: DataFrame, *exclude: str) -> tuple[DataFrame, UnpackSpec]:
        """Pack a DataFrame derived from the table, leaving the `exclude` columns unpacked.

        Pack once for a whole chain of joins: planning time multiplies with each packing step upstream of a join.
        """
        codecs = {
            name: self._codes[name]
            for name in rows.columns
            if name in self._codes and name not in exclude
        }
        if not codecs:
            return rows, NOT_PACKED
        layout = _assign_bit_offsets(codecs)
        passthrough = [name for name in rows.columns if name not in codecs]
        texts = [name for name in codecs if name in self._texts]

        def pack_word(word: str) -> str:
            in_range = " AND ".join(
                codecs[name].holds(f"_{name}") for name in layout[word]
            )
            word_sql = " | ".join(
                codecs[name].to_bits(f"_{name}", offset)
                for name, offset in layout[word].items()
            )
            return f"IF({in_range}, {word_sql}, raise_error('A table changed while it was read.'))"

        encoded_df = rows.selectExpr(
            "*", *(f"{codec.encode(name)} AS _{name}" for name, codec in codecs.items())
        )
        fallbacks = (f"IF(_{name} IS NULL, {name}, NULL) AS {name}" for name in texts)
        packed_df = encoded_df.selectExpr(
            *passthrough,
            *(f"{pack_word(word)} AS {word}" for word in layout),
            *fallbacks,
        )
        exprs = {
            name: codecs[name].from_bits(word, offset)
            for word in layout
            for name, offset in layout[word].items()
        }
        exprs |= {name: f"coalesce({name}, {exprs[name]})" for name in texts}
        return packed_df, UnpackSpec(rows.columns, list(layout), exprs)

    @cached_property
    def _codes(self) -> dict[str, ColumnCodec]:
        if fits_broadcast(self._table):
            return {}
        scans = (partial(_infer_codecs, rows) for rows in (self._table, *self._lookups))
        table_codecs, *lookup_codecs = run_concurrently(self._table.sparkSession, scans)
        nullable = {
            name: replace(codec, has_nulls=True)
            for codecs in lookup_codecs
            for name, codec in codecs.items()
        }
        return nullable | table_codecs | self._texts


def _infer_codecs(rows: DataFrame) -> dict[str, ColumnCodec]:
    """Infer a codec for each column with a supported data type and value range."""
    conversions = {
        name: _CONVERSIONS[dtype]
        for name, dtype in rows.dtypes
        if dtype in _CONVERSIONS
    }
    if not conversions:
        return {}
    int_exprs = (encode.format(name) for name, (encode, _) in conversions.items())
    stats = rows.selectExpr(
        *(
            f"struct(min({expr}), max({expr}), count({expr}) < count(*))"
            for expr in int_exprs
        )
    )
    codecs = {}
    for (name, (encode, decode)), (min_val, max_val, has_nulls) in zip(
        conversions.items(), stats.first(), strict=True
    ):
        if min_val is not None and max_val - min_val < _MAX_VALUE_RANGE:
            codecs[name] = ColumnCodec(
                encode.format, decode.format, min_val, max_val, has_nulls
            )
    return codecs


def _assign_bit_offsets(codecs: Mapping[str, ColumnCodec]) -> dict[str, dict[str, int]]:
    """Map each word to its columns and their bit offsets, placing the widest columns first."""
    layout, remaining = {}, sorted(codecs, key=lambda name: -codecs[name].bits)
    while remaining:
        offsets, used_bits = {}, 0
        for name in remaining:
            if used_bits + codecs[name].bits <= _WORD_BITS:
                offsets[name] = used_bits
                used_bits += codecs[name].bits
        layout[f"_word_{len(layout)}"] = offsets
        remaining = [name for name in remaining if name not in offsets]
    return layout

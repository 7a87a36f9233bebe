"""Joins between a large, skewed table and lookup tables with one row per key."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankloom.functions.literals import is_in_sql
from rankloom.settings import ResourceLimits

# Keys that exceed this fraction of the rows are salted. There are at most 1000 of them, regardless of data size.
_HOT_KEY_FRACTION = 0.001
_MAX_SALTS = 1024
_KEY_BYTES = 40

# Key bitmap sizing: bits allocated per key, and 64-bit words per bitmap row.
_BITS_PER_KEY, _BITMAP_WORDS = 32, 16


class LookupTable:
    """A table with a unique integer ``key``, whose other columns take ``value_bytes`` per row.

    ``count`` returns an upper bound on the row count. It is called at most once and defaults to ``table.count``.
    """

    def __init__(
        self,
        table: DataFrame,
        key: str,
        value_bytes: int = 8,
        count: Callable[[], int] | None = None,
    ):
        self.table = table
        self.key = key
        self.value_bytes = value_bytes
        self._count = count or table.count

    @cached_property
    def n_rows(self) -> int:
        return self._count()

    def keys(self) -> LookupTable:
        """Select only the key column, for a semi or anti join."""
        return LookupTable(
            self.table.select(self.key), self.key, 0, lambda: self.n_rows
        )

    def only(self, other: LookupTable) -> LookupTable:
        """Return the rows whose key is in ``other`` (semi join)."""
        return LookupTable(
            join_lookups(self.table, other.keys(), how="semi"),
            self.key,
            self.value_bytes,
            lambda: other.n_rows,
        )

    def without(self, other: LookupTable) -> LookupTable:
        """Return the rows whose key is not in ``other`` (anti join)."""
        return LookupTable(
            join_lookups(self.table, other.keys(), how="anti"),
            self.key,
            self.value_bytes,
            lambda: self.n_rows,
        )

    def renamed(self, key: str, *value_cols: str) -> LookupTable:
        return LookupTable(
            self.table.toDF(key, *value_cols),
            key,
            self.value_bytes,
            lambda: self.n_rows,
        )

    @cached_property
    def for_broadcast(self) -> DataFrame | None:
        """The table with a broadcast hint, or None if it exceeds the broadcast limit."""
        limit = ResourceLimits.of(self.table.sparkSession).broadcast_bytes
        return (
            F.broadcast(self.table)
            if self.n_rows * (_KEY_BYTES + self.value_bytes) <= limit
            else None
        )


def join_lookups(
    rows: DataFrame, *tables: LookupTable, how: str = "inner"
) -> DataFrame:
    """Join each lookup table to ``rows`` on its key; ``how`` is inner, left, semi or anti.

    Tables within the broadcast limit are broadcast, which avoids shuffling ``rows``. Larger tables use a
    salted shuffle join that spreads the rows of each hot key across many tasks.
    """
    large_lookups = [lookup for lookup in tables if lookup.for_broadcast is None]
    joined = rows
    # Run the shuffle joins first so that columns added by the broadcast joins aren't shuffled.
    if large_lookups:
        hot_keys_by_lookup = rows.freqItems(
            [lookup.key for lookup in large_lookups], _HOT_KEY_FRACTION
        ).first()
        for lookup, hot_keys in zip(large_lookups, hot_keys_by_lookup, strict=True):
            joined = _salted_join(joined, lookup, hot_keys, how)
    for lookup in tables:
        if lookup not in large_lookups:
            joined = joined.join(lookup.for_broadcast, lookup.key, how)
    return joined.select(list(dict.fromkeys(rows.columns + joined.columns)))


def split_by_keys(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches on all columns of ``keys``.

    Uses a broadcast bitmap of key hashes (a single-hash Bloom filter), so ``rows`` is not shuffled. The bitmap
    is capped at the broadcast limit; beyond that, the false positive rate increases.
    """
    row_bits = 64 * _BITMAP_WORDS
    row_bytes = _KEY_BYTES + 8 * _BITMAP_WORDS
    max_bitmap_rows = ResourceLimits.of(rows.sparkSession).broadcast_bytes // row_bytes
    n_bitmap_rows = max(
        1, min(keys.count() * _BITS_PER_KEY // row_bits, max_bitmap_rows)
    )
    bit_index = F.pmod(F.xxhash64(*keys.columns), F.lit(n_bitmap_rows * row_bits))
    position_cols = {
        "_row": F.floor(bit_index / row_bits),
        "_bit": (bit_index % row_bits).cast("int"),
    }
    word_exprs = (
        f"bit_or(if(_bit div 64 = {word}, shiftleft(1L, _bit % 64), 0L))"
        for word in range(_BITMAP_WORDS)
    )
    bitmap = (
        keys.withColumns(position_cols)
        .groupBy("_row")
        .agg(F.array(*map(F.expr, word_exprs)).alias("_words"))
    )
    with_bitmap = rows.withColumns(position_cols).join(
        F.broadcast(bitmap), "_row", "left"
    )
    may_match = F.expr("nvl(getbit(_words[int(_bit div 64)], _bit % 64), 0) = 1")
    return with_bitmap.filter(may_match).select(rows.columns), with_bitmap.filter(
        ~may_match
    ).select(rows.columns)


def _salted_join(
    rows: DataFrame, lookup: LookupTable, hot_keys: list, how: str
) -> DataFrame:
    n_salts = min(ResourceLimits.of(rows.sparkSession).shuffle_partitions, _MAX_SALTS)
    is_hot = F.expr(
        f"{lookup.key} IS NULL OR {is_in_sql(lookup.key, set(hot_keys) - {None})}"
    )
    # Salt by input partition so that exact duplicate rows are spread out too.
    salted = rows.withColumn(
        "_salt", F.when(is_hot, F.spark_partition_id() % n_salts).otherwise(0)
    )
    max_salt = F.when(is_hot, n_salts - 1).otherwise(0)
    replicated_lookup = lookup.table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), max_salt))
    )
    return salted.join(
        replicated_lookup.hint("merge"), [lookup.key, "_salt"], how
    ).drop("_salt")

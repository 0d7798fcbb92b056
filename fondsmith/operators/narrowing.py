"""Avoid shuffling a large table when a join matches only a small part of it.

The key set's size is estimated first. A small set is broadcast. For a large set, a Bloom filter of
bounded size is broadcast instead, and only the rows that pass it reach the exact join. Even those
are not shuffled if the table is bucketed by the join key, as a compacted snapshot is.
"""

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fondsmith.operators.staging import stage_with_metrics

BROADCAST_BYTES = 32 << 20

# Broadcast overhead for a key and a few numeric columns, excluding the key's own length.
_BYTES_PER_KEY = 48

# Each key sets a few bits in one 64-bit word of the Bloom filter.
_WORD_INDEX_BITS = 19
_BITS_PER_KEY = 3


def _bloom_word_and_mask(key: Column) -> tuple[Column, Column]:
    key_hash = F.xxhash64(key.cast("string"))
    positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in positions
    )
    word_index = F.shiftrightunsigned(key_hash, 64 - _WORD_INDEX_BITS)
    return word_index, reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)


@dataclass(frozen=True)
class KeySet:
    """Staged ``rows`` with methods to filter or join a table on their ``key`` column."""

    rows: DataFrame
    key: str
    is_small: bool
    figures: dict = field(default_factory=dict)

    @classmethod
    def of(cls, df: DataFrame, key: str | None = None, **metrics: Column) -> "KeySet":
        """Stage a DataFrame and estimate the size of its key column, by default the first.

        Additional aggregate ``metrics`` are computed in the same pass and stored in ``figures``.
        """
        key = key or df.columns[0]
        size_bytes = F.sum(F.octet_length(F.col(key).cast("string")) + _BYTES_PER_KEY)
        staged_df, metric_values = stage_with_metrics(df, size=size_bytes, **metrics)
        return cls(
            staged_df,
            key,
            (metric_values["size"] or 0) <= BROADCAST_BYTES,
            metric_values,
        )

    def union(self, other: "KeySet") -> "KeySet":
        """Return the union of both key sets without staging or measuring them again."""
        size_bytes = (self.figures["size"] or 0) + (other.figures["size"] or 0)
        keys = self.rows.select(self.key).union(other.rows.select(other.key))
        return KeySet(
            keys, self.key, size_bytes <= BROADCAST_BYTES, {"size": size_bytes}
        )

    def _joined(self, table: DataFrame, rows: DataFrame, how: str) -> DataFrame:
        rows = rows.filter(F.isnotnull(self.key))
        return table.join(F.broadcast(rows) if self.is_small else rows, self.key, how)

    def _sieved(self, table: DataFrame, how: str) -> DataFrame:
        """Join against the Bloom filter, which has no false negatives and few false positives."""
        word_index, mask = _bloom_word_and_mask(F.col(self.key))
        bloom_filter = self.rows.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
        might_contain = (F.col("_word") == word_index) & (
            F.col("_bits").bitwiseAND(mask) == mask
        )
        return table.join(F.broadcast(bloom_filter), might_contain, how)

    def narrow(self, table: DataFrame) -> DataFrame:
        """Return the rows of ``table`` whose key is in the set (semi-join)."""
        candidates = table if self.is_small else self._sieved(table, "left_semi")
        return self._joined(candidates, self.rows.select(self.key), "left_semi")

    def exclude(self, table: DataFrame) -> DataFrame:
        """Return the rows of ``table`` whose key is not in the set (anti-join)."""
        keys = self.rows.select(self.key)
        if self.is_small:
            return self._joined(table, keys, "left_anti")
        false_positives = self._joined(
            self._sieved(table, "left_semi"), keys, "left_anti"
        )
        return false_positives.unionByName(self._sieved(table, "left_anti"))

    def attach(self, table: DataFrame) -> DataFrame:
        """Inner-join ``table`` with the staged rows, which must have only a few small columns."""
        # Unlike the inner join, the semi-join is pushed down to each part of a snapshot.
        return self._joined(self.narrow(table), self.rows, "inner")


def filter_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose key is in the single-column DataFrame ``keys``."""
    return KeySet.of(keys).narrow(table)


def exclude_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose key is not in ``keys``."""
    return KeySet.of(keys).exclude(table)


def stage_with_key_filter(
    df: DataFrame, key: Column
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Stage a DataFrame and return it with a function that filters tables by its keys."""
    key_set = KeySet.of(df, df.select(key).columns[0])
    return key_set.rows, key_set.narrow

"""Map-side filtering of rows by key, using a Bloom filter.

A join against a large key set shuffles both sides in full, however few rows match. A :class:`Sieve` encodes the keys
in a Bloom filter, stored as a broadcast table of bounded size. It produces a few false positives, and more when over
capacity, but never false negatives. Null is treated as a regular key value.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Each key sets four bits in one 64-bit word. At four keys per word, the false positive rate is about 1 in 200.
_BITS_PER_KEY = 4
_KEYS_PER_WORD = 4
_MOST_WORDS = 1 << 20


def key_hash(key: Sequence[Column | str]) -> Column:
    """Return the key hash column used by the Bloom filter. The hash depends on the key's data types."""
    return xxhash64(*key).alias("_hash")


@dataclass(frozen=True)
class Sieve:
    """A Bloom filter on ``key``, sized for about ``size`` distinct values of :func:`key_hash`."""

    key: Sequence[str]
    hashes: DataFrame
    size: int

    @classmethod
    def of(
        cls, keys_df: DataFrame, key: Sequence[str], target_df: DataFrame
    ) -> "Sieve":
        """Build a filter from the keys in ``keys_df``, cast to the key data types of ``target_df``."""
        hashes_df = keys_df.select(
            key_hash(
                [col(name).try_cast(target_df.schema[name].dataType) for name in key]
            )
        )
        return cls(
            key, hashes_df, hashes_df.agg(approx_count_distinct("_hash")).first()[0]
        )

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus any false positives."""
        return self._join(df, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the exact complement of :meth:`candidates`."""
        return self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        word_index, mask = self._place(col("_hash"))
        bitmap_df = self.hashes.groupBy(word_index.alias("_word")).agg(
            bit_or(mask).alias("_bits")
        )
        word_index, mask = self._place(xxhash64(*self.key))
        return df.join(
            broadcast(bitmap_df),
            [col("_word") == word_index, col("_bits").bitwiseAND(mask) == mask],
            how,
        )

    def _place(self, hash_col: Column) -> tuple[Column, Column]:
        num_words = min(1 + self.size // _KEYS_PER_WORD, _MOST_WORDS)
        one = lit(1).cast("long")
        bit_positions = [
            shiftright(hash_col, 6 * i).bitwiseAND(63).cast("int")
            for i in range(_BITS_PER_KEY)
        ]
        mask = reduce(
            lambda acc, bit: acc.bitwiseOR(bit),
            [call_function("shiftleft", one, pos) for pos in bit_positions],
        )
        return pmod(shiftright(hash_col, 6 * _BITS_PER_KEY), lit(num_words)), mask


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key may be in ``keys_df``, or all rows if the keys exceed the Bloom filter's capacity."""
    bloom_filter = Sieve.of(keys_df, key, df)
    return (
        bloom_filter.candidates(df)
        if bloom_filter.size <= _KEYS_PER_WORD * _MOST_WORDS
        else df
    )

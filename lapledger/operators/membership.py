"""Pre-filter large rows by key with a Bloom filter, before any shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    expr,
    shiftright,
    xxhash64,
)

# The size is capped because the filter is broadcast. The false positive rate is about 1 in 200 at
# 16 million keys and rises as the filter fills. There are no false negatives.
FILTER_WORDS = 1 << 22


def _bloom_word_and_mask(key: Column, n_words: int) -> tuple[Column, Column]:
    """Return a key's word index in the filter and a mask of the four bits it sets in that word."""
    key_hash = xxhash64(key)
    bits = [
        call_function("shiftleft", expr("1L"), shiftright(key_hash, shift).cast("int"))
        for shift in (34, 40, 46, 52)
    ]
    return key_hash.bitwiseAND(n_words - 1), bits[0].bitwiseOR(bits[1]).bitwiseOR(
        bits[2]
    ).bitwiseOR(bits[3])


class BloomFilter:
    """A blocked Bloom filter over the ``key`` values in ``df``, stored as a DataFrame of non-zero 64-bit words.

    Probe keys must have the same type as ``key``. ``possible`` and ``absent`` split a DataFrame into disjoint parts.
    ``n_words`` must be a power of two and defaults to ``FILTER_WORDS``.
    """

    def __init__(self, df: DataFrame, key: Column, n_words: int | None = None):
        self._n_words = n_words or FILTER_WORDS
        word_index, mask = _bloom_word_and_mask(key, self._n_words)
        self._words = df.groupBy(word_index.alias("_filter_word")).agg(
            bit_or(mask).alias("_filter_bits")
        )

    def _probe(self, df: DataFrame, key: Column, join_type: str) -> DataFrame:
        word_index, mask = _bloom_word_and_mask(key, self._n_words)
        join_condition = (word_index == col("_filter_word")) & (
            mask.bitwiseAND(bitwise_not("_filter_bits")) == 0
        )
        return df.join(broadcast(self._words), join_condition, join_type)

    def possible(self, df: DataFrame, key: Column) -> DataFrame:
        """Return rows whose key may be in the filter, including false positives."""
        return self._probe(df, key, "left_semi")

    def absent(self, df: DataFrame, key: Column) -> DataFrame:
        """Return rows whose key is definitely not in the filter."""
        return self._probe(df, key, "left_anti")

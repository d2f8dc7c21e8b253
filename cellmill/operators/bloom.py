"""A blocked Bloom filter, stored as a small table, to prefilter a large input before a shuffle.

Each 64-bit hash sets three bits in one word (Putze, Sanders and Singler, 2007). The number of words
is fixed up front, so adding keys raises the false positive rate but never the size of the filter.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
)

# Offsets within a hash of the three bit indexes and the word index.
_BIT_SHIFTS = (0, 6, 12)
_WORD_SHIFT = 18


def build_bloom_filter(keys: DataFrame, key_hash: Column, num_words: int) -> DataFrame:
    """Build a table of the ``bits`` of each non-empty ``word``, with at most ``num_words`` rows."""
    return keys.groupBy(_word_index(key_hash, num_words).alias("word")).agg(
        bit_or(_bit_mask(key_hash)).alias("bits")
    )


def apply_bloom_filter(
    df: DataFrame, keys: DataFrame, key_hash: Column, num_words: int
) -> DataFrame:
    """Keep rows whose hash occurs in ``keys``, plus false positives, without shuffling ``df``."""
    return divide(df, keys, key_hash, num_words)[0]


def divide(
    df: DataFrame, keys: DataFrame, key_hash: Column, num_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose hash may be in ``keys`` and rows whose hash definitely is not."""
    bloom_filter = build_bloom_filter(keys, key_hash, num_words).toDF("_word", "_bits")
    mask = _bit_mask(key_hash)
    might_contain = (col("_word") == _word_index(key_hash, num_words)) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    bloom_filter = broadcast(bloom_filter)
    return df.join(bloom_filter, might_contain, "left_semi"), df.join(
        bloom_filter, might_contain, "left_anti"
    )


def build_bloom_probe(
    keys: DataFrame, key_hash: Column, num_words: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a probe for Python workers that returns the indexes of hashes that may match a key."""
    bloom_filter = build_bloom_filter(keys, key_hash, num_words).toArrow()
    bits = np.zeros(num_words, np.int64)
    bits[bloom_filter["word"].to_numpy()] = bloom_filter["bits"].to_numpy()
    broadcast_bits = keys.sparkSession.sparkContext.broadcast(bits)

    def probe(hashes: np.ndarray) -> np.ndarray:
        filter_words = broadcast_bits.value[(hashes >> _WORD_SHIFT) % num_words]
        indexes = np.arange(len(hashes))
        for shift in _BIT_SHIFTS:
            hits = np.flatnonzero((filter_words >> ((hashes >> shift) & 63)) & 1)
            indexes = indexes[hits]
            hashes = hashes[hits]
            filter_words = filter_words[hits]
        return indexes

    return probe


def _word_index(key_hash: Column, num_words: int) -> Column:
    return pmod(shiftright(key_hash, _WORD_SHIFT), lit(num_words))


def _bit_mask(key_hash: Column) -> Column:
    mask = lit(0).cast("bigint")
    for shift in _BIT_SHIFTS:
        bit_index = shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("bigint"), bit_index)
        )
    return mask

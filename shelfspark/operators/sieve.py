"""Bloom filtering to drop a large table's non-matching rows before a join shuffles them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from shelfspark.frames import fits_broadcast

_KEYS_PER_WORD = 6
_BITS_PER_KEY = 5
# Caps the broadcast size regardless of the number of keys. A fuller filter only raises the false positive rate.
_MOST_WORDS = 1 << 20


def bloom_prefilter(probe_df: DataFrame, build_df: DataFrame, *keys: str) -> DataFrame:
    """Keep the rows of ``probe_df`` that match ``build_df`` on ``keys``, plus false positives that the join drops.

    Uses a blocked Bloom filter in which each key sets several bits of one 64-bit word. ``build_df`` is read twice. If
    ``probe_df`` is small enough to broadcast, it isn't shuffled anyway and is returned unfiltered.
    """
    if fits_broadcast(probe_df):
        return probe_df
    num_words = min(build_df.count() // _KEYS_PER_WORD + 1, _MOST_WORDS)
    key_hash = xxhash64(*(col(key).cast("string") for key in keys))
    word_index = pmod(shiftright(key_hash, 6 * _BITS_PER_KEY), lit(num_words))
    bit_positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bit_masks = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    key_mask = reduce(lambda left, right: left.bitwiseOR(right), bit_masks)
    bloom_filter = build_df.groupBy(word_index.alias("_word")).agg(
        bit_or(key_mask).alias("_bits")
    )
    might_contain = (col("_word") == word_index) & (
        key_mask.bitwiseAND(bitwise_not("_bits")) == 0
    )
    return probe_df.join(broadcast(bloom_filter), might_contain, "left_semi")

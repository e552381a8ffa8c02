"""Bloom filtering to find unmatched rows without shuffling them when the key set is too large to broadcast.

The keys are hashed into a blocked Bloom filter: a table of 64-bit words where each key sets a few bits in one word.
The filter size is capped, so additional keys only pass more false positives on to the exact comparison.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlot.functions.sales import row_hash
from starlot.storage.scratch import materialize

# The false positive rate is about 1 in 200 until the filter reaches its maximum size.
KEYS_PER_WORD, BITS_PER_KEY = 4, 4
MOST_WORDS = 1_000_000

# Number of hash bits needed to index one bit in a 64-bit word.
_BIT_INDEX_BITS = 6


def split_by_bloom_filter(
    rows: DataFrame, other: DataFrame, on: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose key may be in ``other`` and those whose key is definitely absent.

    Matching is null-safe. The key columns must have the same types on both sides. Each output scans ``rows``
    separately.
    """
    num_words = min(other.count() // KEYS_PER_WORD + 1, MOST_WORDS)
    word_index, mask = _word_and_mask(F.col("_hash"), num_words)
    key_hashes = other.select(row_hash(on).alias("_hash"))
    bloom_filter = materialize(
        key_hashes.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    probed = rows.withColumn("_hash", row_hash(on)).join(
        F.broadcast(bloom_filter), word_index == F.col("_word"), "left"
    )
    might_match = F.coalesce("_bits", F.lit(0)).bitwiseAND(mask) == mask
    return probed.filter(might_match).select(rows.columns), probed.filter(
        ~might_match
    ).select(rows.columns)


def _word_and_mask(key_hash: Column, num_words: int) -> tuple[Column, Column]:
    positions = (
        F.shiftright(key_hash, _BIT_INDEX_BITS * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    )
    word_index = (
        F.shiftrightunsigned(key_hash, _BIT_INDEX_BITS * BITS_PER_KEY) % num_words
    )
    return word_index, reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)

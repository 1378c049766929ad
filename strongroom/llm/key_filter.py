"""Pre-filter rows by join key, without a shuffle, when the other table is too large to broadcast.

The table's keys are added to a blocked Bloom filter (Putze, Sanders and Singler, WEA 2007), where
each key sets a few bits of one 64-bit word. The filter is stored as a table with one row per word.
The number of words is capped, so the filter can always be broadcast.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.session import materialize
from strongroom.settings import IntSetting

# Maximum number of 64-bit words in the filter, regardless of the key count.
FILTER_WORDS = IntSetting("spark.strongroom.llm.filterWords", 2_000_000)

BITS_PER_KEY = 5

# The false positive rate is about 0.5% at the target load and 20% at the maximum load.
KEYS_PER_WORD = 4
MAX_KEYS_PER_WORD = 16


def can_use_bloom_filter(spark: SparkSession, key_count: int) -> bool:
    """Return whether a filter holding ``key_count`` keys would still reject most absent keys."""
    return key_count <= MAX_KEYS_PER_WORD * FILTER_WORDS.get(spark)


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, key_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match one of the keys and rows that definitely do not.

    ``keys`` must have one column, with the same name and type as in ``df``. ``key_count`` only sizes
    the filter: a wrong value can add false positives but never false negatives. If it exceeds the
    filter's capacity, all rows pass. Null is treated as an ordinary key.
    """
    if not can_use_bloom_filter(keys.sparkSession, key_count):
        return df, df.limit(0)
    (key_col,) = keys.columns
    n_words = max(
        min(ceil(key_count / KEYS_PER_WORD), FILTER_WORDS.get(keys.sparkSession)), 1
    )
    word_idx = F.pmod(F.xxhash64(key_col), F.lit(n_words))
    key_mask = _key_bit_mask(key_col)
    bloom_filter = materialize(
        keys.groupBy(word_idx.alias("_word")).agg(F.bit_or(key_mask).alias("_bits"))
    )
    # A semi join would be pushed below the key's projection and recompute the key for each bit.
    probed = df.join(F.broadcast(bloom_filter), word_idx == F.col("_word"), "left")
    may_match = F.col("_bits").bitwiseAND(key_mask).eqNullSafe(key_mask)
    return probed.filter(may_match).drop(*bloom_filter.columns), probed.filter(
        ~may_match
    ).drop(*bloom_filter.columns)


def _key_bit_mask(key_col: str) -> Column:
    """Return the key's mask within its word. Each bit position uses six bits of a second hash."""
    one = F.lit(1).cast("bigint")
    positions = (
        F.shiftright(F.hash(key_col), 6 * i).bitwiseAND(63) for i in range(BITS_PER_KEY)
    )
    bits = (F.call_function("shiftleft", one, position) for position in positions)
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)

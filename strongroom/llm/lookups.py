"""Join a corpus with a lookup table of any size, even when the join key is heavily skewed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.llm.key_filter import can_use_bloom_filter, split_by_bloom_filter
from strongroom.operators.skew import HotKeys, find_hot_keys, salted_join
from strongroom.session import materialize
from strongroom.settings import IntSetting

# Broadcast lookup tables with at most this many entries, assuming a few dozen bytes per entry.
BROADCAST_ENTRIES = IntSetting("spark.strongroom.llm.broadcastEntries", 500_000)

# Documents are much larger than other rows, so their hot key threshold is much lower.
HOT_KEY_DOCUMENTS = IntSetting("spark.strongroom.llm.hotKeyDocuments", 500)


def find_common_keys(df: DataFrame, key: str) -> HotKeys:
    """Return the hot keys, which have too many documents for one task, with their counts."""
    return find_hot_keys(df, key, HOT_KEY_DOCUMENTS.get(df.sparkSession))


def skew_join(df: DataFrame, lookup: DataFrame, key: str, how: str) -> DataFrame:
    """Perform an inner or left join, salting hot keys to spread their rows across tasks."""
    return salted_join(df, lookup, key, how, find_common_keys(df, key))


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: str, how: str, n_entries: int
) -> DataFrame:
    """Perform an inner or left join with a lookup table known to have at most ``n_entries``.

    A small lookup table is broadcast to avoid shuffling ``df``. A large one uses a shuffle join
    with salted hot keys.
    """
    if n_entries <= BROADCAST_ENTRIES.get(df.sparkSession):
        return df.join(F.broadcast(lookup), key, how)
    return skew_join(df, lookup, key, how)


def join_sparse_lookup(
    df: DataFrame, lookup: DataFrame, key: str, how: str, n_entries: int
) -> DataFrame:
    """Join like :func:`join_lookup`, optimised for the case where few rows have a match.

    For a large lookup table, a Bloom filter on its keys prefilters ``df`` so that only candidate
    rows are shuffled. They are materialized so that hot key detection does not recompute ``df``.
    """
    spark = df.sparkSession
    if n_entries <= BROADCAST_ENTRIES.get(spark) or not can_use_bloom_filter(
        spark, n_entries
    ):
        return join_lookup(df, lookup, key, how, n_entries)
    candidates, unmatched = split_by_bloom_filter(df, lookup.select(key), n_entries)
    joined = skew_join(materialize(candidates), lookup, key, how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how == "left"
        else joined
    )

"""Detect hot keys and mitigate data skew in joins by salting."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from math import ceil
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom import settings

HotKeys = Mapping[Any, int]

MAX_HOT_KEYS = 10_000
HASH_BUCKETS = 8_192

# Salts are hash-partitioned across tasks, so several per task are needed to balance the load.
SALTS_PER_TASK = 4

# Fingerprints per 64-bit Bloom filter word, giving a false positive rate of about 1%.
FINGERPRINTS_PER_WORD = 4


def find_hot_keys(df: DataFrame, key: str, threshold: int | None = None) -> HotKeys:
    """Return the row counts of skewed non-null keys with more than ``threshold`` rows.

    Rows are first counted per hash bucket, which shuffles very little, and then per key only in
    buckets above twice the mean size. Any key missed this way has at most 1/4000 of the rows, and
    callers treat it as a regular key.
    """
    if threshold is None:
        threshold = settings.HOT_KEY_ROWS.get(df.sparkSession)
    keys_df = df.filter(F.isnotnull(key)).select(
        key, F.pmod(F.hash(key), HASH_BUCKETS).alias("_cell")
    )
    bucket_sizes = find_largest_keys(keys_df, "_cell", threshold)
    mean_size = sum(bucket_sizes.values()) / HASH_BUCKETS
    hot_buckets = [
        bucket for bucket, size in bucket_sizes.items() if size > 2 * mean_size
    ]
    return (
        find_largest_keys(keys_df.filter(is_hot("_cell", hot_buckets)), key, threshold)
        if hot_buckets
        else {}
    )


def find_largest_keys(df: DataFrame, key: str, threshold: int) -> HotKeys:
    """Return the row counts of non-null keys with more than ``threshold`` rows.

    Only the top ``MAX_HOT_KEYS`` are returned, which bounds the size of anything derived from them.
    """
    counts_df = (
        df.filter(F.isnotnull(key)).groupBy(key).agg(F.expr("count(*) AS _rows"))
    )
    largest_df = (
        counts_df.filter(f"_rows > {threshold}")
        .orderBy(F.desc("_rows"))
        .limit(MAX_HOT_KEYS)
    )
    return dict(largest_df.collect())


def is_hot(key: str, hot: Collection[Any]) -> Column:
    """Return a predicate for whether a non-null key is hot. It can be pushed down to the scan."""
    return F.col(key).isin(list(hot))


def deterministic_salt(df: DataFrame) -> Column:
    """Return a salt that is stable across task retries and spreads rows, even duplicates, evenly."""
    return F.hash(F.spark_partition_id(), *df.columns)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str,
    hot: HotKeys | None = None,
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Inner- or left-join ``df`` to a lookup table of any size that has few rows per key.

    Hot keys are salted across many tasks, and their lookup rows are replicated for each salt. A
    fixed number of salts is allocated in proportion to row count, which bounds the replication.
    If ``hot`` is not provided, detecting the hot keys requires an extra scan of ``df``.
    """
    hot = find_hot_keys(df, key) if hot is None else hot
    if not hot:
        return df.join(lookup_df, [key, *also_on], how)
    rows_per_salt = sum(hot.values()) / (SALTS_PER_TASK * get_shuffle_partitions(df))
    salt_counts = [ceil(size / rows_per_salt) for size in hot.values()]
    salt_count_by_key = F.map_from_arrays(F.lit(list(hot)), F.lit(salt_counts))
    num_salts = F.when(
        is_hot(key, hot), F.element_at(salt_count_by_key, F.col(key))
    ).otherwise(1)
    salted_df = df.withColumn("_salt", F.pmod(deterministic_salt(df), num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [key, *also_on, "_salt"], how).drop("_salt")


def salted_join_on(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Apply :func:`salted_join` on a composite join key that may be skewed."""
    df, lookup_df = (
        side.withColumn("_keys", F.xxhash64(*keys)) for side in (df, lookup_df)
    )
    return salted_join(df, lookup_df, "_keys", how, also_on=keys).drop("_keys")


def split_by_ids(
    df: DataFrame, ids_df: DataFrame, num_ids: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those matching one of the ``num_ids`` distinct ids and the rest.

    Small id sets are broadcast to avoid shuffling ``df``.
    """
    (key,) = ids_df.columns
    if num_ids <= settings.BROADCAST_KEYS.get(df.sparkSession):
        splits = (df.join(F.broadcast(ids_df), key, how) for how in ("semi", "anti"))
    else:
        hot = find_hot_keys(df, key)
        splits = (salted_join(df, ids_df, key, how, hot) for how in ("semi", "anti"))
    return tuple(split_df.select(*df.columns) for split_df in splits)


def split_by_bloom_filter(
    df: DataFrame, fingerprint: Column, targets_df: DataFrame, num_targets: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that may match a target 64-bit fingerprint and those that cannot.

    ``df`` is not shuffled, and rows with equal fingerprints land in the same split. Only a Bloom
    filter of bounded size is broadcast, so the false positive rate rises as the filter saturates.
    """
    if not num_targets:
        return df.limit(0), df
    max_words = max(settings.BROADCAST_KEYS.get(df.sparkSession) // 2, 1)
    num_words = min(ceil(num_targets / FINGERPRINTS_PER_WORD), max_words)
    word_index = F.expr(f"pmod(_print, {num_words})")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int((_print >> {offset}) & 63))" for offset in (40, 46, 52)
        )
    )
    bloom_df = (
        targets_df.toDF("_print")
        .groupBy(word_index.alias("_word"))
        .agg(F.bit_or(bitmask).alias("_bits"))
    )
    fingerprinted_df = df.withColumn("_print", fingerprint)
    joined_df = fingerprinted_df.join(
        F.broadcast(bloom_df), word_index == F.col("_word"), "left"
    )
    might_match = F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return tuple(
        joined_df.filter(condition).select(*df.columns)
        for condition in (might_match, ~might_match)
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

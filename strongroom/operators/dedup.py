"""Deduplicate rows by key.

All operators use aggregations, so each task partially aggregates its rows before the shuffle
and a hot key costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.operators.skew import split_by_bloom_filter
from strongroom.session import materialize


def greatest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    measures: Sequence[Column] = (),
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key, with nulls lowest.

    The remaining columns break ties, so the result is deterministic across task retries.
    ``measures`` are additional aggregates computed over all rows of the key.
    """
    return _select_per_key(df, keys, order_by, measures, F.max)


def least_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    measures: Sequence[Column] = (),
) -> DataFrame:
    """Like :func:`greatest_per_key`, but return the least row, e.g. the earliest load."""
    return _select_per_key(df, keys, order_by, measures, F.min)


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose key may be duplicated and those whose key is definitely unique.

    This scans the input eagerly and shuffles only an 8-byte fingerprint of each key.
    """
    fingerprint = F.xxhash64(*keys)
    counts_df = df.groupBy(fingerprint.alias("fingerprint")).count()
    duplicates_df = materialize(counts_df.filter("count > 1").select("fingerprint"))
    return split_by_bloom_filter(df, fingerprint, duplicates_df, duplicates_df.count())


def _select_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Sequence[Column],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    value_cols = [
        name for name in dict.fromkeys([*order_by, *df.columns]) if name not in keys
    ]
    aggregated_df = df.groupBy(*keys).agg(
        agg_func(F.struct(*value_cols)).alias("_row"), *measures
    )
    flattened_cols = [name if name in keys else f"_row.{name}" for name in df.columns]
    return aggregated_df.select(
        *flattened_cols, *aggregated_df.columns[len(keys) + 1 :]
    )

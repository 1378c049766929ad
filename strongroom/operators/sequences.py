"""Ordered per-key window operations that tolerate heavy data skew.

A window partitioned by key sorts all of a key's rows in one task. To avoid this, hot keys are
range-partitioned into slices, and the window runs within each slice. Cross-slice state (the
previous value, the running version count) is computed from one summary row per slice and joined
back. Every other key forms a single slice.

Keys must not be null. ``hot`` comes from :func:`strongroom.operators.skew.find_hot_keys`; it
affects the query plan but never the result.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strongroom.operators.frames import union_all
from strongroom.operators.skew import is_hot, deterministic_salt
from strongroom.session import materialize

_SLICE = "_slice"
_UNSLICED = -1


def build_versions(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    value_col: str,
    time_col: str,
    hot: Collection[Any] = (),
    initial_col: str | None = None,
) -> DataFrame:
    """Keep the rows whose ``value_col`` differs from the previous row: A, A, B, A gives A, B, A.

    Adds ``version``, starting at 1 per key, and ``valid_to``, the time of the key's next version.
    ``value_col`` and ``time_col`` must be non-null, and rows that tie on ``order_by`` must be
    exact duplicates. ``initial_col`` holds the key's value before its first row, or null if none.
    """
    slice_window = Window.partitionBy(key, _SLICE).orderBy(*order_by)
    key_window = Window.partitionBy(key).orderBy(_SLICE)
    preceding_slices = key_window.rowsBetween(Window.unboundedPreceding, -1)
    sort_key = F.struct(*order_by)

    sliced_df = _add_cross_slice_columns(
        _slice_hot_keys(df, key, order_by, hot),
        key,
        hot,
        _value_before=F.lag(F.max_by(value_col, sort_key)).over(key_window),
    )
    previous_value = F.coalesce(
        F.lag(value_col).over(slice_window), "_value_before", initial_col or F.lit(None)
    )
    changes_df = _add_cross_slice_columns(
        sliced_df.withColumn("_previous", previous_value).filter(
            f"{value_col} IS DISTINCT FROM _previous"
        ),
        key,
        hot,
        _versions_before=F.sum(F.count("*")).over(preceding_slices),
        _time_after=F.lead(F.min_by(time_col, sort_key)).over(key_window),
    )
    version = F.row_number().over(slice_window) + F.zeroifnull("_versions_before")
    return changes_df.select(
        *df.columns,
        version.cast("long").alias("version"),
        F.coalesce(F.lead(time_col).over(slice_window), "_time_after").alias(
            "valid_to"
        ),
    )


def as_of_join(
    events_df: DataFrame,
    states_df: DataFrame,
    key: str,
    event_time_col: str,
    state_order_by: Sequence[str],
    hot: Collection[Any] = (),
) -> DataFrame:
    """Left-join each event to its key's latest state at or before the event time.

    ``state_order_by`` starts with the state's time column; the rest break ties. Both sides are
    unioned and sorted, so the cost scales with the sum of their sizes rather than with the
    product, as it would in a range join.
    """
    state_cols = [
        c for c in dict.fromkeys([*state_order_by, *states_df.columns]) if c != key
    ]
    combined_df = union_all(
        [
            states_df.select(
                key,
                F.col(state_order_by[0]).alias(event_time_col),
                F.lit(False).alias("_is_event"),
                F.struct(*state_cols).alias("_state"),
            ),
            events_df.withColumn("_is_event", F.lit(True)),
        ],
        fill=True,
    )
    order_by = [event_time_col, "_is_event", "_state"]
    preceding_slices = (
        Window.partitionBy(key)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sliced_df = _add_cross_slice_columns(
        _slice_hot_keys(combined_df, key, order_by, hot),
        key,
        hot,
        _state_before=F.max(F.max("_state")).over(preceding_slices),
    )
    slice_window = Window.partitionBy(key, _SLICE).orderBy(*order_by)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    latest_state = F.coalesce(
        F.last("_state", ignorenulls=True).over(running_window), "_state_before"
    )
    return (
        sliced_df.withColumn("_known", latest_state)
        .filter("_is_event")
        .select(*events_df.columns, "_known.*")
    )


def _slice_hot_keys(
    df: DataFrame, key: str, order_by: Sequence[str], hot: Collection[Any]
) -> DataFrame:
    """Range-partition each hot key into slices whose ids are non-decreasing in sort order."""
    unsliced_df = df.withColumn(_SLICE, F.lit(_UNSLICED))
    if not hot:
        return unsliced_df
    # Salting the range key lets even ties and duplicate rows span several slices.
    salted_df = df.filter(is_hot(key, hot)).withColumn(
        "_scatter", deterministic_salt(df)
    )
    repartitioned_df = salted_df.repartitionByRange(key, *order_by, "_scatter").drop(
        "_scatter"
    )
    # Range boundaries vary between evaluations, so materialize to keep the slice ids stable.
    sliced_df = materialize(repartitioned_df.withColumn(_SLICE, F.spark_partition_id()))
    return unsliced_df.filter(~is_hot(key, hot)).unionByName(sliced_df)


def _add_cross_slice_columns(
    df: DataFrame, key: str, hot: Collection[Any], **columns: Column
) -> DataFrame:
    """Add columns computed by window functions over each key's per-slice aggregates."""
    if not hot:
        return df.withColumns(dict.fromkeys(columns, F.lit(None)))
    summaries_df = (
        df.filter(F.col(_SLICE) != _UNSLICED)
        .groupBy(key, _SLICE)
        .agg(*(column.alias(name) for name, column in columns.items()))
    )
    # Safe to broadcast: slices are ranges, so the summary row count is at most the number of
    # hot keys plus the number of shuffle partitions.
    return df.join(F.broadcast(summaries_df), [key, _SLICE], "left")

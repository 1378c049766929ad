"""Merge loads into stored tables at a cost that scales with the load size, not the table size.

Every function here is idempotent: it can be rerun with the same load after a complete or
interrupted run. This makes batch reruns and replayed micro-batches safe.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from math import ceil, log2
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from strongroom import settings
from strongroom.operators.digests import DerivedColumns, repartition_by_bucket
from strongroom.operators.frames import estimate_size_bytes
from strongroom.operators.skew import get_shuffle_partitions, split_by_ids
from strongroom.session import materialize
from strongroom.sinks.catalog import PARTITION
from strongroom.sinks.tables import TableStore

MIN_BUCKETS, MAX_BUCKETS = 4, 2**16
MIN_PARTITIONS, MAX_PARTITIONS = 8, 4096
MIN_IDS_PER_PARTITION = 256

# Rebucket a table once it needs this many times its current bucket count.
BUCKET_GROWTH_FACTOR = 8

# Every merge adds a file to each affected partition. Compact them above this threshold.
FILES_PER_PARTITION = 32

# Compact this many batches into one partition, then this many of those partitions, and so on.
BATCHES_PER_FOLD = 32


def read_pruned_by_keys(
    tables: TableStore, name: str, incoming_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a superset of the table's rows whose keys occur in ``incoming_df``.

    Large tables are pruned during the scan. Numeric keys increase over time, so filtering on the
    incoming key range skips most files from earlier loads. If the incoming row count is small, its
    key hashes are also broadcast, leaving very few existing rows to join.
    """
    spark = tables.spark
    existing_df = tables.read_for_join(name)
    first_key = keys[0]
    if not tables.is_larger(name, settings.LARGE_TABLE_BYTES.get(spark)):
        return existing_df
    bounds = (
        [F.min(first_key), F.max(first_key)]
        if _is_integral(incoming_df, first_key)
        else []
    )
    incoming_count, *key_range = incoming_df.agg(F.count("*"), *bounds).first()
    if key_range:
        existing_df = existing_df.filter(F.col(first_key).between(*key_range))
    if incoming_count > settings.BROADCAST_KEYS.get(spark):
        return existing_df
    key_hashes_df = incoming_df.select(
        F.xxhash64(*keys).alias("_fingerprint")
    ).distinct()
    return existing_df.join(
        F.broadcast(key_hashes_df),
        F.xxhash64(*keys) == F.col("_fingerprint"),
        "left_semi",
    )


def find_new_rows(
    tables: TableStore,
    name: str,
    rows: DataFrame,
    keys: Sequence[str],
    derived: DerivedColumns | None = None,
) -> DataFrame:
    """Return the rows whose keys are not in the table. ``rows`` must be unique on ``keys``.

    If the table is bucketed, the rows are repartitioned to match, so existing rows are not shuffled
    and each task holds the keys of a single bucket. The ``derived`` columns are computed where they
    are needed instead of being shuffled.
    """
    derived = dict(derived or {})
    if tables.is_larger(name, settings.LARGE_TABLE_BYTES.get(tables.spark)):
        rows = (
            materialize(rows.drop(*derived)).withColumns(derived).select(*rows.columns)
        )
    existing_keys_df = read_pruned_by_keys(tables, name, rows, keys).select(*keys)
    state = tables.state(name)
    if state.buckets:
        # Spark would push an anti join below the repartition and broadcast or shuffle existing keys.
        flagged_keys_df = existing_keys_df.withColumn("_known", F.lit(True)).hint(
            "merge"
        )
        joined_df = repartition_by_bucket(
            rows, state.bucket_by, state.buckets, derived
        ).join(flagged_keys_df, list(keys), "left")
        new_df = joined_df.filter(F.isnull("_known")).drop("_known")
    else:
        new_df = rows.join(existing_keys_df, list(keys), "left_anti")
    return new_df.withColumns(
        {column: derived[column] for column in derived if column not in keys}
    )


def append_new_rows(
    tables: TableStore,
    name: str,
    rows: DataFrame,
    keys: Sequence[str],
    properties: Mapping[str, Any] | None = None,
) -> None:
    """Append rows with new keys, creating the table if missing. ``rows`` must be unique on ``keys``."""
    if tables.state(name):
        append_bucketed(
            tables, name, find_new_rows(tables, name, rows, keys), keys, properties
        )
    else:
        tables.replace(name, rows, properties, keys, estimate_initial_buckets(rows))


def estimate_initial_buckets(rows: DataFrame) -> int:
    """Return the bucket count for a new table, based on Spark's size estimate for ``rows``."""
    buckets = estimate_size_bytes(rows) / settings.BUCKET_BYTES.get(rows.sparkSession)
    return _round_buckets(min(buckets, get_shuffle_partitions(rows)))


def buckets_for_rows(spark: SparkSession, rows: int) -> int:
    """Return the bucket count for a given row count, so that one task can sort each bucket."""
    return _round_buckets(rows / settings.BUCKET_ROWS.get(spark))


def get_resized_bucket_count(
    tables: TableStore, name: str, incoming_count: int = 0
) -> int:
    """Return the bucket count needed to add ``incoming_count`` rows, or 0 if no resize is needed.

    A single task sorts both the existing and the incoming keys of a bucket, so both are counted.
    """
    spark = tables.spark
    size_bytes = tables.size(name)
    resize_threshold = tables.state(name).buckets * BUCKET_GROWTH_FACTOR
    buckets_by_size = _round_buckets(size_bytes / settings.BUCKET_BYTES.get(spark))
    # Skip the row count if the current buckets would suffice even at one row per byte.
    if (
        max(buckets_by_size, buckets_for_rows(spark, size_bytes + incoming_count))
        < resize_threshold
    ):
        return 0
    required_buckets = max(
        buckets_by_size,
        buckets_for_rows(spark, tables.read(name).count() + incoming_count),
    )
    return required_buckets if required_buckets >= resize_threshold else 0


def append_bucketed(
    tables: TableStore,
    name: str,
    rows: DataFrame,
    keys: Sequence[str],
    properties: Mapping[str, Any] | None = None,
) -> None:
    """Append rows, rebucketing the table if it is unbucketed or has outgrown its buckets.

    Rewrites grow geometrically, so their total cost is little more than that of the last one.
    """
    if required_buckets := get_resized_bucket_count(tables, name):
        tables.append_and_rebucket(name, rows, properties, keys, required_buckets)
    else:
        tables.append(name, rows, properties)


def write_batch(
    tables: TableStore,
    name: str,
    rows: DataFrame,
    number: int,
    properties: Mapping[str, Any] | None = None,
) -> None:
    """Atomically write a numbered batch to its own partition.

    Use this for rows that may legitimately repeat and so cannot be deduplicated against the table.
    Rewriting the latest batch replaces it. Earlier batches are compacted to limit the partition count.
    """
    state = tables.state(name)
    if state and state.properties["last_batch"] > number:
        raise ValueError(
            f"{name} is already past batch {number}; has saved progress been lost?"
        )
    batch_df = rows.withColumn(PARTITION, F.lit(number))
    first_batch = number
    span = BATCHES_PER_FOLD
    while state and number and number % span == 0:
        first_batch = number - span
        span = span * BATCHES_PER_FOLD
    if first_batch < number:
        compacted_df = tables.read(name, range(first_batch, number)).withColumn(
            PARTITION, F.lit(first_batch)
        )
        batch_df = batch_df.unionByName(compacted_df)
    properties = {**(properties or {}), "last_batch": number}
    tables.replace_partitions(
        name, batch_df, range(first_batch, number + 1), properties
    )


def get_next_batch_number(tables: TableStore, name: str) -> int:
    """Return the batch number to pass to :func:`write_batch` to append to the table."""
    state = tables.state(name)
    return state.properties["last_batch"] + 1 if state else 0


def upsert(
    tables: TableStore,
    name: str,
    incoming_df: DataFrame,
    id_column: str,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Upsert rows into a table partitioned by id. The incoming ids must not be null.

    ``merge_fn`` receives the union of the existing and incoming rows for the incoming ids and
    returns the rows to keep, such as the minimum or maximum per id.
    """

    def merge_with_existing(existing_df: DataFrame | None) -> DataFrame:
        return merge_fn(
            incoming_df
            if existing_df is None
            else existing_df.select(*incoming_df.columns).unionByName(incoming_df)
        )

    update_by_ids(tables, name, incoming_df.select(id_column), merge_with_existing)


def replace_by_ids(
    tables: TableStore,
    name: str,
    ids: DataFrame,
    rows: DataFrame,
    derived: DerivedColumns | None = None,
) -> None:
    """Replace all rows matching the single-column ``ids`` with ``rows``, which must have no other ids."""
    update_by_ids(tables, name, ids, lambda existing_df: rows, derived=derived)


def update_by_ids(
    tables: TableStore,
    name: str,
    ids: DataFrame,
    update_fn: Callable[[DataFrame | None], DataFrame],
    properties: Mapping[str, Any] | None = None,
    derived: DerivedColumns | None = None,
) -> None:
    """Replace the rows matching ``ids`` with the result of applying ``update_fn`` to them.

    ``update_fn`` receives None for a new table. Only the partitions that the ids map to are read or
    written. Within those, rows with other ids are copied unchanged, without a shuffle if ``ids`` is
    small enough to broadcast. For shuffled rows, ``derived`` columns are computed after the shuffle.
    """
    if not tables.state(name):
        _write_partitioned(
            tables, name, update_fn(None), ids, properties or {}, derived
        )
        return
    partition_by_id(tables, name, ids.columns[0])
    ids = ids.distinct()
    partition_expr = F.expr(tables.state(name).properties["partitioning"])
    # Safe to collect: the partition expression has at most MAX_PARTITIONS distinct values.
    id_counts_by_partition = dict(ids.groupBy(partition_expr).count().collect())
    if not id_counts_by_partition:
        if properties:
            tables.set_properties(name, properties)
        return
    existing_df = tables.read(name, id_counts_by_partition)
    matched_df, unmatched_df = split_by_ids(
        existing_df, ids, sum(id_counts_by_partition.values())
    )
    updated_df, unmatched_df = (
        df.withColumn(PARTITION, partition_expr)
        for df in (update_fn(matched_df), unmatched_df)
    )
    if len(existing_df.inputFiles()) > FILES_PER_PARTITION * len(
        id_counts_by_partition
    ):
        output_df = _rebalance(unmatched_df.unionByName(updated_df), derived)
    else:
        output_df = unmatched_df.unionByName(_rebalance(updated_df, derived))
    tables.replace_partitions(name, output_df, id_counts_by_partition, properties)


def partition_by_id(tables: TableStore, name: str, id_column: str) -> None:
    """Partition an existing table by id for :func:`update_by_ids`, unless already partitioned."""
    state = tables.state(name)
    if state.partitions is None:
        existing_df = tables.read(name)
        properties = {**state.properties, "action": "partitioned"}
        _write_partitioned(
            tables, name, existing_df, existing_df.select(id_column), properties
        )


def _write_partitioned(
    tables: TableStore,
    name: str,
    rows: DataFrame,
    ids: DataFrame,
    properties: Mapping[str, Any],
    derived: DerivedColumns | None = None,
) -> None:
    partition_expr = _build_partition_expr(ids)
    rows = _rebalance(rows.withColumn(PARTITION, F.expr(partition_expr)), derived)
    tables.replace(name, rows, {**properties, "partitioning": partition_expr})


def _rebalance(rows: DataFrame, derived: DerivedColumns | None) -> DataFrame:
    """Rebalance by partition. Unlike a repartition, this splits partitions too large for one task."""
    if not derived:
        return rows.hint("rebalance", PARTITION)
    # The write requires this order and would otherwise sort with the derived columns included.
    narrow_df = (
        rows.drop(*derived).hint("rebalance", PARTITION).sortWithinPartitions(PARTITION)
    )
    return narrow_df.withColumns(dict(derived)).select(*rows.columns)


def _build_partition_expr(ids: DataFrame) -> str:
    """Build the SQL expression that maps an id to a partition, based on the table's initial ids.

    Numeric ids increase over time, so they are range-partitioned: a load touches few partitions, and
    a growing table gains more of the same size. Other ids are unordered and are hash-partitioned.
    """
    (id_column,), spark = ids.columns, ids.sparkSession
    is_integral = _is_integral(ids, id_column)
    quartiles_expr = (
        F.percentile_approx(id_column, [0.25, 0.75]) if is_integral else F.lit(None)
    )
    id_count, quartiles = ids.agg(
        F.approx_count_distinct(id_column), quartiles_expr
    ).first()
    target_partitions = ceil(id_count / settings.IDS_PER_PARTITION.get(spark))
    num_partitions = min(max(target_partitions, MIN_PARTITIONS), MAX_PARTITIONS)
    if not is_integral:
        return f"pmod(xxhash64(`{id_column}`), {num_partitions})"
    q1, q3 = quartiles or (0, 0)
    min_width = min(MIN_IDS_PER_PARTITION, settings.IDS_PER_PARTITION.get(spark))
    range_width = max(2 * (q3 - q1) // num_partitions, min_width)
    return f"zeroifnull(pmod(`{id_column}` div {range_width}, {MAX_PARTITIONS}))"


def _round_buckets(buckets: float) -> int:
    return min(2 ** ceil(log2(max(buckets, MIN_BUCKETS))), MAX_BUCKETS)


def _is_integral(rows: DataFrame, column: str) -> bool:
    return isinstance(rows.select(column).schema[0].dataType, IntegralType)

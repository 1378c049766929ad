"""Estimate source statistics with data sketches before building the vault.

Sketches have a fixed size, so these jobs scan each source with minimal shuffle. The sizes below
keep the standard error under one percent. Each scan task produces a sketch, and a large table
produces too many to merge in a single task, so they are merged in two stages.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations
from math import ceil

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from strongroom.functions.hashing import DEFAULT_ALGORITHM, hash_columns, hash_input
from strongroom.functions.times import hours_since_midnight
from strongroom.operators.entity_rows import has_keys, identifying_columns
from strongroom.operators.frames import union_all
from strongroom.plans.entities import Entity
from strongroom.sources.tables import LANDED_AT, Sources

SKETCH_BITS = 14
QUANTILE_ACCURACY = 1_000
MERGE_GROUPS = 512


def estimate_entity_sizes(entities: Sequence[Entity], sources: Sources) -> DataFrame:
    """Return each entity's exact count of source rows with non-null keys and estimated size."""
    return union_all(
        _estimate_sizes_for_source(
            [entity for entity in entities if entity.source == name], sources[name]
        )
        for name in dict.fromkeys(entity.source for entity in entities)
    )


def estimate_key_overlap(
    sources: Sources, columns_by_table: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Estimate how many distinct values each pair of columns from different tables shares."""
    column_refs = [
        (table, column)
        for table in columns_by_table
        for column in columns_by_table[table]
    ]
    aliases = {ref: f"_{index}" for index, ref in enumerate(column_refs)}
    partial_sketch_dfs = (
        _group_for_partial_merge(sources[table]).agg(
            *(
                F.theta_sketch_agg(name, SKETCH_BITS).alias(aliases[table, name])
                for name in names
            )
        )
        for table, names in columns_by_table.items()
    )
    sketches_df = union_all(partial_sketch_dfs, fill=True).agg(
        *(
            F.theta_union_agg(alias, SKETCH_BITS).alias(alias)
            for alias in aliases.values()
        )
    )

    def build_overlap_sql(a: tuple[str, str], b: tuple[str, str]) -> str:
        distinct_a, distinct_b = (
            f"theta_sketch_estimate({aliases[ref]})" for ref in (a, b)
        )
        overlap = (
            f"theta_sketch_estimate(theta_intersection({aliases[a]}, {aliases[b]}))"
        )
        counts = (
            f"{distinct_a}, {distinct_b}, least({overlap}, {distinct_a}, {distinct_b})"
        )
        return f"'{'.'.join(a)}', '{'.'.join(b)}', {counts}"

    pairs = [
        build_overlap_sql(a, b) for a, b in combinations(column_refs, 2) if a[0] != b[0]
    ]
    names = "column_a, column_b, distinct_a, distinct_b, shared_values"
    return sketches_df.selectExpr(
        f"stack({len(pairs)}, {', '.join(pairs)}) AS ({names})"
    )


def find_frequent_keys(
    source_df: DataFrame,
    columns: Sequence[str],
    min_support: float = 0.01,
    algorithm: str = DEFAULT_ALGORITHM,
) -> DataFrame:
    """Return heavy hitters: values that occur in at least a ``min_support`` fraction of rows.

    False positives are possible, but never for values below half of ``min_support``.

    A frequent-items sketch with n counters has an error of at most 3.5 / n of its rows, and a value
    outside its top k occurs in at most 1 / k of them. The combined error is kept below a quarter
    of ``min_support``, so filtering at three quarters satisfies both guarantees.
    """
    num_counters = ceil(40 / min_support)
    top_k = ceil(10 / min_support)
    sketches = (
        F.expr(f"approx_top_k(`{c}`, {top_k}, {num_counters}) AS `{c}`")
        for c in columns
    )
    top_k_type = "array<struct<key_text: string, estimated_rows: bigint>>"
    estimates_df = (
        _group_for_partial_merge(source_df)
        .agg(*sketches)
        .unpivot(
            [],
            [F.col(c).cast(top_k_type).alias(c) for c in columns],
            "column_name",
            "_top",
        )
        .select("column_name", F.inline("_top"))
        .groupBy("column_name", "key_text")
        .agg(F.sum("estimated_rows").alias("estimated_rows"))
    )
    return (
        estimates_df.withColumn("source_rows", source_df.select(F.count("*")).scalar())
        .filter(
            f"key_text IS NOT NULL AND estimated_rows >= {0.75 * min_support} * source_rows"
        )
        .withColumn("hash_key", hash_columns(["key_text"], algorithm))
        .select("column_name", "key_text", "hash_key", "estimated_rows", "source_rows")
    )


def estimate_landing_delays(
    orders_df: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate per-store percentiles of the delay in hours from order date to first landing."""
    delays_df = (
        orders_df.dropna(subset=["store_key", "order_id", "order_date"])
        .groupBy("store_key", "order_id")
        .agg(F.min(hours_since_midnight("order_date", LANDED_AT)).alias("hours"))
    )
    quantiles = F.percentile_approx(
        "hours", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return delays_df.groupBy("store_key").agg(
        F.count("*").alias("orders"),
        *(quantiles[index].alias(f"p{p}_hours") for index, p in enumerate(percentiles)),
    )


def _group_for_partial_merge(df: DataFrame) -> GroupedData:
    """Bucket rows by Spark partition ID for the first stage of the sketch merge."""
    return df.groupBy((F.spark_partition_id() % MERGE_GROUPS).alias("_group"))


def _estimate_sizes_for_source(
    entities: Sequence[Entity], source_df: DataFrame
) -> DataFrame:
    """Estimate the row counts of entities that share a source, in a single scan."""
    entities_by_alias = {f"_{index}": entity for index, entity in enumerate(entities)}
    fingerprints_df = source_df.select(
        *(_fingerprint(e, source_df) for e in entities)
    ).toDF(*entities_by_alias)
    sketches_df = _group_for_partial_merge(fingerprints_df).agg(
        *(F.count(alias).alias(f"_rows{alias}") for alias in entities_by_alias),
        *(
            F.hll_sketch_agg(alias, SKETCH_BITS).alias(alias)
            for alias in entities_by_alias
        ),
    )
    sizes = (
        F.struct(
            F.lit(entity.name).alias("entity"),
            F.zeroifnull(F.sum(f"_rows{alias}")).alias("source_rows"),
            F.hll_sketch_estimate(F.hll_union_agg(alias)).alias("estimated_rows"),
        )
        for alias, entity in entities_by_alias.items()
    )
    return sketches_df.select(F.inline(F.array(*sizes)))


def _fingerprint(entity: Entity, source_df: DataFrame) -> Column:
    """Return a 64-bit hash of the entity row a source row maps to, or null if any key is null."""
    if identifying_columns(entity, source_df.schema) == entity.keys:
        return F.when(has_keys(entity), F.xxhash64(*entity.keys))
    hash_inputs = (hash_input(entity.hashes[name]) for name in entity.identity)
    return F.when(has_keys(entity), F.xxhash64(*hash_inputs))

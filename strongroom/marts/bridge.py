"""Pre-join a hub with its links into a bridge table, so readers only need to query one table.

Each hub row produces one bridge row per combination of its related keys. To avoid skew from
high-fan-out hub rows, their related keys in each link are hashed into buckets. Each combination
of buckets, called a tile, acts as a separate salted join key.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom import settings
from strongroom.functions.hashing import hash_columns, zero_key
from strongroom.functions.times import timestamp
from strongroom.operators.frames import create_local_frame, union_all
from strongroom.operators.skew import (
    find_largest_keys,
    salted_join,
    get_shuffle_partitions,
)
from strongroom.plans.entities import Entity
from strongroom.session import materialize
from strongroom.sinks.merges import replace_by_ids, read_pruned_by_keys
from strongroom.vault.store import Vault


def build_bridge(vault: Vault, hub: Entity, links: Sequence[Entity]) -> DataFrame:
    """Join each stored hub row to every combination of related keys, one from each two-way link.

    Rows with no match in a link are kept, with a null ID and the all-zero hash key.
    """
    return _build_bridge_for_keys(
        vault, vault.read(hub).select(*hub.keys), vault.read_all(links)
    )


def update_bridge(
    vault: Vault, table: str, hub: Entity, links: Sequence[Entity], since: datetime
) -> None:
    """Incrementally update a bridge table with the insert-only loads at or after ``since``.

    Only keys with new hub or link rows in those loads are recomputed. If the table does not exist,
    it is built in full.
    """
    tables = vault.tables
    key = hub.key
    hash_keys = _hub_hash_keys(vault, links)
    if not tables.state(table):
        bridge = build_bridge(vault, hub, links)
        replace_by_ids(tables, table, vault.read(hub).select(key), bridge, hash_keys)
        return
    loaded_keys = union_all(
        df.filter(F.col(entity.time_columns[0]) >= timestamp(since)).select(key)
        for entity, df in vault.read_all([hub, *links]).items()
    )
    changed_keys = materialize(loaded_keys.distinct())

    def read_affected_rows(link: Entity) -> DataFrame:
        link_df = read_pruned_by_keys(tables, link.name, changed_keys, [key]).select(
            *link.keys
        )
        return materialize(salted_join(link_df, changed_keys, key, "semi"))

    link_dfs = dict(zip(links, vault.each(read_affected_rows, links)))
    replace_by_ids(
        tables,
        table,
        changed_keys,
        _build_bridge_for_keys(vault, changed_keys, link_dfs),
        hash_keys,
    )


def _build_bridge_for_keys(
    vault: Vault, keys: DataFrame, links: Mapping[Entity, DataFrame]
) -> DataFrame:
    """Join on business keys and hash them afterwards, which is cheaper than shuffling digests."""
    (key,) = keys.columns
    pairs = {}
    for link, link_df in links.items():
        related_key = link.partner_of(key)
        pairs[related_key] = link_df.select(key, related_key)
    joined = _join_link_pairs(vault, keys, pairs)
    hash_keys = _hub_hash_keys(vault, links)
    business_keys = {
        column: name for link in links for column, name in link.hub_keys.items()
    }
    return joined.withColumns(hash_keys).select(*hash_keys, *business_keys.values())


def _hub_hash_keys(vault: Vault, links: Iterable[Entity]) -> dict[str, Column]:
    """Map each bridge hash key column to the expression that derives it from its business key."""
    default_key = zero_key(vault.algorithm)
    return {
        column: F.when(F.isnull(name), default_key).otherwise(
            hash_columns([name], vault.algorithm)
        )
        for link in links
        for column, name in link.hub_keys.items()
    }


def _join_link_pairs(
    vault: Vault, keys: DataFrame, pairs: Mapping[str, DataFrame]
) -> DataFrame:
    """Left-join the keys to each link's key pairs, salting by tile if there are any hot keys."""
    (key,) = keys.columns
    bucket_counts = _count_hot_key_groups(vault, keys, pairs)
    if bucket_counts is None:
        for link_df in pairs.values():
            keys = keys.join(link_df, key, "left")
        return keys

    join_keys = [key, *(f"_group_of_{related_key}" for related_key in pairs)]
    joined = _assign_tiles(keys, bucket_counts, list(pairs))
    for related_key, link_df in pairs.items():
        tiled = _assign_tiles(link_df, bucket_counts, list(pairs)).select(
            *join_keys, related_key
        )
        joined = joined.join(tiled, join_keys, "left")
        # A key with multiple buckets is known to have matches, so drop nulls from empty buckets.
        joined = joined.filter(
            f"{related_key} IS NOT NULL OR _groups_of_{related_key} = 1"
        )
    return joined


def _count_hot_key_groups(
    vault: Vault, keys: DataFrame, pairs: Mapping[str, DataFrame]
) -> DataFrame | None:
    """Return each hot key's bucket count per link, or ``None`` if there are no hot keys."""
    ((key, key_type),) = keys.dtypes
    size = settings.BRIDGE_TILE_ROWS.get(vault.spark)
    counts = vault.each(
        lambda link_df: find_largest_keys(link_df, key, size), pairs.values()
    )
    rows = [
        (hot_key, *(ceil(c.get(hot_key, 1) / size) for c in counts))
        for hot_key in set().union(*counts)
    ]
    columns = ", ".join(f"_groups_of_{related_key} int" for related_key in pairs)
    return (
        create_local_frame(vault.spark, rows, f"{key} {key_type}, {columns}")
        if rows
        else None
    )


def _assign_tiles(
    df: DataFrame, bucket_counts: DataFrame, related_keys: Sequence[str]
) -> DataFrame:
    """Bucket each row by its own related key and replicate it across all buckets of other links."""
    key, *count_columns = bucket_counts.columns
    # Safe to broadcast: there is one row per hot key, and the number of hot keys is bounded.
    df = df.join(F.broadcast(bucket_counts), key, "left").fillna(1, count_columns)
    for related_key in related_keys:
        hash_bucket = f"pmod(hash({related_key}), _groups_of_{related_key})"
        all_buckets = f"explode(sequence(0, _groups_of_{related_key} - 1))"
        bucket = F.expr(hash_bucket if related_key in df.columns else all_buckets)
        df = df.withColumn(f"_group_of_{related_key}", bucket)
    # Tiles are small but their join output is large, so Spark must not coalesce the partitions.
    return df.repartition(
        get_shuffle_partitions(df), key, *(f"_group_of_{name}" for name in related_keys)
    )

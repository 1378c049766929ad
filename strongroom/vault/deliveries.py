"""Batch ingestion of order feed files and CDC logs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.functions.times import utc
from strongroom.operators.dedup import greatest_per_key
from strongroom.operators.entity_rows import build_rows
from strongroom.plans import shop
from strongroom.plans.entities import Entity
from strongroom.session import materialize
from strongroom.sinks.merges import (
    append_new_rows,
    partition_by_id,
    write_batch,
    replace_by_ids,
    read_pruned_by_keys,
    find_new_rows,
    upsert,
)
from strongroom.sinks.tables import TableStore
from strongroom.sources.order_feed import bad_lines, parse_lines, sound_rows
from strongroom.vault.store import Vault

FEED_ORDERS = "FEED_ORDERS"
FEED_QUARANTINE = "FEED_QUARANTINE"
FEED_LINES = "FEED_LINES"
LINE_KEY = ("line_id", "file_name")
DELETE_OP = "D"


def ingest_feed(vault: Vault, lines: DataFrame) -> DataFrame:
    """Parse order file lines, store the valid ones and quarantine the invalid ones.

    Lines are keyed by file name and line id, so new deliveries append to both tables and reruns
    are idempotent. Returns every input line with its status.
    """
    tables = vault.tables
    parsed_df = materialize(parse_lines(lines))
    new_df, batch_id = parsed_df, 0
    if state := tables.state(FEED_LINES):
        new_df = materialize(find_new_rows(tables, FEED_LINES, parsed_df, LINE_KEY))
        batch_id = state.properties["batches"]
    write_batch(tables, FEED_ORDERS, sound_rows(new_df), batch_id)
    append_new_rows(tables, FEED_QUARANTINE, bad_lines(new_df), LINE_KEY)
    # Commit progress last, so a retry after a partial failure overwrites the same batch.
    append_new_rows(
        tables,
        FEED_LINES,
        new_df.select(*LINE_KEY),
        LINE_KEY,
        {"batches": batch_id + 1},
    )
    return parsed_df


def load_feed(vault: Vault, lines: DataFrame, load_ts: datetime | None = None) -> None:
    """Append new rows from valid lines to the order entities, and quarantine new invalid lines."""
    parsed_df = materialize(parse_lines(lines))
    append_new_rows(vault.tables, FEED_QUARANTINE, bad_lines(parsed_df), LINE_KEY)
    vault.append(shop.ORDER_ENTITIES, {shop.ORDERS: sound_rows(parsed_df)}, load_ts)


def copy_source(
    vault: Vault, source_name: str, source_df: DataFrame, id_column: str
) -> None:
    """Create the source copy that :func:`merge_changes` updates, if it does not exist.

    The copy and the stored entities keyed by its id column are partitioned, so that merges can
    prune most partitions.
    """
    tables = vault.tables
    if not tables.state(source_name):
        replace_by_ids(tables, source_name, source_df.select(id_column), source_df)
    dependents = [
        e
        for e in vault.entities()
        if (e.sources, e.keys) == ((source_name,), (id_column,))
    ]
    vault.each(
        lambda entity: partition_by_id(tables, entity.name, entity.hash_key), dependents
    )


def merge_changes(
    vault: Vault,
    entities: Sequence[Entity],
    changes: DataFrame,
    id_column: str,
    load_ts: datetime | None = None,
) -> None:
    """Merge a CDC log into the stored copy of the entities' source, then sync the entities.

    Only the highest ``change_id`` per id is applied. A delete removes all rows for the id; any
    other ``op`` replaces them with the change's values. Each id's latest offset is recorded in
    ``<source>_APPLIED``, so logs may overlap, be replayed or arrive out of order.
    """
    (source_name,) = {entity.source for entity in entities}
    load_ts, offsets_table = utc(load_ts), f"{source_name}_APPLIED"
    latest_df = materialize(
        _get_unapplied_changes(vault.tables, offsets_table, changes, id_column)
    )
    ids_df = latest_df.select(id_column)
    upserts_df = latest_df.filter(F.col("op") != DELETE_OP).select(
        *vault.tables.read(source_name).columns
    )
    replace_by_ids(vault.tables, source_name, ids_df, upserts_df)

    def sync_entity(entity: Entity) -> None:
        supports_merge = entity.keys == (id_column,) and not entity.further_sources
        if supports_merge and vault.is_built_as(entity, vault.status(entity.name)):
            replacement_df = build_rows(
                entity, {source_name: upserts_df}, load_ts, vault.algorithm
            )
            vault.replace_keys(entity, ids_df, replacement_df, load_ts)
        else:
            vault.rebuild(
                [entity], {source_name: vault.tables.read(source_name)}, load_ts
            )

    vault.each(sync_entity, entities)
    # Commit offsets last, so an interrupted merge is retried in full.
    record_change_offsets(vault.tables, offsets_table, latest_df, id_column)


def record_change_offsets(
    tables: TableStore, offsets_table: str, changes: DataFrame, id_column: str
) -> None:
    """Upsert the highest ``change_id`` seen for each id into the offsets table."""

    def get_max_offsets(df: DataFrame) -> DataFrame:
        return df.groupBy(id_column).agg(F.max("change_id").alias("change_id"))

    upsert(
        tables,
        offsets_table,
        changes.select(id_column, "change_id"),
        id_column,
        get_max_offsets,
    )


def _get_unapplied_changes(
    tables: TableStore, offsets_table: str, changes: DataFrame, id_column: str
) -> DataFrame:
    """Return the latest change for each id, unless it or a later one was already applied."""
    latest_df = greatest_per_key(
        changes.filter(F.isnotnull(id_column)), [id_column], ["change_id"]
    )
    if not tables.state(offsets_table):
        return latest_df
    offsets_df = read_pruned_by_keys(tables, offsets_table, changes, [id_column]).toDF(
        "_id", "_applied"
    )
    return latest_df.join(
        offsets_df, F.expr(f"_id = {id_column} AND _applied >= change_id"), "left_anti"
    )

"""Streaming writers that load source rows, order files and CDC logs into tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from zlib import crc32

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from strongroom.operators.dedup import greatest_per_key
from strongroom.operators.entity_rows import has_keys, hash_expressions
from strongroom.plans.entities import HASHDIFF, Entity
from strongroom.session import cached
from strongroom.sinks.merges import write_batch, read_pruned_by_keys, upsert
from strongroom.sources.order_feed import (
    bad_lines,
    file_tallies,
    parse_lines,
    sound_rows,
)
from strongroom.sources.tables import check_sources
from strongroom.streaming.batches import batch_writer
from strongroom.vault.deliveries import DELETE_OP, record_change_offsets
from strongroom.vault.store import Vault

STREAMED_ORDERS = "STREAMED_ORDERS"
STREAMED_QUARANTINE = "STREAMED_QUARANTINE"
TALLIES_TABLE = "STREAMED_FILE_TALLIES"


def entity_writer(
    vault: Vault,
    entities: Sequence[Entity],
    stream: DataFrame,
    load_ts: datetime | None = None,
    name: str | None = None,
) -> DataStreamWriter:
    """Build a writer that appends each micro-batch's new rows to entities sharing one source.

    Rows are deduplicated against the target tables, so the stream may overlap a batch load or be
    replayed under a new ``name``. ``load_ts`` defaults to the time of each micro-batch.
    """
    (source,) = {entity.source for entity in entities}
    check_sources(entities, {source: stream})
    input_columns = dict.fromkeys(
        column for entity in entities for column in entity.inputs
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        vault.append(entities, {source: batch_df}, load_ts)

    # Checkpoint per set of entities, so an entity added later is backfilled from earlier files.
    entity_names = ",".join(sorted(entity.name for entity in entities))
    name = name or f"{source}-{crc32(entity_names.encode()):08x}"
    return batch_writer(vault, name, stream.select(*input_columns), process_batch)


def order_feed_writer(vault: Vault, lines: DataFrame) -> DataStreamWriter:
    """Build a writer that routes valid lines, invalid lines and per-file counts to their tables.

    Duplicate lines are retained, so a replay cannot be detected from row contents. For idempotency,
    each micro-batch writes its own partition in each table, which a replay overwrites.
    """
    transforms = {
        STREAMED_ORDERS: sound_rows,
        STREAMED_QUARANTINE: bad_lines,
        TALLIES_TABLE: file_tallies,
    }

    def process_batch(parsed_df: DataFrame, batch_id: int) -> None:
        def write_table(table: str) -> None:
            write_batch(vault.tables, table, transforms[table](parsed_df), batch_id)

        with cached(parsed_df):
            vault.each(write_table, transforms)

    return batch_writer(vault, "order_feed", parse_lines(lines), process_batch)


def read_tallies(vault: Vault) -> DataFrame:
    """Return the line counts for each streamed order file, summed across micro-batches."""
    counts_df = vault.tables.read(TALLIES_TABLE)
    count_columns = [column for column in counts_df.columns if column != "file_name"]
    return counts_df.groupBy("file_name").agg(
        *(F.sum(column).alias(column) for column in count_columns)
    )


def current_rows_writer(
    vault: Vault, table: str, satellite: Entity, changes: DataFrame
) -> DataStreamWriter:
    """Build a writer that upserts or deletes each key according to its highest ``change_id``.

    Each key's latest delete is stored as a tombstone in ``<table>_DELETES``, so an older change
    that arrives out of order does not reinsert the key.
    """
    tables, key = vault.tables, satellite.key
    deletes_table = f"{table}_DELETES"
    cdc_columns = [key, "change_id", "changed_at"]

    def process_batch(batch_df: DataFrame, _: int) -> None:
        record_change_offsets(
            tables, deletes_table, batch_df.filter(F.col("op") == DELETE_OP), key
        )
        tombstones_df = read_pruned_by_keys(
            tables, deletes_table, batch_df, [key]
        ).toDF("_key", "_deleted_at")

        def get_current_rows(df: DataFrame) -> DataFrame:
            return (
                greatest_per_key(df, [key], ["change_id"])
                .join(
                    tombstones_df,
                    F.expr(f"_key = {key} AND _deleted_at >= change_id"),
                    "left_anti",
                )
                .withColumns(hash_expressions(satellite, vault.algorithm))
                .select(satellite.hash_key, *cdc_columns, HASHDIFF, *satellite.payload)
            )

        upsert(tables, table, batch_df.drop("op"), key, get_current_rows)

    keyed_df = changes.filter(has_keys(satellite)).select(
        "op", *cdc_columns, *satellite.payload
    )
    return batch_writer(vault, table.lower(), keyed_df, process_batch)

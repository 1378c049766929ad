"""Delete rows from an otherwise append-only vault, for erasure requests and bad-data rollbacks.

Both operations are idempotent and safe to retry after an interruption. The files that contained the
deleted rows become unreferenced, and :meth:`Tables.unused_folders` lists them for cleanup.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.functions.hashing import hash_columns, hash_input
from strongroom.functions.times import timestamp, utc
from strongroom.operators.entity_rows import distinct_rows, union_identities
from strongroom.operators.frames import union_all
from strongroom.operators.skew import split_by_bloom_filter, split_by_ids
from strongroom.plans.entities import Entity
from strongroom.session import materialize
from strongroom.sinks.merges import append_new_rows
from strongroom.sinks.tables import MissingTableError
from strongroom.sources.tables import (
    LANDED_AT,
    Sources,
    check_sources,
    filter_by_landing_time,
)
from strongroom.vault.store import ERASED_PREFIX, DefinitionMismatchError, Vault


def erase(vault: Vault, ids: DataFrame, now: datetime | None = None) -> DataFrame:
    """Delete all rows for the given IDs from the satellites keyed on their business key.

    ``ids`` must have a single column, named after that key. Hub and link rows are retained, and
    later loads and rebuilds exclude satellite rows for these IDs. Sources, marts and histories are
    not modified.

    Returns the cumulative erasure log, with ``removed_rows`` and ``erased_at`` per ID and
    ``entity``. Unknown IDs are logged too.
    """
    (key,) = ids.columns
    ids = materialize(ids.dropna().distinct())
    matching_entities = [entity for entity in vault.entities() if entity.keys == (key,)]
    if not matching_entities:
        raise MissingTableError(
            f"{vault.tables.location} holds no entity with the key {key}"
        )

    def count_rows_to_erase(entity: Entity) -> DataFrame:
        hashed_ids = ids.withColumn(
            entity.hash_key, hash_columns([key], vault.algorithm)
        )
        satellite_df = vault.read(entity).filter(F.lit(bool(entity.payload)))
        matched_df, _ = split_by_ids(
            satellite_df, hashed_ids.select(entity.hash_key), ids.count()
        )
        counts_df = hashed_ids.join(
            matched_df.groupBy(entity.hash_key).count(), entity.hash_key, "left"
        )
        entity_expr = f"'{entity.name}' AS entity"
        return materialize(
            counts_df.selectExpr(key, entity_expr, "zeroifnull(count) AS removed_rows")
        )

    def erase_rows(entity: Entity) -> None:
        if not counts_by_entity[entity].filter("removed_rows > 0").isEmpty():
            vault.rewrite(
                entity, vault.without_erased(entity, vault.read(entity)), "erased"
            )

    counts_by_entity = dict(
        zip(matching_entities, vault.each(count_rows_to_erase, matching_entities))
    )
    # Write the log first, so the counts survive an interruption and later loads exclude these IDs.
    log_df = union_all(counts_by_entity.values()).withColumn(
        "erased_at", timestamp(utc(now))
    )
    append_new_rows(vault.tables, ERASED_PREFIX + key, log_df, [key, "entity"])
    vault.each(erase_rows, matching_entities)
    return vault.tables.read(ERASED_PREFIX + key)


def roll_back_landings(
    vault: Vault,
    entities: Sequence[Entity],
    sources: Sources,
    since: datetime,
    before: datetime,
    load_times: Sequence[datetime],
) -> DataFrame:
    """Rewrite insert-only entities as if no source rows had landed in ``[since, before)``.

    ``load_times`` are the timestamps of past loads. Each load ingested the rows that landed before
    it, and the last ingested all remaining rows. A row that came only from landings rolled back by
    this or an earlier call is ``removed``. A row that arrived again in a later load is
    ``restamped`` with that load's timestamp. Returns these changes.
    """
    check_sources(entities, sources)
    for entity in entities:
        if entity.further_sources or not vault.is_built_as(
            entity, vault.status(entity.name)
        ):
            raise DefinitionMismatchError(
                f"{entity.name} is not stored as declared, from one source"
            )
    first_load_ts = _assign_load_time(F.min(LANDED_AT), load_times)

    def roll_back_entity(entity: Entity) -> DataFrame:
        source_df = sources[entity.source]
        state = vault.tables.state(entity.name)
        stored_df = vault.tables.read_for_join(entity.name)
        join_keys = list(state.bucket_by or entity.identity)
        periods = vault.status(entity.name).details.get("withdrawn", [])
        if (period := [utc(since).isoformat(), utc(before).isoformat()]) not in periods:
            periods = [*periods, period]
            vault.tables.set_properties(
                entity.name, {"withdrawn": periods, "action": "altered"}
            )

        def get_first_loads(df: DataFrame, ts_column: str) -> DataFrame:
            deduped_df = distinct_rows(
                df, entity, vault.algorithm, measures=[first_load_ts.alias(ts_column)]
            )
            return deduped_df.select(*join_keys, ts_column)

        def align_to_buckets(df: DataFrame) -> DataFrame:
            """Repartition to match the table's buckets, so joins do not shuffle the stored rows."""
            return df.repartition(state.buckets, *join_keys) if state.buckets else df

        # A Bloom filter skips most source rows whose business key does not appear in the period.
        key_hash = F.xxhash64(hash_input(entity.keys))
        faulty_df = filter_by_landing_time(source_df, since, before)
        keys_df = materialize(faulty_df.select(key_hash.alias("_key")).distinct())
        candidates_df, _ = split_by_bloom_filter(
            source_df.filter(~_landed_within(periods)),
            key_hash,
            keys_df,
            keys_df.count(),
        )
        key_columns = dict.fromkeys([*join_keys, *entity.identity])
        changes_df = materialize(
            stored_df.select(
                *key_columns, F.col(entity.time_columns[0]).alias("old_load_ts")
            )
            .join(
                align_to_buckets(get_first_loads(faulty_df, "_faulty_load_ts")),
                join_keys,
            )
            .join(
                align_to_buckets(get_first_loads(candidates_df, "new_load_ts")),
                join_keys,
                "left",
            )
            .filter(
                "old_load_ts >= _faulty_load_ts AND (new_load_ts > old_load_ts) IS NOT FALSE"
            )
            .withColumn(
                "change_kind", F.expr("nvl2(new_load_ts, 'restamped', 'removed')")
            )
        )
        if not changes_df.isEmpty():
            updates_df = align_to_buckets(
                changes_df.select(*join_keys, "new_load_ts", "change_kind")
            )
            joined_df = stored_df.join(updates_df, join_keys, "left")
            timestamps = {
                name: F.coalesce("new_load_ts", name) for name in entity.time_columns
            }
            retained_df = joined_df.filter(
                "change_kind IS DISTINCT FROM 'removed'"
            ).withColumns(timestamps)
            vault.rewrite(entity, retained_df.select(*entity.columns), "withdrawn")
        return changes_df

    changes_by_entity = dict(zip(entities, vault.each(roll_back_entity, entities)))
    return union_identities(
        changes_by_entity, "change_kind", "old_load_ts", "new_load_ts"
    )


def _assign_load_time(landed_at: Column, load_times: Sequence[datetime]) -> Column:
    *earlier_times, last_time = map(timestamp, sorted(load_times))
    return F.coalesce(
        *(F.when(landed_at < load_ts, load_ts) for load_ts in earlier_times), last_time
    )


def _landed_within(periods: Sequence[Sequence[str]]) -> Column:
    bounds = (
        [timestamp(datetime.fromisoformat(bound)) for bound in period]
        for period in periods
    )
    return reduce(
        or_,
        (
            (F.col(LANDED_AT) >= start) & (F.col(LANDED_AT) < end)
            for start, end in bounds
        ),
    )

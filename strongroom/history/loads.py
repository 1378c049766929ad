"""Incremental, idempotent loads for history tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.functions.hashing import hash_columns
from strongroom.functions.times import timestamp
from strongroom.operators.entity_rows import distinct_rows, has_keys
from strongroom.operators.sequences import as_of_join, build_versions
from strongroom.operators.skew import HotKeys, find_hot_keys, salted_join
from strongroom.plans.entities import HASHDIFF, Entity
from strongroom.session import materialize
from strongroom.sinks import merges
from strongroom.sources.tables import LANDED_AT
from strongroom.vault.deliveries import DELETE_OP
from strongroom.vault.store import Vault


class LateLoadError(ValueError):
    """Raised when late-arriving data would modify versions that are already stored."""


def upsert_seen_times(vault: Vault, table: str, hub: Entity, batch: DataFrame) -> None:
    """Upsert the first and last seen timestamps for each key in the batch.

    Min and max are order-independent, so batches can be loaded in any order.
    """
    key = hub.key
    updates = batch.filter(has_keys(hub)).selectExpr(
        key, f"{LANDED_AT} AS first_seen_at", f"{LANDED_AT} AS last_seen_at"
    )

    def aggregate_seen_times(df: DataFrame) -> DataFrame:
        seen_times = df.groupBy(key).agg(
            F.min("first_seen_at").alias("first_seen_at"),
            F.max("last_seen_at").alias("last_seen_at"),
        )
        hash_key = hash_columns([key], vault.algorithm).alias(hub.hash_key)
        return seen_times.select(
            hash_key, "*", F.lit(hub.origin()).alias(hub.source_column)
        )

    merges.upsert(vault.tables, table, updates, key, aggregate_seen_times)


def append_versions(
    vault: Vault, table: str, satellite: Entity, batch: DataFrame
) -> None:
    """Append a version whenever a key's payload changes, within or across batches.

    Batches must be loaded in landing order. Rows at or before the high watermark may be replayed,
    but the whole batch is rejected if any of them would change the stored versions. For
    out-of-order data, use :func:`apply_changes`.
    """
    tables, key = vault.tables, satellite.key
    rows = distinct_rows(batch, satellite, vault.algorithm, by=[LANDED_AT]).selectExpr(
        key, HASHDIFF, *satellite.payload, f"{LANDED_AT} AS load_ts"
    )
    hot_keys = find_hot_keys(batch, key)
    min_landed_at, max_landed_at = batch.agg(F.min(LANDED_AT), F.max(LANDED_AT)).first()
    watermark = datetime.min
    if state := tables.state(table):
        stored = merges.read_pruned_by_keys(tables, table, batch, [key])
        watermark = _get_high_watermark(
            tables.read(table), state.properties.get("loaded_until")
        )
        is_new = F.col("load_ts") > timestamp(watermark)
        if min_landed_at and min_landed_at <= watermark:
            _validate_late_rows(rows.filter(~is_new), stored, key, hot_keys)
        rows = _with_latest_version(rows.filter(is_new), stored, key, hot_keys)
    else:
        rows = rows.selectExpr(
            "*", "0 AS _stored_versions", "string(NULL) AS _stored_hashdiff"
        )

    order_by = ["load_ts", HASHDIFF]
    new_versions = build_versions(
        rows, key, order_by, HASHDIFF, "load_ts", hot_keys, "_stored_hashdiff"
    ).select(
        hash_columns([key], vault.algorithm).alias(satellite.hash_key),
        key,
        F.expr("_stored_versions + version AS version"),
        HASHDIFF,
        *satellite.payload,
        "load_ts",
    )
    # A hot key's versions span multiple files, so the batch must be committed atomically.
    properties = {
        "loaded_until": max(watermark, max_landed_at or watermark).isoformat()
    }
    merges.write_batch(
        tables,
        table,
        new_versions,
        merges.get_next_batch_number(tables, table),
        properties,
    )


def apply_changes(
    vault: Vault, table: str, satellite: Entity, changes: DataFrame
) -> None:
    """Merge a CDC batch, including deletes, into a timeline ordered by ``change_id``.

    A late-arriving change can close a stored period early, or restore a change that looked like a
    duplicate of its predecessor. All changes are therefore retained in ``<table>_LOG``, which is
    used to recompute the timelines of the keys in the batch. Other keys are unaffected.
    """
    tables, key = vault.tables, satellite.key
    hashdiff = F.when(F.col("op") == DELETE_OP, "").otherwise(
        hash_columns(satellite.payload, vault.algorithm)
    )
    batch = changes.filter(has_keys(satellite)).select(
        "change_id", key, hashdiff.alias(HASHDIFF), "changed_at"
    )
    merges.append_new_rows(tables, f"{table}_LOG", batch.distinct(), ["change_id"])

    changed_keys = materialize(batch.select(key).distinct())
    change_log = merges.read_pruned_by_keys(tables, f"{table}_LOG", changed_keys, [key])
    hot_keys = find_hot_keys(change_log, key)
    affected = salted_join(change_log, changed_keys, key, "left_semi", hot_keys)
    timeline = build_versions(
        affected, key, ["change_id"], HASHDIFF, "changed_at", hot_keys
    ).select(
        "change_id",
        hash_columns([key], vault.algorithm).alias(satellite.hash_key),
        key,
        HASHDIFF,
        (F.col(HASHDIFF) == "").alias("deleted"),
        F.col("changed_at").alias("valid_from"),
        "valid_to",
    )
    merges.replace_by_ids(tables, table, changed_keys, timeline)


def _get_high_watermark(stored: DataFrame, saved_watermark: str | None) -> datetime:
    if saved_watermark:
        return datetime.fromisoformat(saved_watermark)
    return stored.agg(F.max("load_ts")).first()[0] or datetime.min


def _validate_late_rows(
    late_rows: DataFrame, stored: DataFrame, key: str, hot_keys: HotKeys
) -> None:
    """Raise if a late row's hashdiff differs from the stored version as of its sort key."""
    sort_key = F.struct("load_ts", HASHDIFF).alias("_place")
    versions = stored.select(key, sort_key.alias("_since"))
    joined = as_of_join(
        late_rows.select(key, sort_key), versions, key, "_place", ["_since"], hot_keys
    )
    if conflict := joined.filter(
        "_place.hashdiff IS DISTINCT FROM _since.hashdiff"
    ).first():
        landed_at = conflict["_place"].load_ts
        raise LateLoadError(
            f"{key} {conflict[key]} changed at {landed_at}, which is already loaded"
        )


def _with_latest_version(
    rows: DataFrame, stored: DataFrame, key: str, hot_keys: HotKeys
) -> DataFrame:
    """Add the latest stored version number and hashdiff for each row's key."""
    latest = stored.groupBy(key).agg(
        F.max(F.struct("version", HASHDIFF)).alias("_last")
    )
    return salted_join(rows, latest, key, "left", hot_keys).selectExpr(
        *rows.columns,
        "zeroifnull(_last.version) AS _stored_versions",
        "_last.hashdiff AS _stored_hashdiff",
    )

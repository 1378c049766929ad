"""Derive validity periods for payloads and relationships from a full source table.

A standard satellite stores each key's distinct payloads, so A, B, A yields two unordered rows.
These timelines preserve the order. For equal landing times, the higher hashdiff counts as later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.functions.hashing import DEFAULT_ALGORITHM, hash_columns, hash_set
from strongroom.operators.entity_rows import distinct_rows, has_keys
from strongroom.operators.sequences import build_versions
from strongroom.operators.skew import find_hot_keys, salted_join_on
from strongroom.plans.entities import HASHDIFF, Entity
from strongroom.session import materialize
from strongroom.sources.tables import LANDED_AT


def satellite_history(
    source: DataFrame, satellite: Entity, algorithm: str = DEFAULT_ALGORITHM
) -> DataFrame:
    """Build SCD Type 2 history per key. Reverting to an earlier payload creates a new version."""
    key = satellite.key
    hashdiff = hash_columns(satellite.payload, algorithm).alias(HASHDIFF)
    rows = source.filter(has_keys(satellite)).select(
        key, LANDED_AT, hashdiff, *satellite.payload
    )
    order_by = [LANDED_AT, HASHDIFF, *satellite.payload]
    return build_versions(
        rows, key, order_by, HASHDIFF, LANDED_AT, find_hot_keys(source, key)
    ).select(
        hash_columns([key], algorithm).alias(satellite.hash_key),
        key,
        "version",
        HASHDIFF,
        *satellite.payload,
        F.col(LANDED_AT).alias("valid_from"),
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
    )


def multi_active_history(
    source: DataFrame, satellite: Entity, algorithm: str = DEFAULT_ALGORITHM
) -> DataFrame:
    """Build multi-active satellite history, with one row per key, version and payload.

    Payloads with the same key and landing time are active together, and a new version starts
    whenever that set changes. ``set_hashdiff`` is the hash of the whole set.
    """
    key = satellite.key
    payloads = materialize(distinct_rows(source, satellite, algorithm, by=[LANDED_AT]))
    set_hashes = payloads.groupBy(key, LANDED_AT).agg(
        hash_set(HASHDIFF, algorithm).alias("set_hashdiff")
    )
    versions = build_versions(
        set_hashes,
        key,
        [LANDED_AT],
        "set_hashdiff",
        LANDED_AT,
        find_hot_keys(source, key),
    )
    return salted_join_on(payloads, versions, [key, LANDED_AT], "inner").select(
        satellite.hash_key,
        "version",
        "set_hashdiff",
        HASHDIFF,
        *satellite.payload,
        F.col(LANDED_AT).alias("valid_from"),
        "valid_to",
    )


def link_effectivity(
    source: DataFrame,
    link: Entity,
    driving_key: str,
    algorithm: str = DEFAULT_ALGORITHM,
) -> DataFrame:
    """Build effectivity periods for a link with one active secondary key per driving key.

    For equal landing times, the highest secondary key is used. A driving key's periods have no
    gaps or overlaps, and the last is open-ended. A null secondary key does not close a period.
    """
    secondary_key = link.partner_of(driving_key)
    valid_rows = source.filter(has_keys(link))
    landings = valid_rows.groupBy(driving_key, LANDED_AT).agg(
        F.max(secondary_key).alias(secondary_key)
    )
    hot_keys = find_hot_keys(source, driving_key)
    return build_versions(
        landings, driving_key, [LANDED_AT], secondary_key, LANDED_AT, hot_keys
    ).select(
        hash_columns(link.keys, algorithm).alias(link.hash_key),
        *link.keys,
        F.col(LANDED_AT).alias("effective_from"),
        F.col("valid_to").alias("effective_to"),
    )


def multi_active_effectivity(
    source: DataFrame,
    link: Entity,
    driving_key: str,
    algorithm: str = DEFAULT_ALGORITHM,
) -> DataFrame:
    """Build effectivity periods for a link with multiple active secondary keys per driving key.

    A period opens when a secondary key lands with the driving key, and closes at the driving key's
    next landing that omits it. A null secondary key does not close a period.
    """
    join_keys = [driving_key, LANDED_AT]
    link_rows = materialize(
        source.filter(has_keys(link)).select(*link.keys, LANDED_AT).distinct()
    )
    landings = link_rows.select(*join_keys).distinct()
    hot_keys = find_hot_keys(link_rows, driving_key)
    intervals = build_versions(
        landings, driving_key, [LANDED_AT], LANDED_AT, LANDED_AT, hot_keys
    )
    # A relationship expires at the driving key's next landing, unless that landing includes it too.
    status_events = F.expr(
        f"stack(2, {LANDED_AT}, true, valid_to, false) AS (effective_from, _listed)"
    )
    states = materialize(
        salted_join_on(link_rows, intervals, join_keys, "inner")
        .select(*link.keys, status_events)
        .filter("effective_from IS NOT NULL")
        .groupBy(*link.keys, "effective_from")
        .agg(F.bool_or("_listed").alias("_listed"))
        .withColumn(link.hash_key, hash_columns(link.keys, algorithm))
    )
    key, start_col = link.hash_key, "effective_from"
    periods = build_versions(
        states, key, [start_col], "_listed", start_col, find_hot_keys(states, key)
    )
    return periods.filter("_listed").selectExpr(
        key, *link.keys, start_col, "valid_to AS effective_to"
    )

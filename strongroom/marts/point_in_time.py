"""Look up the satellite row in effect now, at fixed snapshots, or when a link first landed.

The effective row is the most recently landed one, with ties broken by the greatest hashdiff. This
requires the source's landing history: after A, B, A, the satellite alone would show B as current.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.functions.hashing import DEFAULT_ALGORITHM, hash_columns
from strongroom.operators.dedup import greatest_per_key
from strongroom.operators.entity_rows import distinct_rows, has_keys
from strongroom.operators.sequences import as_of_join, build_versions
from strongroom.operators.skew import find_hot_keys
from strongroom.plans.entities import HASHDIFF, Entity
from strongroom.sources.tables import LANDED_AT


def get_current_rows(
    source: DataFrame, satellite: Entity, algorithm: str = DEFAULT_ALGORITHM
) -> DataFrame:
    """Return each key's latest payload, last landing time and satellite row count."""
    last_landed_at = F.max(LANDED_AT).alias("last_landed_at")
    payloads = distinct_rows(source, satellite, algorithm, measures=[last_landed_at])
    latest = greatest_per_key(
        payloads.select(
            *satellite.keys, HASHDIFF, *satellite.payload, "last_landed_at"
        ),
        satellite.keys,
        ["last_landed_at", HASHDIFF],
        measures=[F.count("*").alias("satellite_rows")],
    )
    return latest.select(
        hash_columns(satellite.keys, algorithm).alias(satellite.hash_key), "*"
    )


def build_snapshots(
    source: DataFrame,
    satellite: Entity,
    snapshots: Sequence[date],
    algorithm: str = DEFAULT_ALGORITHM,
) -> DataFrame:
    """Return the hashdiff in effect at midnight and when it first landed, per key and snapshot.

    Each validity period holds an array of the snapshots it covers, exploded only at the end. This
    avoids multiplying rows before a shuffle, so daily and monthly snapshots use the same plan.
    """
    key = satellite.key
    hashdiff = hash_columns(satellite.payload, algorithm).alias(HASHDIFF)
    hashed = source.filter(has_keys(satellite)).select(key, LANDED_AT, hashdiff)
    periods = build_versions(
        hashed,
        key,
        [LANDED_AT, HASHDIFF],
        HASHDIFF,
        LANDED_AT,
        find_hot_keys(source, key),
    )
    snapshot_literals = ", ".join(
        f"TIMESTAMP_NTZ '{day}'" for day in sorted(set(snapshots))
    )
    is_effective = f"{LANDED_AT} <= midnight AND (valid_to > midnight) IS NOT FALSE"
    covered_snapshots = (
        f"filter(array({snapshot_literals}), midnight -> {is_effective})"
    )
    # A key's periods do not overlap, so each snapshot appears at most once across its arrays.
    all_covered = F.expr(
        f"flatten(collect_list(nullif({covered_snapshots}, array()))) AS _covered"
    )
    return (
        periods.groupBy(key, HASHDIFF)
        .agg(F.min(LANDED_AT).alias("first_landed_at"), all_covered)
        .withColumn(satellite.hash_key, hash_columns([key], algorithm))
        .withColumn("snapshot_date", F.explode(F.col("_covered").cast("array<date>")))
        .select("snapshot_date", satellite.hash_key, HASHDIFF, "first_landed_at")
    )


def join_satellite_as_of_link(
    link_source: DataFrame,
    link: Entity,
    satellite_source: DataFrame,
    satellite: Entity,
    algorithm: str = DEFAULT_ALGORITHM,
) -> DataFrame:
    """Join each link row to the latest satellite row at or before the link's first landing time."""
    key = satellite.key
    linked_at = F.min(LANDED_AT).alias("linked_at")
    links = distinct_rows(link_source, link, algorithm, measures=[linked_at])
    versions = satellite_source.filter(has_keys(satellite)).select(
        key,
        F.col(LANDED_AT).alias("details_landed_at"),
        hash_columns(satellite.payload, algorithm).alias(HASHDIFF),
    )
    joined = as_of_join(
        links.select(*link.keys, "linked_at"),
        versions,
        key,
        "linked_at",
        ["details_landed_at", HASHDIFF],
        find_hot_keys(link_source.select(key).union(satellite_source.select(key)), key),
    )
    hash_key = hash_columns(link.keys, algorithm).alias(link.hash_key)
    return joined.select(
        hash_key, *link.keys, "linked_at", HASHDIFF, "details_landed_at"
    )

"""Audit loads for source rows that were dropped, merged, split or orphaned.

Every audit aggregates by key before joining or comparing, so hot keys do not cause skew.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strongroom.functions.hashing import DEFAULT_ALGORITHM, hash_columns
from strongroom.functions.text import normal_key
from strongroom.operators.entity_rows import MERGED_ROWS, distinct_rows, has_keys
from strongroom.operators.frames import sum_by_label, union_all
from strongroom.plans.entities import HASHDIFF, Entity, get_referenced_hubs
from strongroom.sources.tables import LANDED_AT, Sources
from strongroom.vault.store import Vault


def reconcile_row_counts(
    vault: Vault, entities: Sequence[Entity], sources: Sources
) -> DataFrame:
    """Reconcile each entity's source row count with its null-key, duplicate and stored rows.

    Only ``vault_rows`` is counted in the vault, so a missing or duplicated row fails the check.
    """

    def count_rows(entity: Entity) -> DataFrame:
        source_df = union_all(
            sources[name].select(*entity.inputs) for name in entity.sources
        )
        null_key_count = F.count_if(~has_keys(entity)).alias("null_key_rows")
        count_dfs = [
            source_df.agg(F.count("*").alias("source_rows"), null_key_count),
            distinct_rows(source_df, entity).selectExpr(
                f"sum({MERGED_ROWS} - 1) AS repeated_rows"
            ),
            vault.read(entity).selectExpr("count(*) AS vault_rows"),
        ]
        return union_all(count_dfs, fill=True).withColumn("entity", F.lit(entity.name))

    outcomes = ["null_key_rows", "repeated_rows", "vault_rows"]
    totals_df = sum_by_label(
        vault.each(count_rows, entities), "entity", ["source_rows", *outcomes]
    )
    return totals_df.withColumn(
        "balanced", F.expr(f"source_rows = {' + '.join(outcomes)}")
    )


def compute_daily_growth(entities: Sequence[Entity], sources: Sources) -> DataFrame:
    """Return the new and cumulative row counts per entity and landing day."""
    first_day = F.min(LANDED_AT).cast("date").alias("landing_day")
    first_seen_df = union_all(
        distinct_rows(sources[entity.source], entity, measures=[first_day]).selectExpr(
            f"'{entity.name}' AS entity", "landing_day"
        )
        for entity in entities
    )
    daily_df = first_seen_df.groupBy("entity", "landing_day").agg(
        F.count("*").alias("new_rows")
    )
    cumulative_window = Window.partitionBy("entity").orderBy("landing_day")
    return daily_df.withColumn("total_rows", F.sum("new_rows").over(cumulative_window))


def find_link_orphans(
    vault: Vault, hubs: Sequence[Entity], links: Mapping[Entity, DataFrame]
) -> DataFrame:
    """Return business keys that are referenced by links but missing from the stored hubs."""
    orphan_dfs = []
    for link, link_df in links.items():
        for hub in get_referenced_hubs(link, hubs).values():
            key = hub.key
            key_counts_df = link_df.groupBy(key).agg(F.count("*").alias("link_rows"))
            orphan_df = key_counts_df.join(vault.read(hub), key, "left_anti").select(
                F.lit(link.name).alias("link"),
                F.lit(hub.name).alias("hub"),
                hash_columns([key], vault.algorithm).alias("hash_key"),
                F.col(key).alias("business_key"),
                "link_rows",
            )
            orphan_dfs.append(orphan_df)
    return union_all(orphan_dfs)


def find_hashdiff_collisions(
    source_df: DataFrame, satellite: Entity, algorithm: str = DEFAULT_ALGORITHM
) -> DataFrame:
    """Return satellite rows where distinct payloads share a hashdiff, with the collision cause."""
    payloads_df = (
        source_df.filter(has_keys(satellite)).groupBy(*satellite.inputs).count()
    )
    # The hash inputs are equal, so values of the same length can differ only by null versus ''.
    lengths = [f"length(coalesce(string(`{name}`), ''))" for name in satellite.payload]
    same_lengths = " AND ".join(f"min({length}) = max({length})" for length in lengths)
    hashdiff = hash_columns(satellite.payload, algorithm).alias(HASHDIFF)
    hashdiffs_df = payloads_df.groupBy(*satellite.keys, hashdiff).agg(
        F.count("*").alias("payloads"),
        F.sum("count").alias("source_rows"),
        F.expr(f"if({same_lengths}, 'null_or_empty', 'separator') AS cause"),
    )
    hash_key = hash_columns(satellite.keys, algorithm).alias(satellite.hash_key)
    return (
        hashdiffs_df.filter("payloads > 1").select(hash_key, "*").drop(*satellite.keys)
    )


def find_key_variants(
    source_df: DataFrame, hub: Entity, algorithm: str = DEFAULT_ALGORITHM
) -> DataFrame:
    """Map string keys that differ only by case or padding to their most frequent variant."""
    key = hub.key
    keys_df = distinct_rows(source_df, hub, algorithm).select(
        key,
        hub.hash_key,
        normal_key(key).alias("normal_key"),
        F.col(MERGED_ROWS).alias("source_rows"),
    )
    most_frequent = F.min(F.struct(-F.col("source_rows"), key))[key]
    master_keys_df = (
        keys_df.groupBy("normal_key")
        .agg(most_frequent.alias("master_key"), F.count("*").alias("_spellings"))
        .filter("_spellings > 1")
    )
    master_hash = hash_columns(["master_key"], algorithm).alias("hk_h_master")
    variants_df = keys_df.join(master_keys_df, "normal_key")
    return variants_df.select(*keys_df.columns, "master_key", master_hash)


def compare_sources(
    legacy_df: DataFrame,
    current_df: DataFrame,
    satellite: Entity,
    algorithm: str = DEFAULT_ALGORITHM,
) -> DataFrame:
    """Report, per key, whether the current source contains every version in the legacy source."""
    combined_df = union_all(
        source_df.select(*satellite.inputs, F.lit(is_legacy).alias("_is_legacy"))
        for source_df, is_legacy in ((legacy_df, True), (current_df, False))
    )
    hashdiff = hash_columns(satellite.payload, algorithm)
    versions_df = (
        combined_df.filter(has_keys(satellite))
        .groupBy(*satellite.keys, hashdiff)
        .agg(
            F.expr("any(_is_legacy) AS in_legacy"),
            F.expr("any(NOT _is_legacy) AS in_current"),
        )
    )
    counts_df = versions_df.groupBy(*satellite.keys).agg(
        F.expr("count_if(in_legacy) AS legacy_versions"),
        F.expr("count_if(in_current) AS current_versions"),
        F.expr("count_if(in_legacy AND in_current) AS shared_versions"),
    )
    status = F.expr("""CASE WHEN current_versions = 0 THEN 'only_legacy'
                WHEN legacy_versions = 0 THEN 'only_current'
                WHEN shared_versions = legacy_versions THEN 'covered'
                ELSE 'differs' END""")
    hash_key = hash_columns(satellite.keys, algorithm).alias(satellite.hash_key)
    return counts_df.select(hash_key, "*", status.alias("status"))


def find_duplicate_files(lines_df: DataFrame) -> DataFrame:
    """Return files that contain the same lines as an earlier file, along with the original.

    Each file is fingerprinted by its line count and two sums of line hashes. The sums are
    order-independent, so a file of any size can be aggregated map-side.
    """
    fingerprint = {
        "lines": F.count("*"),
        **{
            f"_sum_{n}": F.expr(f"sum(cast(xxhash64({n}, line_text) AS dec(28)))")
            for n in (1, 2)
        },
    }
    files_df = lines_df.groupBy("file_name").agg(
        F.min(LANDED_AT).alias(LANDED_AT),
        *(expr.alias(name) for name, expr in fingerprint.items()),
    )
    originals_df = files_df.groupBy(*fingerprint).agg(
        F.min(F.struct(LANDED_AT, "file_name")).alias("_first")
    )
    return (
        files_df.join(originals_df, list(fingerprint))
        .filter("file_name != _first.file_name")
        .selectExpr(
            "file_name",
            LANDED_AT,
            "lines",
            "_first.file_name AS original_file",
            f"_first.{LANDED_AT} AS original_landed_at",
        )
    )

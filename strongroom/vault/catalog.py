"""Inspect a vault's entity metadata, sample rows and refresh history."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strongroom.operators.entity_rows import union_identities
from strongroom.operators.frames import count_table, create_local_frame
from strongroom.plans.entities import HASHDIFF, Entity
from strongroom.vault.store import Vault

_CATALOG_SCHEMA = (
    "entity string, kind string, source_table string, target_lag string, "
    "refreshed_at timestamp_ntz, algorithm string, description string"
)
_DICTIONARY_SCHEMA = (
    "entity string, column_name string, column_no int, source_columns string, "
    "column_description string, entity_description string, source_system string"
)
_LOG_ENTRY_SCHEMA = (
    "number bigint, properties struct<entity: struct<name: string>, action: string, "
    "refreshed_at: string, algorithm: string>"
)
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def get_row_counts(vault: Vault, entities: Sequence[Entity]) -> DataFrame:
    """Return the ``row_count`` of each ``entity``."""
    if not entities:
        return create_local_frame(vault.spark, [], "entity string, row_count bigint")
    return count_table("entity", row_count=vault.read_by_name(entities))


def list_entities(vault: Vault, pattern: str = "%") -> DataFrame:
    """List the stored entities whose names match a case-insensitive ``LIKE`` pattern.

    The list is based on stored tables rather than declarations, and excludes internal tables.
    """
    name_regex = re.compile(
        re.escape(pattern).replace("%", ".*").replace("_", "."), re.IGNORECASE
    )
    statuses = [
        status
        for status in vault.statuses()
        if name_regex.fullmatch(status.entity.name)
    ]
    rows = [
        (
            status.entity.name,
            status.entity.kind,
            status.entity.source.upper(),
            status.entity.target_lag,
            status.refreshed_at,
            status.algorithm,
            status.entity.description,
        )
        for status in statuses
    ]
    counts_df = get_row_counts(vault, [status.entity for status in statuses])
    return create_local_frame(vault.spark, rows, _CATALOG_SCHEMA).join(
        counts_df, "entity"
    )


def build_data_dictionary(vault: Vault) -> DataFrame:
    """Return one row per stored column, with its source columns and documentation."""
    rows = []
    for entity in vault.entities():
        lineage = {name: (name,) for name in entity.attributes} | entity.hashes
        descriptions = dict(entity.column_descriptions)
        entity_metadata = entity.description or None, entity.source_system or None
        for position, name in enumerate(vault.tables.state(entity.name).columns, 1):
            column_metadata = ",".join(lineage.get(name, ())), descriptions.get(name)
            rows.append(
                (
                    entity.name,
                    name.upper(),
                    position,
                    *column_metadata,
                    *entity_metadata,
                )
            )
    return create_local_frame(vault.spark, rows, _DICTIONARY_SCHEMA)


def preview(
    vault: Vault, entities: Sequence[Entity], rows_per_entity: int = 10
) -> DataFrame:
    """Return an arbitrary sample of each entity's rows, numbered, with the full row as JSON."""
    row_json = F.to_json(F.struct("*"), _JSON_OPTIONS)

    def take_sample(entity: Entity) -> DataFrame:
        # take() stops scanning once it has enough rows; a limit inside a plan opens every file.
        df = vault.read(entity)
        sample_df = create_local_frame(
            vault.spark, df.take(rows_per_entity), df.schema.toDDL()
        )
        return sample_df.withColumn("stored_row", row_json)

    preview_df = union_identities(
        dict(zip(entities, vault.each(take_sample, entities))), "stored_row"
    )
    row_no = F.row_number().over(
        Window.partitionBy("entity").orderBy("hash_key", HASHDIFF)
    )
    return preview_df.select(
        "entity", row_no.alias("row_no"), "hash_key", HASHDIFF, "stored_row"
    )


def get_refresh_history(vault: Vault) -> DataFrame:
    """Return every completed load of each entity, for troubleshooting table freshness."""
    log_folders = [
        vault.tables.notes_folder(entity.name) for entity in vault.entities()
    ]
    log_df = vault.spark.read.schema(_LOG_ENTRY_SCHEMA).json(log_folders)
    return log_df.selectExpr(
        "properties.entity.name AS entity",
        "number AS load_no",
        "properties.action",
        "cast(properties.refreshed_at AS timestamp_ntz) AS refreshed_at",
        "properties.algorithm",
    )

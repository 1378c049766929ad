"""Build staging views that add hash columns to sources, and report rows dropped for null keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.functions.hashing import DEFAULT_ALGORITHM, hash_columns, hash_sql
from strongroom.operators.frames import union_all
from strongroom.plans.entities import HASHDIFF, HUB, LINK, SATELLITE, Entity
from strongroom.sinks.catalog import Schema
from strongroom.sources.tables import LANDED_AT, check_sources


def stage(
    source_df: DataFrame,
    entities: Sequence[Entity],
    view: str,
    algorithm: str = DEFAULT_ALGORITHM,
) -> DataFrame:
    """Add the entities' hash columns to the source, register it as a temp view and return it.

    The view is not materialized and keeps every row, including duplicates and rows with null keys.
    """
    (source_name,) = {entity.source for entity in entities}
    check_sources(entities, {source_name: source_df})
    hashes = {
        column: hash_columns(inputs, algorithm)
        for column, inputs in _get_hash_columns(entities).items()
    }
    staged_df = source_df.withColumns(
        {**hashes, "record_source": F.lit(source_name.upper())}
    )
    staged_df.createOrReplaceTempView(view)
    return staged_df


def publish_views(
    schema: Schema,
    relations: Mapping[str, str],
    entities: Sequence[Entity],
    algorithm: str = DEFAULT_ALGORITHM,
) -> list[str]:
    """Create or replace a staging view (see :func:`stage`) per source and return the view names.

    ``relations`` maps each source to a SQL relation, either a table such as ``landing.raw_orders``
    or a path. Each view, such as ``stg_orders``, is stored in the catalog, so any session can query
    it, and it reflects new source rows automatically. No view changes if any source is invalid.
    """
    spark = schema.spark
    sources = {
        name: spark.sql(f"SELECT * FROM {relation}")
        for name, relation in relations.items()
    }
    check_sources(entities, sources)
    schema.create()
    views = {name: f"stg_{name.removeprefix('raw_')}" for name in relations}
    for name, view in views.items():
        hashes = _get_hash_columns(
            [entity for entity in entities if entity.source == name]
        )
        hash_exprs = "".join(
            f"{hash_sql(inputs, algorithm)} AS {c}, " for c, inputs in hashes.items()
        )
        spark.sql(
            f"CREATE OR REPLACE VIEW {schema.qualified(view)} AS "
            f"SELECT *, {hash_exprs}'{name.upper()}' AS record_source FROM {relations[name]}"
        )
    return list(views.values())


def count_rows_per_hub_key(schema: Schema, views: Sequence[str]) -> DataFrame:
    """Return the row count and latest landing time for each hub key in the published views."""

    def count_view_rows(view: str) -> DataFrame:
        df = schema.spark.table(schema.qualified(view))
        hub_keys = [column for column in df.columns if column.startswith("hk_h_")]
        return (
            df.unpivot(LANDED_AT, hub_keys, "hash_column", "hash_key")
            .groupBy(F.lit(view.upper()).alias("view_name"), "hash_column", "hash_key")
            .agg(
                F.count("*").alias("view_rows"),
                F.max(LANDED_AT).alias("last_landed_at"),
            )
        )

    return union_all(map(count_view_rows, views))


def null_key_rows(source_df: DataFrame, entities: Sequence[Entity]) -> DataFrame:
    """Return rows with null keys, once per entity that drops them, with the missing key names."""
    keys = dict.fromkeys(key for entity in entities for key in entity.keys)
    stack_args = ", ".join(
        f"'{entity.name}', {_missing_keys_expr(entity)}" for entity in entities
    )
    return (
        source_df.filter(" OR ".join(f"`{key}` IS NULL" for key in keys))
        .selectExpr(
            f"stack({len(entities)}, {stack_args}) AS (entity, missing_keys)", "*"
        )
        .filter("missing_keys != ''")
    )


def _missing_keys_expr(entity: Entity) -> str:
    null_checks = ", ".join(
        f"if(`{key}` IS NULL, '{key}', NULL)" for key in entity.keys
    )
    return f"concat_ws(',', {null_checks})"


def _get_hash_columns(entities: Sequence[Entity]) -> dict[str, tuple[str, ...]]:
    """Map hash columns to their inputs: hub keys (named as in links), link keys, then hashdiffs."""
    sorted_entities = sorted(entities, key=lambda entity: entity.name)
    hubs, links, satellites = (
        [e for e in sorted_entities if e.kind == k] for k in (HUB, LINK, SATELLITE)
    )
    hashes = {column: (key,) for link in links for column, key in link.hub_keys.items()}
    for entity in hubs + satellites:
        if entity.keys not in hashes.values():
            short_name = entity.hash_key.replace("hk_h_hub_", "hk_h_")
            hashes[entity.hash_key if short_name in hashes else short_name] = (
                entity.keys
            )
    hashes.update({link.hash_key: link.keys for link in links})
    for satellite in satellites:
        suffix = f"_{satellite.name.lower()}" if len(satellites) > 1 else ""
        hashes[HASHDIFF + suffix] = satellite.payload
    return hashes

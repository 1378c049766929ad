"""Raw vault storage: one table per entity, with metadata on how and when it was built."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strongroom.functions.hashing import (
    DEFAULT_ALGORITHM,
    hash_columns,
    resolve_algorithm,
)
from strongroom.functions.times import utc
from strongroom.operators.digests import repartition_by_bucket, repartition_packed
from strongroom.operators.entity_rows import (
    build_rows,
    derived_hashes,
    estimate_rows,
    hash_expressions,
    identifying_columns,
)
from strongroom.operators.skew import split_by_ids
from strongroom.plans.entities import Entity
from strongroom.session import (
    DEFAULT_THREADS,
    Item,
    Result,
    run_concurrently,
    get_shared_folder,
    make_unique_name,
)
from strongroom.sinks import merges
from strongroom.sinks.tables import COLUMN_COMMENTS, COMMENT, SOURCE_SYSTEM, TableStore
from strongroom.sources.tables import Sources, check_sources

log = logging.getLogger(__name__)

# Prepended to a business key name to form the name of the table that tracks its erased IDs.
ERASED_PREFIX = "ERASED_"


class DefinitionMismatchError(ValueError):
    """Raised when a load would mix rows built under different definitions."""


@dataclass(frozen=True)
class EntityStatus:
    """Build metadata for a stored entity.

    Attributes:
        entity: The entity definition at build time.
        algorithm: The hash algorithm it was built with.
        refreshed_at: The time of the last refresh.
        details: Metadata recorded by loads since the last rebuild, such as a run ID.
    """

    entity: Entity
    algorithm: str
    refreshed_at: datetime
    details: Mapping[str, Any]


class Vault:
    """Manage the entity tables in the ``<base>_raw_vault`` schema, which is created on demand.

    Args:
        spark: The Spark session.
        base: The schema name prefix.
        location: The root directory for tables. Defaults to a directory in the Spark warehouse.
        algorithm: The vault-wide hash algorithm. Defaults to that of the stored entities, or MD5.
        buckets: A fixed bucket count for rebuilt tables, or 0 to disable bucketing. By default, a
            table is bucketed by its keys from its first append, with a count based on its size,
            so that appends never shuffle existing rows.
        threads: The number of entities to load concurrently.
    """

    def __init__(
        self,
        spark: SparkSession,
        base: str,
        location: str | None = None,
        *,
        algorithm: str | None = None,
        buckets: int | None = None,
        threads: int = DEFAULT_THREADS,
    ) -> None:
        self.spark = spark
        self.base = base
        self.schema = f"{base}_raw_vault".lower()
        self.buckets = buckets
        self.threads = threads
        location = (
            location or f"{spark.conf.get('spark.sql.warehouse.dir')}/{self.schema}.db"
        )
        self.tables = TableStore(spark, self.schema, location)
        self.algorithm = resolve_algorithm(algorithm or self._stored_algorithm())
        self.each(self.tables.catch_up, self.tables.names())

    @classmethod
    def scratch(cls, spark: SparkSession, **options: Any) -> Vault:
        """Create an empty vault in the session's shared directory."""
        base = make_unique_name("scratch")
        return cls(spark, base, f"{get_shared_folder(spark)}/{base}", **options)

    def read(self, entity: Entity) -> DataFrame:
        """Return a snapshot of the entity's table that is unaffected by later loads."""
        return self.tables.read(entity.name)

    def read_all(
        self, entities: Sequence[Entity] | None = None
    ) -> dict[Entity, DataFrame]:
        """Return a DataFrame for each entity, defaulting to all stored entities."""
        entities = self.entities() if entities is None else entities
        return dict(zip(entities, self.each(self.read, entities)))

    def read_by_name(self, entities: Sequence[Entity]) -> dict[str, DataFrame]:
        """Return a DataFrame for each entity, keyed by entity name."""
        return {entity.name: df for entity, df in self.read_all(entities).items()}

    def register(self) -> None:
        """Register all stored tables for SQL access in a session whose catalog lacks them."""
        self.each(self.tables.register, self.tables.names())

    def status(self, name: str) -> EntityStatus | None:
        """Return the entity's build metadata, or None for a missing or non-entity table."""
        state = self.tables.state(name)
        if not state or "entity" not in state.properties:
            return None
        details = dict(state.properties)
        entity = Entity(**details.pop("entity"))
        algorithm = details.pop("algorithm")
        refreshed_at = datetime.fromisoformat(details.pop("refreshed_at"))
        return EntityStatus(entity, algorithm, refreshed_at, details)

    def statuses(self) -> list[EntityStatus]:
        """Return the status of every stored entity."""
        return [status for status in map(self.status, self.tables.names()) if status]

    def entities(self) -> list[Entity]:
        """Return the definitions the stored entities were built with."""
        return [status.entity for status in self.statuses()]

    def is_built_as(self, entity: Entity, status: EntityStatus | None) -> bool:
        """Return whether the stored entity matches the current definition and hash algorithm."""
        if status is None:
            return False
        return status.algorithm == self.algorithm and status.entity.builds_like(entity)

    def rebuild(
        self,
        entities: Sequence[Entity],
        sources: Sources,
        load_ts: datetime | None = None,
        *,
        for_appends: bool = False,
        **details: Any,
    ) -> None:
        """Fully refresh the entities from the sources. All validation runs before any write.

        ``for_appends`` buckets the tables up front, which avoids a rewrite on the first append.
        """
        load_ts = utc(load_ts)
        check_sources(entities, sources)
        self._refuse_mixed_algorithms(entities)
        row_counts = (
            estimate_rows(entities, sources)
            if for_appends and self.buckets is None
            else {}
        )

        def rebuild_entity(entity: Entity) -> None:
            df = build_rows(entity, sources, load_ts, self.algorithm, with_keys=True)
            if entity in row_counts:
                buckets = merges.buckets_for_rows(self.spark, row_counts[entity])
                self._replace(
                    entity, self._dealt(entity, df, buckets), buckets, load_ts, details
                )
            else:
                bucketed_df = self._dealt(entity, df, self._buckets_for(entity))
                self.store(
                    entity, bucketed_df.select(*entity.columns), load_ts, **details
                )

        self.each(rebuild_entity, entities)

    def append(
        self,
        entities: Sequence[Entity],
        sources: Sources,
        load_ts: datetime | None = None,
        **details: Any,
    ) -> None:
        """Run an insert-only load: append new rows and create missing tables.

        The sources only need to contain the current batch and must not change during the load.
        Existing rows keep their load timestamp. Rerunning a full or interrupted load is idempotent.
        """
        load_ts = utc(load_ts)
        check_sources(entities, sources)
        statuses = {entity: self.status(entity.name) for entity in entities}
        missing = [entity for entity, status in statuses.items() if not status]
        for entity, status in statuses.items():
            if status and not self.is_built_as(entity, status):
                raise DefinitionMismatchError(
                    f"{entity.name} has another stored definition; rebuild it"
                )
        if missing:
            self._refuse_mixed_algorithms(missing)
        row_counts = estimate_rows(entities, sources) if self.buckets is None else {}

        def append_entity(entity: Entity) -> None:
            df = build_rows(entity, sources, load_ts, self.algorithm, with_keys=True)
            if entity in missing:
                buckets = self.buckets
                if buckets is None:
                    buckets = merges.buckets_for_rows(self.spark, row_counts[entity])
                self._replace(
                    entity, self._dealt(entity, df, buckets), buckets, load_ts, details
                )
            else:
                self._append(entity, df, row_counts.get(entity, 0), load_ts, details)

        self.each(append_entity, entities)

    def store(
        self,
        entity: Entity,
        rows: DataFrame,
        refreshed_at: datetime | None = None,
        **details: Any,
    ) -> None:
        """Overwrite an entity's table with prebuilt rows and replace all of its metadata."""
        self._replace(entity, rows, self._buckets_for(entity), refreshed_at, details)

    def replace_keys(
        self,
        entity: Entity,
        keys: DataFrame,
        rows: DataFrame,
        load_ts: datetime | None = None,
    ) -> None:
        """Replace all rows for the given business keys with ``rows``.

        Existing rows keep their load timestamp. Only partitions with these keys are rewritten.
        """
        join_keys = list(entity.identity)
        timestamp_exprs = {
            name: F.coalesce("_loaded", name) for name in entity.time_columns
        }

        def build_replacement_rows(stored_df: DataFrame) -> DataFrame:
            load_ts_df = stored_df.select(
                *join_keys, F.col(entity.time_columns[0]).alias("_loaded")
            )
            joined_df = self.without_erased(entity, rows).join(
                load_ts_df, join_keys, "left"
            )
            return joined_df.withColumns(timestamp_exprs).select(*entity.columns)

        hash_keys_df = keys.select(
            hash_columns(entity.keys, self.algorithm).alias(entity.hash_key)
        )
        properties = self._properties(entity, "merged", load_ts, {})
        merges.update_by_ids(
            self.tables, entity.name, hash_keys_df, build_replacement_rows, properties
        )

    def without_erased(self, entity: Entity, rows: DataFrame) -> DataFrame:
        """Filter out satellite rows that belong to erased IDs. Applied on every load."""
        erasure_table = ERASED_PREFIX + "_".join(entity.keys)
        if not entity.payload or not self.tables.state(erasure_table):
            return rows
        hash_key_col = hash_columns(entity.keys, self.algorithm).alias(entity.hash_key)
        erased_df = self.tables.read(erasure_table).select(hash_key_col).distinct()
        return split_by_ids(rows, erased_df, erased_df.count())[1]

    def redeclare(self, entity: Entity) -> None:
        """Update a stored entity's tags, tests, lag or documentation without changing its data."""
        status = self.status(entity.name)
        if not self.is_built_as(entity, status):
            raise DefinitionMismatchError(
                f"{entity.name} is not stored with these rows; rebuild it"
            )
        properties = self._properties(entity, "altered", status.refreshed_at, {})
        self.tables.set_properties(entity.name, properties)

    def rewrite(self, entity: Entity, rows: DataFrame, action: str) -> None:
        """Overwrite an entity's rows, preserving its bucketing and metadata."""
        state = self.tables.state(entity.name)
        properties = {**state.properties, "action": action}
        self.tables.replace(
            entity.name, rows, properties, state.bucket_by, state.buckets
        )
        log.info("%s %s.%s", action, self.schema, entity.name)

    def mark_fresh(self, entity: Entity, refreshed_at: datetime | None = None) -> None:
        """Record that the entity was found to be up to date."""
        properties = self._properties(entity, "unchanged", refreshed_at, {})
        self.tables.set_properties(entity.name, properties)

    def each(
        self, func: Callable[[Item], Result], items: Iterable[Item]
    ) -> list[Result]:
        """Apply ``func`` to the items concurrently. Hash keys make all entities independent."""
        return run_concurrently(self.spark, func, items, self.threads)

    def _dealt(self, entity: Entity, rows: DataFrame, buckets: int) -> DataFrame:
        """Repartition new rows (with business keys) by bucket to avoid a shuffle on write."""
        if not buckets:
            return rows
        hash_exprs = hash_expressions(entity, self.algorithm)
        return repartition_by_bucket(
            rows, identifying_columns(entity, rows.schema), buckets, hash_exprs
        )

    def _replace(
        self,
        entity: Entity,
        rows: DataFrame,
        buckets: int,
        refreshed_at: datetime | None,
        details: Mapping[str, Any],
    ) -> None:
        rows = self.without_erased(entity, rows.select(*entity.columns))
        bucket_by = identifying_columns(entity, rows.schema) if buckets else ()
        properties = self._properties(entity, "rebuilt", refreshed_at, details)
        self.tables.replace(entity.name, rows, properties, bucket_by, buckets)
        log.info("rebuilt %s.%s", self.schema, entity.name)

    def _append(
        self,
        entity: Entity,
        rows: DataFrame,
        batch_size: int,
        load_ts: datetime,
        details: Mapping[str, Any],
    ) -> None:
        tables = self.tables
        name = entity.name
        keys = identifying_columns(entity, rows.schema)
        filtered_df = self.without_erased(entity, rows)
        properties = self._properties(entity, "appended", load_ts, details)
        buckets = (
            merges.get_resized_bucket_count(tables, name, batch_size)
            if self.buckets is None
            else 0
        )
        if not buckets:
            hash_exprs = hash_expressions(entity, self.algorithm)
            new_df = merges.find_new_rows(tables, name, filtered_df, keys, hash_exprs)
            tables.append(name, new_df.select(*entity.columns), properties)
            return

        def merge_new_rows(stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
            """Merge in the batch, reusing the rebucketing shuffle to drop already stored rows."""
            union_df = stored_df.withColumn("_new", F.lit(False))
            union_df = union_df.unionByName(batch_df.withColumn("_new", F.lit(True)))
            derived = derived_hashes(entity, self.algorithm)
            bucketed_df = repartition_packed(
                union_df, keys, buckets, entity.hashes, derived
            )
            flagged_df = bucketed_df.withColumn(
                "_unseen", F.min("_new").over(Window.partitionBy(*keys))
            )
            return flagged_df.filter("_unseen OR NOT _new").select(*entity.columns)

        batch_df = filtered_df.select(*entity.columns)
        tables.append_and_rebucket(
            name, batch_df, properties, keys, buckets, merge_new_rows
        )

    def _properties(
        self,
        entity: Entity,
        action: str,
        refreshed_at: datetime | None,
        details: Mapping[str, Any],
    ) -> dict[str, Any]:
        return {
            **details,
            "entity": entity.to_dict(),
            "algorithm": self.algorithm,
            "refreshed_at": utc(refreshed_at).isoformat(),
            "action": action,
            COMMENT: entity.description,
            COLUMN_COMMENTS: dict(entity.column_descriptions),
            SOURCE_SYSTEM: entity.source_system,
        }

    def _stored_algorithm(self) -> str:
        return next((status.algorithm for status in self.statuses()), DEFAULT_ALGORITHM)

    def _buckets_for(self, entity: Entity) -> int:
        if self.buckets is not None:
            return self.buckets
        state = self.tables.state(entity.name)
        return state.buckets if state else 0

    def _refuse_mixed_algorithms(self, entities_to_rebuild: Sequence[Entity]) -> None:
        names = {entity.name for entity in entities_to_rebuild}
        for status in self.statuses():
            if status.entity.name not in names and status.algorithm != self.algorithm:
                raise DefinitionMismatchError(
                    f"{status.entity.name} is hashed with {status.algorithm} and would not join "
                    f"tables hashed with {self.algorithm}; rebuild or rekey the whole vault"
                )

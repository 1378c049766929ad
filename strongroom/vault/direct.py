"""Create individual tables outside a pipeline run, and report on them for manual verification.

The legacy customer hub and satellite were set up this way, and are still recreated this way.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from strongroom.operators.frames import create_local_frame, union_all
from strongroom.plans.entities import HASHDIFF, Entity
from strongroom.sources.tables import Sources, get_source_names
from strongroom.vault.catalog import get_row_counts
from strongroom.vault.store import Vault

log = logging.getLogger(__name__)


def set_up(
    vault: Vault,
    entities: Sequence[Entity],
    sources: Sources,
    load_ts: datetime | None = None,
) -> DataFrame:
    """Log one source's row count and schema, create its entities, and return all row counts."""
    (source_name,) = get_source_names(entities)
    label = f"{entities[0].origin().rpartition('.')[2]} row count"
    source_count = sources[source_name].count()
    log.info("%s: %d; columns: %s", label, source_count, sources[source_name].dtypes)
    vault.rebuild(entities, sources, load_ts)
    log.info("tables in %s: %s", vault.schema, vault.tables.schema.tables())
    source_count_df = create_local_frame(
        vault.spark, [(label, source_count)], "label string, row_count bigint"
    )
    return source_count_df.union(get_row_counts(vault, entities))


def create(
    vault: Vault, entity: Entity, sources: Sources, load_ts: datetime | None = None
) -> DataFrame:
    """Create or replace one table, log the schema's tables, and return a status and row count."""
    vault.rebuild([entity], sources, load_ts)
    status = f"{entity.name} created"
    row_count = vault.read(entity).count()
    log.info("%s: %d rows", status, row_count)
    log.info("tables in %s: %s", vault.schema, vault.tables.schema.tables())
    return create_local_frame(
        vault.spark, [(status, row_count)], "status string, row_count bigint"
    )


def summarize_tables(vault: Vault, entities: Sequence[Entity]) -> DataFrame:
    """Return each table's name and row count, with the report label ``SUMMARY``."""
    counts_df = get_row_counts(vault, entities)
    return counts_df.selectExpr(
        "'SUMMARY' AS report", "entity AS table_name", "row_count"
    )


def verify(vault: Vault, entities: Sequence[Entity]) -> DataFrame:
    """Log the :func:`summarize_tables` report, and return all rows without their load timestamps.

    Load timestamps vary between runs; dropping them lets two builds be compared row by row.
    """
    for row in summarize_tables(vault, entities).collect():
        log.info("%s %s: %d rows", *row)
    entity_dfs = (
        df.drop(*entity.time_columns).selectExpr(f"'{entity.name}' AS table_name", "*")
        for entity, df in vault.read_all(entities).items()
    )
    combined_df = union_all(entity_dfs, fill=True)
    return (
        combined_df.fillna("", [HASHDIFF])
        if HASHDIFF in combined_df.columns
        else combined_df
    )

"""Build hub, link and satellite rows from source rows, with one shuffle and no join.

Rows are deduplicated by hash, not by value. When equal hashes imply equal values, rows are
grouped by value and hashed after deduplication: the shuffle then carries short keys instead of
hex digests, and each key is hashed once however often it repeats.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
)

from strongroom import settings
from strongroom.functions.hashing import DEFAULT_ALGORITHM, hash_columns
from strongroom.functions.times import timestamp, utc
from strongroom.operators.frames import estimate_size_bytes, union_all
from strongroom.plans.entities import HASHDIFF, Entity
from strongroom.sources.tables import Sources, check_sources, get_source_names

MERGED_ROWS = "_merged_rows"

# Types whose string form is never empty, never contains the separator, and is unique per value.
# Floats are excluded: grouping merges 0.0 and -0.0, whose string forms differ.
_PLAIN_TYPES = (IntegralType, DecimalType, DateType, TimestampNTZType, BooleanType)


def has_keys(entity: Entity) -> Column:
    """Return a predicate for rows whose business keys are all non-null. ``''`` is a valid key."""
    return F.expr(" AND ".join(f"`{key}` IS NOT NULL" for key in entity.keys))


def hash_expressions(
    entity: Entity, algorithm: str = DEFAULT_ALGORITHM
) -> dict[str, Column]:
    """Map each of the entity's hash columns to its expression over the source columns."""
    return {
        name: hash_columns(inputs, algorithm) for name, inputs in entity.hashes.items()
    }


def derived_hashes(
    entity: Entity, algorithm: str = DEFAULT_ALGORITHM
) -> dict[str, Column]:
    """Return expressions for the hashes that can be recomputed from the entity's stored columns."""
    hashes = hash_expressions(entity, algorithm)
    stored_cols = set(entity.attributes)
    return {
        name: hashes[name]
        for name, inputs in entity.hashes.items()
        if set(inputs) <= stored_cols
    }


def estimate_rows(entities: Sequence[Entity], sources: Sources) -> dict[Entity, int]:
    """Estimate each entity's row count with a single scan of each source.

    A source whose size in bytes is below the rows-per-bucket setting is too small to be worth
    scanning and counts as empty.
    """
    row_counts = dict.fromkeys(entities, 0)
    for name in get_source_names(entities):
        source_df, consumers = sources[name], [
            entity for entity in row_counts if name in entity.sources
        ]
        if estimate_size_bytes(source_df) < settings.BUCKET_ROWS.get(
            source_df.sparkSession
        ):
            continue
        count_exprs = (
            F.approx_count_distinct(F.xxhash64(*entity.inputs)) for entity in consumers
        )
        for entity, count in zip(consumers, source_df.agg(*count_exprs).first()):
            row_counts[entity] += count
    return row_counts


def identifying_columns(entity: Entity, schema: StructType) -> tuple[str, ...]:
    """Return the narrowest stored columns that identify rows exactly as the entity's hashes do."""
    if not entity.payload and _is_concat_unambiguous(entity.keys, schema):
        return entity.keys
    return entity.identity


def distinct_rows(
    source_df: DataFrame,
    entity: Entity,
    algorithm: str = DEFAULT_ALGORITHM,
    by: Sequence[str] = (),
    measures: Sequence[Column] = (),
) -> DataFrame:
    """Deduplicate source rows by entity identity and ``by``, dropping rows with null keys.

    The result contains the entity's hashes and inputs, ``by``, the ``measures`` (aggregates over
    the merged source rows) and the source row count, ``MERGED_ROWS``. When different values have
    the same hash, the greatest are kept. Columns the caller does not select are never computed.
    """
    valid_df = source_df.filter(has_keys(entity))
    measures = [F.expr(f"count(*) AS {MERGED_ROWS}"), *measures]
    hashes = hash_expressions(entity, algorithm)
    ambiguous_hashes = [
        name
        for name in entity.identity
        if not _is_concat_unambiguous(entity.hashes[name], valid_df.schema)
    ]
    if not ambiguous_hashes:
        return _group_by_values(valid_df, entity, by, measures).withColumns(hashes)

    unhashed_keys = () if entity.hash_key in ambiguous_hashes else entity.keys
    pre_shuffle_hashes = entity.identity[1:] if unhashed_keys else entity.identity
    values = F.struct(*(name for name in entity.inputs if name not in unhashed_keys))
    return (
        valid_df.withColumns({name: hashes.pop(name) for name in pre_shuffle_hashes})
        .groupBy(*unhashed_keys, *pre_shuffle_hashes, *by)
        .agg(F.max(values).alias("_values"), *measures)
        .select("*", "_values.*")
        .drop("_values")
        .withColumns(hashes)
    )


def build_rows(
    entity: Entity,
    sources: Sources,
    load_ts: datetime | None = None,
    algorithm: str = DEFAULT_ALGORITHM,
    with_keys: bool = False,
) -> DataFrame:
    """Lazily build the entity's table from the current source data.

    ``with_keys`` adds a satellite's business keys, so every hash can be recomputed from its row.
    """
    check_sources([entity], sources)
    extra_cols = [
        key for key in entity.keys if with_keys and key not in entity.attributes
    ]
    if not entity.further_sources:
        deduped_df = distinct_rows(sources[entity.source], entity, algorithm)
        return with_technical_columns(deduped_df, entity, load_ts, keep=extra_cols)

    ranked_df = union_all(
        sources[name].select(*entity.inputs, F.lit(rank).alias("_rank"))
        for rank, name in enumerate(entity.sources)
    )
    deduped_df = distinct_rows(
        ranked_df, entity, algorithm, measures=[F.min("_rank").alias("_rank")]
    )
    record_source = F.lit([entity.origin(name) for name in entity.sources])[
        F.col("_rank")
    ]
    return with_technical_columns(
        deduped_df, entity, load_ts, record_source, extra_cols
    )


def with_technical_columns(
    df: DataFrame,
    entity: Entity,
    load_ts: datetime | None = None,
    record_source: Column | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Add the load timestamp and record source, and select the entity's columns plus ``keep``."""
    timestamps = [timestamp(utc(load_ts))] * len(entity.time_columns)
    record_source = F.lit(entity.origin()) if record_source is None else record_source
    projected_df = df.select(
        *entity.hashes, *entity.attributes, *timestamps, record_source, *keep
    )
    return projected_df.toDF(*entity.columns, *keep)


def union_identities(tables: Mapping[Entity, DataFrame], *columns: str) -> DataFrame:
    """Union the tables, projected to ``entity``, ``hash_key``, ``hashdiff`` and ``columns``.

    The hashdiff is ``''`` for hubs and links.
    """
    return union_all(
        df.selectExpr(
            f"'{entity.name}' AS entity",
            f"{entity.hash_key} AS hash_key",
            HASHDIFF if entity.payload else f"'' AS {HASHDIFF}",
            *columns,
        )
        for entity, df in tables.items()
    )


def _group_by_values(
    df: DataFrame, entity: Entity, by: Sequence[str], measures: Sequence[Column]
) -> DataFrame:
    """Group by the raw inputs, merging null and ``''`` payloads because they hash the same."""
    types = _column_types(df.schema)
    string_cols = [
        name
        for name in entity.payload
        if name not in entity.keys and _is_default_collation_string(types[name])
    ]
    if not string_cols:
        return df.groupBy(*entity.inputs, *by).agg(*measures)
    (string_col,) = string_cols
    return (
        df.withColumns(
            {
                "_filled": F.isnotnull(string_col),
                string_col: F.coalesce(string_col, F.lit("")),
            }
        )
        .groupBy(*entity.inputs, *by)
        .agg(F.expr("bool_or(_filled) AS _filled"), *measures)
        .withColumn(string_col, F.expr(f"if(_filled, `{string_col}`, NULL)"))
        .drop("_filled")
    )


def _column_types(schema: StructType) -> dict[str, DataType]:
    return {field.name.lower(): field.dataType for field in schema}


def _is_default_collation_string(data_type: DataType) -> bool:
    """Check for a default-collation string; other collations can treat different bytes as equal."""
    return data_type == StringType()


def _is_concat_unambiguous(columns: Sequence[str], schema: StructType) -> bool:
    """Check that concatenating the columns is reversible: at most one may contain ``|``."""
    types = _column_types(schema)
    non_plain_types = [
        types[name] for name in columns if not isinstance(types[name], _PLAIN_TYPES)
    ]
    return len(non_plain_types) <= 1 and all(
        map(_is_default_collation_string, non_plain_types)
    )

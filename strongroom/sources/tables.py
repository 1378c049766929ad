"""Read raw tables by name and validate them before a load.

Loads take their sources as a plain mapping from name to DataFrame, so any source Spark can read
is supported. The functions here cover the two common locations: a folder and a catalog schema.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, TimestampType, VariantType

from strongroom.functions.times import timestamp
from strongroom.plans.entities import Entity
from strongroom.session import run_concurrently

Sources = Mapping[str, DataFrame]

LANDED_AT = "landed_at"
RESERVED_COLUMNS = ("load_ts", "record_source")

_UTC_ALIASES = ("UTC", "Etc/UTC", "GMT", "Z", "+00:00")


class SourceError(ValueError):
    """Raised when a source is missing or invalid for the entity that reads it."""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be one file or a folder of files."""
    try:
        return _lowercase_columns(spark.read.parquet(f"{folder}/{name}.parquet"))
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise SourceError(f"source {name} is not in {folder}") from error
        raise


def read_folder(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read tables from a folder. Files are listed eagerly, so a run sees one snapshot per table."""
    names = list(dict.fromkeys(names))
    tables = run_concurrently(
        spark, lambda name: read_table(spark, folder, name), names
    )
    return dict(zip(names, tables))


def read_catalog(
    spark: SparkSession, schema: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read the named tables from a catalog schema, such as ``landing`` or ``lake.landing``."""
    names = list(dict.fromkeys(names))
    if missing := [
        name for name in names if not spark.catalog.tableExists(f"{schema}.{name}")
    ]:
        raise SourceError(f"source {', '.join(missing)} is not in schema {schema}")
    return {name: _lowercase_columns(spark.table(f"{schema}.{name}")) for name in names}


def get_folder_relations(folder: str, names: Iterable[str]) -> dict[str, str]:
    """Return a SQL relation for each named table in a folder. Every query lists the files again."""
    return {
        name: f"parquet.`{folder.replace('`', '``')}/{name}.parquet`" for name in names
    }


def get_source_names(entities: Iterable[Entity]) -> list[str]:
    """Return the distinct names of the source tables that the entities read."""
    return list(dict.fromkeys(name for entity in entities for name in entity.sources))


def business_keys(entities: Iterable[Entity], source_name: str) -> list[str]:
    """Return the source columns that any of the entities uses as a business key."""
    source_entities = (entity for entity in entities if source_name in entity.sources)
    return list(dict.fromkeys(key for entity in source_entities for key in entity.keys))


def filter_by_landing_time(
    df: DataFrame, since: datetime | None = None, before: datetime | None = None
) -> DataFrame:
    """Return the rows with a landing time in ``[since, before)``. Both bounds are optional."""
    if since:
        df = df.filter(F.col(LANDED_AT) >= timestamp(since))
    if before:
        df = df.filter(F.col(LANDED_AT) < timestamp(before))
    return df


def filter_sources_by_landing_time(
    sources: Sources, since: datetime | None = None, before: datetime | None = None
) -> dict[str, DataFrame]:
    """Apply :func:`filter_by_landing_time` to every source to select a load or a past snapshot."""
    return {
        name: filter_by_landing_time(df, since, before) for name, df in sources.items()
    }


def build_load_windows(
    cutoffs: Iterable[datetime],
) -> list[tuple[datetime | None, datetime | None]]:
    """Return consecutive ``(since, before)`` load windows that together cover all time."""
    boundaries = [None, *sorted(cutoffs), None]
    return list(zip(boundaries, boundaries[1:]))


def check_sources(entities: Iterable[Entity], sources: Sources) -> None:
    """Validate the entities' sources, raising a single SourceError that lists all errors."""
    errors = []
    for entity in entities:
        for name in entity.sources:
            source_errors = (
                _find_validation_errors(entity, sources[name])
                if name in sources
                else ["is missing"]
            )
            errors += [
                f"{entity.name}: source {name} {error}" for error in source_errors
            ]
    if errors:
        raise SourceError("; ".join(errors))


def _find_validation_errors(entity: Entity, source_df: DataFrame) -> list[str]:
    column_types = {field.name.lower(): field.dataType for field in source_df.schema}
    errors = [
        f"has the technical column {name}"
        for name in entity.technical_columns
        if name in column_types
    ]
    for name in entity.inputs:
        if name not in column_types:
            errors.append(f"lacks the column {name}")
        elif isinstance(
            column_types[name], (ArrayType, MapType, StructType, VariantType)
        ):
            errors.append(f"has the nested column {name}, which cannot be hashed")
        elif isinstance(column_types[name], TimestampType) and not _is_utc(
            source_df.sparkSession
        ):
            errors.append(
                f"has the timestamp {name}, whose hash needs a session in UTC"
            )
    return errors


def _is_utc(spark: SparkSession) -> bool:
    return spark.conf.get("spark.sql.session.timeZone") in _UTC_ALIASES


def _lowercase_columns(df: DataFrame) -> DataFrame:
    names = [name.lower() for name in df.columns]
    return df if names == df.columns else df.toDF(*names)

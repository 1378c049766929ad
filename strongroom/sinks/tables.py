"""Parquet tables that can be replaced without downtime for readers.

Overwriting a table in place breaks running queries and loses the data if the job fails. Instead,
Spark writes new data to a new folder, and the catalog table, or its rewritten partitions, are
then pointed at that folder::

    <location>/<table>/data_<id>/part-*.parquet
    <location>/<table>/loads/0000000002.json

The JSON commit file marks the load as complete and lets a new session find the table without a
metastore. The catalog is updated after the commit; if the writer stops in between,
:meth:`TableStore.catch_up` completes the update. A table supports one writer at a time. Nothing is
deleted here; :meth:`TableStore.unused_folders` lists what a retention job may remove.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from itertools import accumulate
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from strongroom.operators.frames import create_local_frame
from strongroom.session import PARQUET_OPTIONS, make_unique_name
from strongroom.sinks.catalog import (
    IDENTIFIER,
    PARTITION,
    Schema,
    normalize_identifier,
    quote_literal,
)
from strongroom.sinks.files import Files

# Load properties that are also published to the catalog: the table comment, the column comments
# and the source system.
COMMENT = "comment"
COLUMN_COMMENTS = "column_comments"
SOURCE_SYSTEM = "source_system"

_LOAD_PROPERTY = "strongroom.load"


class MissingTableError(LookupError):
    """Raised when a table has no committed load."""


@dataclass(frozen=True)
class TableState:
    """Table metadata as of the latest committed load.

    Attributes:
        number: The table version, incremented by each committed load.
        columns: Column names mapped to their data types.
        folder: The data folder, relative to the table root.
        properties: Arbitrary metadata saved by the writer, such as the refresh time.
        partitions: For a partitioned table, the data folder that holds each partition.
        bucket_by: For a bucketed table, the columns it can be joined on without a shuffle.
        buckets: The number of buckets.
    """

    number: int
    columns: dict[str, str]
    folder: str
    properties: dict[str, Any] = field(default_factory=dict)
    partitions: dict[str, str] | None = None
    bucket_by: Sequence[str] = ()
    buckets: int = 0

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def definition(self) -> str:
        """The ``CREATE TABLE`` clauses, excluding the table name and location."""
        comments = self.properties.get(COLUMN_COMMENTS, {})
        column_defs = (
            f"`{c}` {dtype}{_comment_clause(comments.get(c))}"
            for c, dtype in self.columns.items()
        )
        sql = f"({', '.join(column_defs)}) USING parquet{_comment_clause(self.properties.get(COMMENT))}"
        if self.partitions is not None:
            sql += f" PARTITIONED BY ({PARTITION} bigint)"
        if self.buckets:
            keys = ", ".join(f"`{name}`" for name in self.bucket_by)
            sql += (
                f" CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {self.buckets} BUCKETS"
            )
        return sql

    def followed_by(
        self, properties: Mapping[str, Any] | None, **changes: Any
    ) -> TableState:
        """Return the state for the next load, merging ``properties`` into the existing ones."""
        merged_properties = {**self.properties, **(properties or {})}
        return replace(
            self, number=self.number + 1, properties=merged_properties, **changes
        )


class TableStore:
    """Read and write the tables of ``schema``, stored under ``location``."""

    def __init__(self, spark: SparkSession, schema: str, location: str) -> None:
        self.spark = spark
        self.files = Files(spark, location)
        self.location = self.files.root
        self.schema = Schema(spark, schema, self.location)

    def names(self) -> list[str]:
        """Return the uppercase names of all tables with a committed load."""
        folders = filter(IDENTIFIER.fullmatch, self.files.names(self.location))
        return [name.upper() for name in folders if self.state(name)]

    def state(self, name: str) -> TableState | None:
        """Return the table's current state, or None if it has no committed load."""
        _, commit = self.files.last_note(self.notes_folder(name))
        return TableState(**commit) if commit else None

    def notes_folder(self, name: str) -> str:
        """Return the table's commit log folder, which holds one JSON line per committed load."""
        return f"{self._root(name)}/loads"

    def read(self, name: str, partitions: Collection[int] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later loads."""
        state = self._require(name)
        folders = self._folders(name, state, partitions)
        if not folders:
            return create_local_frame(self.spark, [], state.ddl)
        # Without the option, Spark would treat scans from before and after an append as identical.
        return (
            self.spark.read.schema(state.ddl)
            .option("load", state.number)
            .parquet(*folders)
        )

    def read_for_join(self, name: str) -> DataFrame:
        """Like :meth:`read`, but read bucketed tables via the catalog so Spark can use the buckets."""
        if not self._require(name).buckets:
            return self.read(name)
        return self.spark.table(self.register(name))

    def size(self, name: str) -> int:
        """Return the size of the table's current data in bytes."""
        return sum(map(self.files.size, self._folders(name, self._require(name))))

    def is_larger(self, name: str, threshold_bytes: int) -> bool:
        """Return whether the table exceeds ``threshold_bytes``, checking as few folders as possible."""
        sizes = map(self.files.size, self._folders(name, self._require(name)))
        return any(
            running_total > threshold_bytes for running_total in accumulate(sizes)
        )

    def replace(
        self,
        name: str,
        rows: DataFrame,
        properties: Mapping[str, Any] | None = None,
        bucket_by: Sequence[str] = (),
        buckets: int = 0,
    ) -> None:
        """Create the table or replace its data and properties. ``rows`` may derive from the table.

        The table is partitioned if ``rows`` has a ``partition_id`` column.
        """
        old_state = self.state(name)
        if old_state is None:
            # Another owner's table with the same name may be stored in the target folder.
            self.schema.check_owned(name)
        new_state = TableState(
            number=old_state.number + 1 if old_state else 1,
            columns=_get_column_types(rows),
            folder=make_unique_name("data"),
            properties=dict(properties or {}),
            bucket_by=bucket_by,
            buckets=buckets,
        )
        path = f"{self._root(name)}/{new_state.folder}"
        if PARTITION in rows.columns:
            new_state = replace(
                new_state,
                partitions=self._write_partitions(name, rows, new_state.folder),
            )
        elif buckets:
            # Spark only writes buckets to a table. Dropping an external table keeps its files.
            self.schema.create()
            staging_table = self.schema.qualified(make_unique_name("draft"))
            writer = _parquet_writer(rows.repartition(buckets, *bucket_by))
            writer.bucketBy(buckets, *bucket_by).sortBy(*bucket_by).saveAsTable(
                staging_table, path=path
            )
            self.spark.sql(f"DROP TABLE {staging_table}")
        else:
            _parquet_writer(rows).save(path)
        self._finish(name, old_state, new_state)

    def replace_partitions(
        self,
        name: str,
        rows: DataFrame,
        partitions: Collection[int],
        properties: Mapping[str, Any] | None = None,
    ) -> None:
        """Replace partitions with rows that have a ``partition_id``, creating the table if missing."""
        old_state = self.state(name)
        if old_state is None:
            self.replace(name, rows, properties)
            return
        _validate_schema(name, rows, old_state)
        written = self._write_partitions(name, rows, make_unique_name("data"))
        retained = {
            key: folder
            for key, folder in old_state.partitions.items()
            if int(key) not in partitions
        }
        if overlap := sorted(written.keys() & retained.keys()):
            raise ValueError(
                f"{name}: the partitions {overlap} got rows but were to be kept"
            )
        self._finish(
            name,
            old_state,
            old_state.followed_by(properties, partitions=retained | written),
        )

    def append(
        self, name: str, rows: DataFrame, properties: Mapping[str, Any] | None = None
    ) -> None:
        """Append rows to an unpartitioned table.

        A job that fails while committing may leave a partial write, so only append rows that
        have been deduplicated against the table.
        """
        old_state = self._require(name)
        _validate_schema(name, rows.drop(PARTITION), old_state)
        rows = rows.select(*old_state.columns)
        # A unique attempt id stops this job from committing task output left by a killed job.
        attempt_options = {
            "mapreduce.job.application.attempt.id": str(1 + secrets.randbits(30))
        }
        if old_state.buckets:
            writer = _parquet_writer(
                rows.repartition(old_state.buckets, *old_state.bucket_by)
            )
            writer.options(**attempt_options).insertInto(self.register(name))
        else:
            path = f"{self._root(name)}/{old_state.folder}"
            _parquet_writer(rows).options(**attempt_options).mode("append").save(path)
        self._finish(name, old_state, old_state.followed_by(properties))

    def append_and_rebucket(
        self,
        name: str,
        rows: DataFrame,
        properties: Mapping[str, Any] | None,
        bucket_by: Sequence[str],
        buckets: int,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append rows and rebucket the whole table in a single load.

        ``merge_fn`` receives the existing and incoming rows and returns those to keep (default: all).
        """
        old_state = self._require(name)
        _validate_schema(name, rows, replace(old_state, partitions=None))
        merged_properties = old_state.followed_by(properties).properties
        existing_df = self.read(name)
        merged_df = (
            merge_fn(existing_df, rows) if merge_fn else existing_df.unionByName(rows)
        )
        self.replace(name, merged_df, merged_properties, bucket_by, buckets)

    def set_properties(self, name: str, properties: Mapping[str, Any]) -> None:
        """Update the table's properties without modifying its data."""
        old_state = self._require(name)
        self._finish(name, old_state, old_state.followed_by(properties))

    def register(self, name: str) -> str:
        """Sync the catalog with the table's committed state and return its qualified name."""
        state = self._require(name)
        qualified_name = self.schema.qualified(name)
        if self.schema.properties(name).get(_LOAD_PROPERTY) == self._label(name, state):
            self.spark.catalog.refreshTable(qualified_name)
        else:
            self._point_catalog(name, None, state)
        return qualified_name

    def catch_up(self, name: str) -> None:
        """Sync the catalog if a writer stopped between committing a load and updating the catalog."""
        root, _, version = (
            self.schema.properties(name).get(_LOAD_PROPERTY, "").rpartition("#")
        )
        if root == self._root(name) and int(version) != self._require(name).number:
            self.register(name)

    def unused_folders(self, name: str) -> list[str]:
        """List the folders of old versions, replaced partitions and uncommitted loads.

        The catalog is synced first, so it does not reference them either. They can be removed once
        all readers and writers that started earlier have finished.
        """
        state = self._require(name)
        root = self._root(name)
        self.catch_up(name)
        used_folders = {state.folder, *(state.partitions or {}).values()}
        active_paths = self._folders(name, state)
        candidates = {
            f"{root}/{f}"
            for f in self.files.names(root, "data_*")
            if f not in used_folders
        }
        for path in (f"{root}/{folder}" for folder in used_folders):
            candidates |= {
                f"{path}/{child}" for child in self.files.names(path, f"{PARTITION}=*")
            }
        return sorted(candidates.difference(active_paths))

    def _root(self, name: str) -> str:
        return f"{self.location}/{normalize_identifier(name)}"

    def _require(self, name: str) -> TableState:
        state = self.state(name)
        if state is None:
            raise MissingTableError(f"{self.schema.name}.{name} has not been loaded")
        return state

    def _partition_folders(self, name: str, state: TableState) -> dict[int, str]:
        return {
            int(key): f"{self._root(name)}/{folder}/{PARTITION}={key}"
            for key, folder in (state.partitions or {}).items()
        }

    def _folders(
        self, name: str, state: TableState, partitions: Collection[int] | None = None
    ) -> list[str]:
        if state.partitions is None:
            return [f"{self._root(name)}/{state.folder}"]
        folders = self._partition_folders(name, state)
        return [
            path
            for key, path in folders.items()
            if partitions is None or key in partitions
        ]

    def _write_partitions(
        self, name: str, rows: DataFrame, folder: str
    ) -> dict[str, str]:
        path = f"{self._root(name)}/{folder}"
        _parquet_writer(rows).partitionBy(PARTITION).save(path)
        written = self.files.names(path, f"{PARTITION}=*")
        return {child.removeprefix(f"{PARTITION}="): folder for child in written}

    def _finish(
        self, name: str, old_state: TableState | None, new_state: TableState
    ) -> None:
        self.files.add_note(
            self.notes_folder(name), new_state.number, asdict(new_state)
        )
        self._point_catalog(name, old_state, new_state)

    def _point_catalog(
        self, name: str, old_state: TableState | None, new_state: TableState
    ) -> None:
        """Point the catalog at the new state, recording the table version there as the last step."""
        folder = f"{self._root(name)}/{new_state.folder}"
        catalog_properties = self.schema.point_table(name, new_state.definition, folder)
        if new_state.partitions is not None:
            if old_state and catalog_properties.get(_LOAD_PROPERTY) == self._label(
                name, old_state
            ):
                old_partitions = self._partition_folders(name, old_state)
            else:
                old_partitions = dict.fromkeys(self.schema.partitions(name), "")
            self.schema.point_partitions(
                name, old_partitions, self._partition_folders(name, new_state)
            )
        source_system = new_state.properties.get(SOURCE_SYSTEM, "")
        self.schema.set_properties(
            name,
            {
                _LOAD_PROPERTY: self._label(name, new_state),
                SOURCE_SYSTEM: source_system,
            },
        )

    def _label(self, name: str, state: TableState) -> str:
        return f"{self._root(name)}#{state.number}"


def _comment_clause(comment: str | None) -> str:
    return f" COMMENT {quote_literal(comment)}" if comment else ""


def _parquet_writer(rows: DataFrame) -> DataFrameWriter:
    return rows.write.format("parquet").options(**PARQUET_OPTIONS)


def _get_column_types(rows: DataFrame) -> dict[str, str]:
    return {name: data_type for name, data_type in rows.dtypes if name != PARTITION}


def _validate_schema(name: str, rows: DataFrame, state: TableState) -> None:
    """Raise ValueError on a column or partitioning mismatch, which would corrupt the table."""
    if _get_column_types(rows) != state.columns:
        raise ValueError(
            f"{name} has the columns {state.columns}, not {_get_column_types(rows)}"
        )
    if (PARTITION in rows.columns) != (state.partitions is not None):
        raise ValueError(
            f"{name}: append to plain tables, and replace the partitions of others"
        )

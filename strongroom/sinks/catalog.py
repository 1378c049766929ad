"""Register output folders as external tables for SQL access. All operations are metadata-only."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

PARTITION = "partition_id"
IDENTIFIER = re.compile(r"\w+", re.ASCII)

_DEFINITION_PROPERTY = "strongroom.definition"


class Schema:
    """A schema in the session catalog, created lazily with its first table."""

    def __init__(self, spark: SparkSession, name: str, location: str) -> None:
        self.spark = spark
        self.name = normalize_identifier(name)
        self.location = location

    def create(self) -> None:
        location = quote_literal(self.location)
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{self.name}` LOCATION {location}")

    def qualified(self, table: str) -> str:
        """Return the quoted, schema-qualified table name."""
        return f"`{self.name}`.`{normalize_identifier(table)}`"

    def has(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(table))

    def tables(self) -> list[str]:
        """Return the sorted, uppercase names of the tables registered in this schema."""
        rows = self.spark.sql(f"SHOW TABLES IN `{self.name}`").collect()
        return sorted(row.tableName.upper() for row in rows if not row.isTemporary)

    def properties(self, table: str) -> dict[str, str]:
        """Return the table properties, or an empty dict if the table does not exist."""
        if not self.has(table):
            return {}
        return dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(table)}").collect()
        )

    def check_owned(self, table: str) -> dict[str, str]:
        """Return the table's properties, raising if it exists but this library didn't create it."""
        properties = self.properties(table)
        if _DEFINITION_PROPERTY not in properties and self.has(table):
            raise ValueError(
                f"{self.name}.{table} exists and was not created by this library"
            )
        return properties

    def point_table(self, table: str, definition: str, folder: str) -> dict[str, str]:
        """Set a table's location and return its properties, or ``{}`` if it was (re)created."""
        name = self.qualified(table)
        location = quote_literal(folder)
        # Store a hash: Spark redacts properties that look like credentials, as column names can.
        digest = hashlib.sha256(definition.encode()).hexdigest()
        properties = self.check_owned(table)
        if properties.get(_DEFINITION_PROPERTY) == digest:
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
            return properties
        if properties:
            self.spark.sql(f"DROP TABLE {name}")
        self.create()
        properties_clause = f"TBLPROPERTIES ('{_DEFINITION_PROPERTY}' = '{digest}')"
        self.spark.sql(
            f"CREATE TABLE {name} {definition} LOCATION {location} {properties_clause}"
        )
        return {}

    def set_properties(self, table: str, properties: Mapping[str, str]) -> None:
        pairs = ", ".join(
            f"{quote_literal(key)} = {quote_literal(value)}"
            for key, value in properties.items()
        )
        self.spark.sql(
            f"ALTER TABLE {self.qualified(table)} SET TBLPROPERTIES ({pairs})"
        )

    def partitions(self, table: str) -> list[int]:
        """Return the partition IDs registered in the catalog for a partitioned table."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.qualified(table)}").collect()
        return [int(spec.removeprefix(f"{PARTITION}=")) for (spec,) in rows]

    def point_partitions(
        self, table: str, old_paths: Mapping[int, str], new_paths: Mapping[int, str]
    ) -> None:
        """Add, relocate and drop partitions to match ``new_paths``. This is idempotent."""
        alter_table = f"ALTER TABLE {self.qualified(table)}"
        for partition_id, folder in new_paths.items() - old_paths.items():
            spec = f"PARTITION ({PARTITION}={partition_id})"
            location = quote_literal(folder)
            if partition_id not in old_paths:
                self.spark.sql(
                    f"{alter_table} ADD IF NOT EXISTS {spec} LOCATION {location}"
                )
            self.spark.sql(f"{alter_table} {spec} SET LOCATION {location}")
        for partition_id in old_paths.keys() - new_paths.keys():
            self.spark.sql(
                f"{alter_table} DROP IF EXISTS PARTITION ({PARTITION}={partition_id})"
            )


def normalize_identifier(name: str) -> str:
    """Lowercase a schema or table name, raising if it is not a valid catalog identifier."""
    if not IDENTIFIER.fullmatch(name):
        raise ValueError(
            f"{name!r} cannot name a schema or table; use letters, digits and '_'"
        )
    return name.lower()


def quote_literal(value: str) -> str:
    """Escape and quote a value as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"

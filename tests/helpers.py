"""Helpers for building small source tables and comparing results."""

from __future__ import annotations

import hashlib
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from strongroom.sources.schemas import SCHEMAS

RUN_TIME_COLUMNS = {"load_ts", "effective_ts", "dwh_valid_ts", "refreshed_at"}


def day(day_of_year):
    """Return midnight on the given day of 2024 (1-based)."""
    return datetime(2024, 1, 1) + timedelta(days=day_of_year - 1)


def digest(*values, algorithm="md5"):
    """Hash the values with a pure Python implementation of the vault's hashing convention."""
    text = "|".join("" if value is None else str(value) for value in values)
    return hashlib.new(algorithm, text.encode()).hexdigest()


def row_multiset(rows, *columns):
    """Count the occurrences of each row, optionally projected to the given columns."""
    return Counter(map(tuple, (rows.select(*columns) if columns else rows).collect()))


def values(rows, column):
    return sorted(value for (value,) in rows.select(column).collect())


def get_physical_plan(rows):
    """Return the physical plan as a string."""
    return rows._jdf.queryExecution().executedPlan().toString()


def busiest_task(rows):
    """Return the fraction of rows in the largest partition."""
    sizes = Counter(
        row.task for row in rows.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(sizes.values()) / sizes.total()


def find_shuffled_scans(rows):
    """Return the scans in the physical plan that feed into a shuffle."""

    def walk(node, is_shuffled):
        children = node.children()
        if is_shuffled and children.isEmpty():
            yield node.toString()
        for i in range(children.size()):
            yield from walk(
                children.apply(i), is_shuffled or node.nodeName() == "Exchange"
            )

    return list(walk(rows._jdf.queryExecution().executedPlan().initialPlan(), False))


def record_calls(monkeypatch, target, name):
    """Spy on a function or method, returning a list that collects ``(args, result)`` per call."""
    original, calls = getattr(target, name), []

    def spy(*args):
        result = original(*args)
        calls.append((args, result))
        return result

    monkeypatch.setattr(target, name, spy)
    return calls


def source_table(name, rows):
    """Build an Arrow source table from dicts. Audit timestamps default to day 1, the rest to null."""
    defaults = {"landed_at": day(1), "changed_at": day(1)}
    return pa.Table.from_pylist(
        [defaults | row for row in rows], to_arrow_schema(SCHEMAS[name])
    )


def source(spark, name, rows):
    return spark.createDataFrame(source_table(name, rows), SCHEMAS[name])


def write_source_file(folder, name, rows):
    """Append the rows to a source as a new Parquet file and return its path."""
    path = Path(folder, f"{name}.parquet", f"{uuid4().hex}.parquet")
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(source_table(name, rows), path)
    return path


def connect_duckdb(folder):
    """Return a DuckDB connection with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def assert_matches_sql(rows, sql, folder):
    """Assert that values and types match the SQL result. Run timestamps need only be non-null."""
    connection = connect_duckdb(folder)
    connection.register("result", rows.toArrow())
    connection.execute("CREATE TABLE actual AS FROM result")
    connection.execute(f"CREATE TABLE expected AS {sql}")
    actual_types, expected_types = (
        {row[0]: row[1] for row in connection.execute(f"DESCRIBE {table}").fetchall()}
        for table in ("actual", "expected")
    )
    for column in (actual_types.keys() & RUN_TIME_COLUMNS) - expected_types.keys():
        assert actual_types.pop(column) == "TIMESTAMP"
        assert not connection.execute(f"FROM actual WHERE {column} IS NULL").fetchall()
    assert actual_types == expected_types

    columns = ", ".join(f'"{name}"' for name in expected_types)
    unexpected, missing = (
        connection.execute(
            f"FROM (SELECT {columns} FROM {a} EXCEPT ALL SELECT {columns} FROM {b}) LIMIT 5"
        ).fetchall()
        for a, b in (("actual", "expected"), ("expected", "actual"))
    )
    assert (unexpected, missing) == ([], []), folder

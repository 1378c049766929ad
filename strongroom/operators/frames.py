"""Helpers to create, union, size and count DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame], fill: bool = False) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. ``fill`` sets missing columns to null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=fill), dfs)


def create_local_frame(
    spark: SparkSession, rows: Iterable[Sequence[Any]], ddl: str
) -> DataFrame:
    """Create a small DataFrame from local rows, such as one row per entity.

    Converting through Arrow produces a local relation, which can be read without a Python worker.
    """
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which assumes the worst case without statistics."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def count_table(label_col: str, **dfs_by_column: Mapping[str, DataFrame]) -> DataFrame:
    """Count named DataFrames in one query, with one row per name and one count column per keyword.

    ``count_table("entity", before=old, after=new)`` returns the columns entity, before and after.
    """
    count_dfs = (
        df.agg(F.lit(name).alias(label_col), F.expr(f"count(*) AS {column}"))
        for column, dfs in dfs_by_column.items()
        for name, df in dfs.items()
    )
    return sum_by_label(count_dfs, label_col, dfs_by_column)


def sum_by_label(
    dfs: Iterable[DataFrame], label_col: str, columns: Iterable[str]
) -> DataFrame:
    """Sum ``columns`` across the DataFrames by ``label_col``, treating missing values as 0."""
    combined_df = union_all(dfs, fill=True)
    sum_exprs = {
        c: f"zeroifnull(sum({c}))" if c in combined_df.columns else "0L"
        for c in columns
    }
    return combined_df.groupBy(label_col).agg(
        *(F.expr(expr).alias(name) for name, expr in sum_exprs.items())
    )

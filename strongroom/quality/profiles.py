"""Exact source profiles for pre-load validation and key selection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.operators.frames import count_table, create_local_frame, union_all
from strongroom.sources.tables import RESERVED_COLUMNS, Sources

_DESCRIPTION_SCHEMA = (
    "table_name string, column_name string, column_no int, data_type string"
)


def describe_sources(sources: Sources) -> DataFrame:
    """List each source column with its data type, reserved-name flag and table row count."""
    counts_df = count_table("table_name", row_count=sources)
    is_reserved = F.col("column_name").isin(*RESERVED_COLUMNS)
    return (
        _get_column_metadata(sources)
        .withColumn("reserved", is_reserved)
        .join(counts_df, "table_name")
    )


def profile_columns(sources: Sources) -> DataFrame:
    """Compute each column's null count, distinct count, top value frequency and uniqueness."""
    frequencies_df = union_all(
        _count_values(table, df) for table, df in sources.items()
    )
    stats_df = frequencies_df.groupBy("table_name", "column_no").agg(
        F.expr("sum(_rows) AS row_count"),
        F.expr("sum(if(_is_null, _rows, 0)) AS null_rows"),
        F.expr("count_if(NOT _is_null) AS distinct_values"),
        F.expr("max(if(_is_null, 0, _rows)) AS top_value_rows"),
    )
    return (
        _get_column_metadata(sources)
        .join(stats_df, ["table_name", "column_no"], "left")
        .drop("column_no", "data_type")
        .fillna(0)
        .withColumn(
            "is_unique", F.expr("row_count > 0 AND distinct_values = row_count")
        )
    )


def _get_column_metadata(sources: Sources) -> DataFrame:
    rows = [
        (table, column.lower(), position, data_type)
        for table, df in sources.items()
        for position, (column, data_type) in enumerate(df.dtypes, 1)
    ]
    return create_local_frame(
        next(iter(sources.values())).sparkSession, rows, _DESCRIPTION_SCHEMA
    )


def _count_values(table: str, df: DataFrame) -> DataFrame:
    """Count rows per column and value. Each column is read once and grouped in its native type."""
    return union_all(
        df.groupBy(F.col(f"`{column}`").alias("_value"))
        .count()
        .selectExpr(
            f"'{table}' AS table_name",
            f"{position} AS column_no",
            "_value IS NULL AS _is_null",
            "count AS _rows",
        )
        for position, column in enumerate(df.columns, 1)
    )

"""Parse order feed lines into typed columns and record why each invalid line was rejected.

Lines are comma-separated, without quoting or trimming. Spark's CSV reader is too lenient for
this format: it accepts padded and signed numbers, and silently drops a third decimal place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructType,
)

from strongroom.sources.schemas import ORDER_LINE
from strongroom.sources.tables import LANDED_AT

OK = "ok"
HEADER = "header"
BAD_FIELD_COUNT = "bad_field_count"
BAD_VALUE = "bad_value"
EARLIEST_DATE = "1900-01-01"


def parse_lines(lines_df: DataFrame, schema: StructType = ORDER_LINE) -> DataFrame:
    """Parse ``line_text``, adding a ``status`` column and one typed column per schema field.

    Empty fields become null. The typed columns are null unless the status is ``ok``, and malformed
    lines never fail the job. Streaming DataFrames are also supported.
    """
    line = F.col("line_text")
    fields = F.col("_fields")
    pattern = ",".join(f"(?:{_field_pattern(field.dataType)})?" for field in schema)
    is_valid = line.rlike(rf"\A{pattern}\z")
    for position, field in enumerate(schema):
        if isinstance(field.dataType, DateType):
            is_valid &= _is_empty_or_real_date(F.get(fields, position))
    status = (
        F.when(line.startswith(f"{schema[0].name.upper()},"), HEADER)
        .when(is_valid, OK)
        .when(F.size(fields) != len(schema), BAD_FIELD_COUNT)
        .otherwise(BAD_VALUE)
    )
    typed_columns = {
        field.name: F.when(
            (F.col("status") == OK) & (F.get(fields, position) != ""),
            F.get(fields, position).try_cast(field.dataType),
        )
        for position, field in enumerate(schema)
    }
    return (
        lines_df.withColumn("_fields", F.split(line, ",", -1))
        .withColumn("status", status)
        .withColumns(typed_columns)
        .drop("_fields")
    )


def sound_rows(parsed: DataFrame, schema: StructType = ORDER_LINE) -> DataFrame:
    """Return the valid (``ok``) lines with the same columns as the order source."""
    return parsed.filter(F.col("status") == OK).select(*schema.names, LANDED_AT)


def bad_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines to quarantine with their text, file and reason. Headers are excluded."""
    return parsed.filter(F.col("status").isin(BAD_FIELD_COUNT, BAD_VALUE)).select(
        "line_id", "file_name", "line_text", F.col("status").alias("reason"), LANDED_AT
    )


def file_tallies(parsed: DataFrame) -> DataFrame:
    """Count each file's header, valid and invalid lines, and its valid lines without an order id."""
    status = F.col("status")
    return parsed.groupBy("file_name").agg(
        F.count_if(status == HEADER).alias("header_lines"),
        F.count_if(status == OK).alias("sound_lines"),
        F.count_if(status.isin(BAD_FIELD_COUNT, BAD_VALUE)).alias("bad_lines"),
        F.count_if((status == OK) & F.col("order_id").isNull()).alias("keyless_lines"),
    )


def _field_pattern(data_type: DataType) -> str:
    if isinstance(data_type, LongType):
        return "[0-9]{1,18}"
    if isinstance(data_type, DateType):
        return "[0-9]{4}-[0-9]{2}-[0-9]{2}"
    if isinstance(data_type, DecimalType):
        integer_part = f"-?[0-9]{{1,{data_type.precision - data_type.scale}}}"
        return (
            rf"{integer_part}(?:\.[0-9]{{1,{data_type.scale}}})?"
            if data_type.scale
            else integer_part
        )
    if isinstance(data_type, StringType):
        return "[^,]+"
    raise ValueError(f"a feed cannot have a field of type {data_type.simpleString()}")


def _is_empty_or_real_date(text: Column) -> Column:
    in_range = text.try_cast("date") >= F.lit(EARLIEST_DATE).cast("date")
    return (text == "") | in_range.eqNullSafe(True)

"""Read a raw table as a streaming file source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from strongroom import settings
from strongroom.sinks.files import Files, escape_glob
from strongroom.sources.schemas import SCHEMAS


def read_stream(
    spark: SparkSession, folder: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Stream ``<folder>/<name>.parquet`` with the given schema, defaulting to its declared one."""
    path = f"{folder}/{name}.parquet"
    if Files(spark, folder).is_file(path):
        # Spark only streams folders and globs, and does not discover partition columns under a glob.
        path = f"{escape_glob(folder)}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(schema or SCHEMAS[name])
        .option("maxBytesPerTrigger", settings.BATCH_BYTES.get(spark))
        # By default, Spark silently skips files that are a week older than the newest file.
        .option("maxFileAge", "36500d")
        .parquet(path)
    )

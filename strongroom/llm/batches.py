"""Process Arrow batches in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 2**21

# Transferring a batch to Python keeps several copies of it in memory, all off-heap.
TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
TRANSFER_BYTES = 8 * 2**20


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], ddl: str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition.

    Sets the batch size limit to ``TRANSFER_BYTES`` unless the session already has one. The setting
    is not restored, because Spark only reads it when the result is evaluated.
    """
    conf = df.sparkSession.conf
    if conf.get(TRANSFER_SETTING, None) is None:
        conf.set(TRANSFER_SETTING, TRANSFER_BYTES)
    return df.mapInArrow(func, ddl)


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Batches:
    """Yield non-empty slices of at most ``max_bytes``. An oversized row gets its own slice."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > max_bytes:
            yield from slice_batches(
                [batch[: len(batch) // 2], batch[len(batch) // 2 :]], max_bytes
            )
        elif len(batch):
            yield batch


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def rows_of(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in batch.columns))


def rows_to_batch(rows: Iterable[Sequence[Any]], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def flat_map(
    df: DataFrame, func: Callable[..., Iterable[tuple]], ddl: str
) -> DataFrame:
    """Call ``func`` with each row's values and flatten the rows it returns."""
    schema = arrow_schema(ddl)

    def flat_map_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            yield rows_to_batch(
                (result for row in rows_of(batch) for result in func(*row)), schema
            )

    return map_batches(df, flat_map_batches, ddl)

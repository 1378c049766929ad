"""Process a stream with ``foreachBatch``, storing its checkpoints alongside the tables."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from strongroom.vault.store import Vault


def batch_writer(
    vault: Vault,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch`` with each micro-batch and its id, on any trigger.

    A writer with the same name resumes from the last checkpoint, replaying any unfinished batch.
    """
    checkpoint_path = f"{vault.tables.location}/stream-progress/{name}"
    return stream_df.writeStream.option(
        "checkpointLocation", checkpoint_path
    ).foreachBatch(process_batch)


def run_to_end(writer: DataStreamWriter) -> None:
    """Process all currently available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def start(writer: DataStreamWriter, interval: timedelta) -> StreamingQuery:
    """Start a query that processes available data immediately, then every ``interval`` until stopped."""
    processing_time = f"{interval // timedelta(milliseconds=1)} milliseconds"
    return writer.trigger(processingTime=processing_time).start()

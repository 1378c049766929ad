"""Helpers for Spark session setup, shared scratch storage and concurrent job execution."""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
DEFAULT_THREADS = 12

SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Loads hash short keys after the shuffle, so even small partitions are expensive to process.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Loading all entities overflows the default codegen cache, limiting reuse by the next load.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression would take longer than query planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

PARQUET_OPTIONS = {
    # Hex digests are 50% redundant; zstd compresses this away but snappy does not.
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    # Digests have high cardinality, so fall back from dictionary encoding early.
    "parquet.dictionary.page.size": str(64 * 2**10),
}


def build_session(
    app_name: str = "strongroom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. Cluster sizing is left to ``spark-submit`` or ``settings``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, which all executors share and which survives executor loss."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="strongroom-"))
    return sc.getCheckpointDir()


def make_unique_name(prefix: str) -> str:
    """Generate a folder, schema or run name that is unique across writers."""
    return f"{prefix}_{uuid4().hex[:12]}"


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique scratch path under the shared folder."""
    return f"{get_shared_folder(spark)}/{make_unique_name(prefix)}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to the shared folder as Parquet and read it back.

    This truncates lineage, freezes partition-dependent values, protects against executor loss,
    and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    scratch_path = make_scratch_path(spark, "step")
    rows.write.options(**PARQUET_OPTIONS).parquet(scratch_path)
    return spark.read.schema(rows.schema).parquet(scratch_path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    threads: int = DEFAULT_THREADS,
) -> list[Result]:
    """Apply ``func`` concurrently, submitting items and returning results in input order.

    On failure, pending items are skipped and running items finish before the error is raised.
    """
    items = list(items)
    if threads == 1 or len(items) <= 1:
        return [func(item) for item in items]
    failed = threading.Event()

    def run_unless_failed(item: Item) -> Result | None:
        if failed.is_set():
            return None
        try:
            return func(item)
        except BaseException:
            failed.set()
            raise

    with ThreadPoolExecutor(threads) as pool:
        # Wrap per item so that each job gets its own copy of the caller's job group.
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_unless_failed), item)
            for item in items
        ]
    return [future.result() for future in futures]

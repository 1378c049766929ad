"""A content-addressed web archive that deduplicates payloads and restores WARC records exactly.

The ``payloads`` table stores distinct payloads, keyed and bucketed by SHA-256. The ``heads`` table
stores each record's raw header and payload hash (``address``). Joining the two reconstructs the
records byte for byte. Because the payloads are bucketed, the join only shuffles the headers.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator
from io import BufferedReader, RawIOBase
from itertools import chain, groupby, islice
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.llm.batches import (
    Batches,
    arrow_schema,
    rows_to_batch,
    map_batches,
    rows_of,
    slice_batches,
)
from strongroom.llm.columns import content_hash
from strongroom.llm.lookups import find_common_keys
from strongroom.llm.warc_records import RECORD_END, Record, WarcError, read_records
from strongroom.operators.frames import union_all
from strongroom.operators.skew import is_hot, salted_join, get_shuffle_partitions
from strongroom.session import make_scratch_path, make_unique_name
from strongroom.sinks.merges import append_new_rows
from strongroom.sinks.tables import TableStore

GZIP_MAGIC = b"\x1f\x8b"
RECORD_BATCH_SIZE = 256


class Archive:
    """The two archive tables, stored under ``location`` and registered in the SQL ``schema``."""

    def __init__(
        self, spark: SparkSession, location: str, schema: str = "web_archive"
    ) -> None:
        self.tables = TableStore(spark, schema, location)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Archive:
        """Create an empty archive in the shared scratch directory."""
        return cls(
            spark, make_scratch_path(spark, "archive"), make_unique_name("archive")
        )

    def add(self, records: DataFrame) -> None:
        """Store records with ``head`` and ``payload`` columns, as from :func:`read_warc_files`."""
        headers = records.select(
            "head", payload_hash(F.col("payload")).alias("address")
        )
        self.add_parts(headers, records)

    def add_parts(self, headers: DataFrame, payloads: DataFrame) -> None:
        """Insert headers (``head``, ``address``) and payloads (``payload``) not already stored.

        Payloads are written first, so an interrupted call leaves no orphaned headers. The call is
        idempotent.
        """
        distinct_payloads = (
            payloads.filter(F.length("payload") > 0)
            .select(content_hash(F.col("payload")).alias("address"), "payload")
            .dropDuplicates(["address"])
        )
        if self.tables.state("payloads"):
            existing = self.tables.read_for_join("payloads")
            self.tables.append(
                "payloads", distinct_payloads.join(existing, "address", "left_anti")
            )
        else:
            buckets = get_shuffle_partitions(payloads)
            self.tables.replace(
                "payloads", distinct_payloads, bucket_by=["address"], buckets=buckets
            )
        record_key = content_hash(F.concat("head", F.coalesce("address", F.lit(b""))))
        keyed = headers.select(record_key.alias("identity"), "head", "address")
        append_new_rows(
            self.tables, "heads", keyed.dropDuplicates(["identity"]), ["identity"]
        )

    def records(self) -> DataFrame:
        """Return every stored ``record``. Evaluation fails if a payload is missing or corrupt."""
        headers = self.tables.read("heads").select("head", "address")
        payloads = self.tables.read_for_join("payloads")
        hot_keys = find_common_keys(headers, "address")
        is_hot_key = is_hot("address", hot_keys)
        parts = [
            headers.filter(F.isnull("address")).withColumn("payload", F.lit(b"")),
            headers.filter(F.isnotnull("address") & ~is_hot_key).join(
                payloads, "address", "left"
            ),
        ]
        if hot_keys:
            hot_headers = headers.filter(is_hot_key)
            hot_payloads = payloads.filter(is_hot_key)
            parts.append(
                salted_join(hot_headers, hot_payloads, "address", "left", hot_keys)
            )
        hash_matches = payload_hash(F.col("payload")).eqNullSafe(F.col("address"))
        error_msg = F.concat(F.lit("missing or damaged payload "), F.hex("address"))
        record = F.when(hash_matches, F.concat("head", "payload", F.lit(RECORD_END)))
        return union_all(parts).select(
            record.otherwise(F.raise_error(error_msg)).alias("record")
        )

    def write_files(self, output_dir: str, compression: str = "gzip") -> None:
        """Write all records as WARC files to a new directory, one file per task."""
        # The text writer copies bytes unchanged and appends the WARC record terminator to each row.
        strip_terminator = (
            f"string(substring(record, 1, length(record) - {len(RECORD_END)}))"
        )
        self.records().selectExpr(strip_terminator).write.text(
            output_dir, compression, RECORD_END.decode()
        )


def payload_hash(payload: Column) -> Column:
    """Return the payload's content hash, or null for an empty payload, which is not stored."""
    return F.when(F.length(payload) > 0, content_hash(payload))


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``head`` and ``payload`` of each record from plain or gzipped WARC files.

    Files named ``*.gz``, the usual crawl format, are streamed and have no size limit. Other files
    are loaded fully into a task's memory and must be under 2 GB. An empty file yields no records,
    and a malformed file fails the job with an error that names it.
    """
    ddl = "head binary, payload binary"
    schema = arrow_schema(ddl)

    def parse_batches(batches: Batches) -> Batches:
        rows = chain.from_iterable(map(rows_of, slice_batches(batches)))
        for file_path, file_rows in groupby(rows, itemgetter(0)):
            records = _read_file_records(file_path, map(itemgetter(1), file_rows))
            while batch_rows := [
                record[:2] for record in islice(records, RECORD_BATCH_SIZE)
            ]:
                yield rows_to_batch(batch_rows, schema)

    file_path = F.col("_metadata.file_path")
    is_gzipped = F.col("_metadata.file_name").endswith(".gz")
    # Spark never splits a gzipped file, so one task gets all its chunks, in order and unchanged.
    streamed = spark.read.text(path, lineSep=RECORD_END.decode()).filter(is_gzipped)
    chunk = F.concat(F.col("value").cast("binary"), F.lit(RECORD_END))
    whole_files = spark.read.format("binaryFile").load(path).filter(~is_gzipped)
    chunks = whole_files.select(file_path, "content").union(
        streamed.select(file_path, chunk)
    )
    return map_batches(chunks, parse_batches, ddl)


def _read_file_records(file_path: str, chunks: Iterator[bytes]) -> Iterator[Record]:
    stream = BufferedReader(_ChunkedStream(chunks))
    try:
        yield from read_records(
            gzip.open(stream) if stream.peek()[:2] == GZIP_MAGIC else stream
        )
    except WarcError as error:
        raise WarcError(f"{file_path}: {error}") from error


class _ChunkedStream(RawIOBase):
    """A readable stream over byte chunks that keeps only the current chunk in memory."""

    def __init__(self, chunks: Iterator[bytes]) -> None:
        self.parts = filter(None, chunks)
        self.unread = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        chunk = self.unread or memoryview(next(self.parts, b""))
        size = min(len(buffer), len(chunk))
        buffer[:size], self.unread = chunk[:size], chunk[size:]
        return size

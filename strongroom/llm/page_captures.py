"""Archive crawled pages as WARC records, and list an archive's contents by reading them back."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from datetime import UTC, datetime
from io import BytesIO

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.llm import warc_records as warc
from strongroom.llm.archive import Archive
from strongroom.llm.batches import flat_map
from strongroom.llm.columns import content_hash, text_or_empty
from strongroom.llm.lookups import skew_join
from strongroom.session import materialize

# An extension field, as permitted by the WARC standard.
PAGE_FIELD = "WARC-Page-ID"


def archive_pages(
    archive: Archive,
    pages: DataFrame,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
) -> None:
    """Write a record for each row of ``page_id``, ``url`` and ``html``, encoding the HTML as UTF-8.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest id becomes
    the response record, and the others become revisit records. Null ids sort lowest, and ties yield
    exactly one response. Null HTML is treated as empty, and a null URL as ``about:blank``.
    ``captured_at`` defaults to the current time.
    """
    payload = text_or_empty("html").cast("binary")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    seed = F.concat_ws(
        " ", F.lit(date), "page_id", "uri", "sha1", F.monotonically_increasing_id()
    )
    captures = materialize(
        pages.select(
            "page_id",
            warc.escape_uri(F.expr("coalesce(string(url), 'about:blank')")).alias(
                "uri"
            ),
            F.length(payload).alias("size"),
            F.sha1(payload).alias("sha1"),
            content_hash(payload).alias("address"),
        ).withColumn("id", warc.record_id(seed))
    )
    originals = (
        captures.filter(F.col("size") >= min_revisit_bytes)
        .groupBy("address")
        .agg(F.max(F.struct("page_id", "uri", "id")).alias("original"))
    )
    joined = skew_join(captures, originals, "address", "left")
    joined = joined.withColumn(
        "original", F.expr("if(original.id = id, NULL, original)")
    )
    address = F.when(F.isnull("original") & (F.col("size") > 0), F.col("address"))
    headers = joined.select(
        _record_header(date).cast("binary").alias("head"), address.alias("address")
    )
    archive.add_parts(headers, pages.select(payload.alias("payload")))


def list_captures(archive: Archive) -> DataFrame:
    """Restore and parse every record, resolving each revisit to the response it refers to.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` (Base32 SHA-1), ``record_type``,
    ``refers_to`` (the response's page id) and ``url``. Size and digest are computed from the
    restored payload, and a mismatch with the declared SHA-1 fails the job. Both are null for a
    revisit whose response is not in the archive.
    """

    def parse_records(data: bytes) -> Iterator[tuple]:
        for _, payload, fields in warc.read_records(BytesIO(data)):
            digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
            record_id = fields.get("warc-record-id")
            record_type = fields.get("warc-type")
            algorithm, _, declared_digest = fields.get(
                "warc-payload-digest", ""
            ).partition(":")
            if (
                record_type != "revisit"
                and algorithm == "sha1"
                and declared_digest != digest
            ):
                raise warc.WarcError(
                    f"record {record_id} does not have the payload that it declares"
                )
            page_id = fields.get(PAGE_FIELD.lower())
            url = fields.get("warc-target-uri")
            original_id = (
                fields.get("warc-refers-to") if record_type == "revisit" else record_id
            )
            yield page_id and int(page_id), len(
                payload
            ), digest, record_type, url, original_id or ""

    schema = (
        "page_id bigint, payload_bytes bigint, payload_digest string, record_type string,"
        " url string, holder string"
    )
    records = materialize(flat_map(archive.records(), parse_records, schema))
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    originals = records.filter(~is_revisit)
    lookup = originals.selectExpr(
        "holder", "payload_bytes", "payload_digest", "page_id AS refers_to"
    )
    revisits = records.filter(is_revisit).drop("payload_bytes", "payload_digest")
    resolved_revisits = skew_join(
        revisits, lookup.filter("holder != ''"), "holder", "left"
    )
    return resolved_revisits.unionByName(originals, allowMissingColumns=True).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def _record_header(date: str) -> Column:
    """Build the WARC and HTTP headers for a response, or for a revisit if ``original`` is set."""
    is_revisit = F.isnotnull("original")
    http_header = warc.header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.col("size"),
        },
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("id"),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.col("uri"),
        PAGE_FIELD: F.col("page_id"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), warc.base32(F.col("sha1"))),
        "WARC-Profile": F.when(is_revisit, warc.REVISIT_PROFILE),
        "WARC-Refers-To": F.col("original.id"),
        "WARC-Refers-To-Target-URI": F.col("original.uri"),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header)
        + F.when(is_revisit, 0).otherwise(F.col("size")),
    }
    return F.concat(warc.header(warc.VERSION, fields), http_header)

import base64
import gzip
import hashlib
import random
from collections import Counter
from datetime import UTC, datetime
from io import BytesIO

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from strongroom.llm.archive import Archive, read_warc_files
from strongroom.llm.page_captures import archive_pages, list_captures
from strongroom.llm.warc_records import WarcError, read_records
from strongroom.operators.frames import create_local_frame
from tests.helpers import row_multiset, get_physical_plan, values
from tests.llm.corpus import make_edge_case_rows, read_sample_rows

# Synthetic page content that mimics the boundary between two WARC records.
FAKE_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"


def make_pages_df(spark, rows):
    return create_local_frame(
        spark, rows, "page_id bigint, url string, html string"
    ).repartition(3)


def record(index, block, content_type=b"application/http; msgtype=response"):
    """Build a third-party-style WARC record with a folded header and irregular header casing."""
    fields = b"warc-type:  response\r\nX-Note: %d\r\n\tgoes on\r\nCONTENT-TYPE: %s" % (
        index,
        content_type,
    )
    return b"WARC/1.0\r\n%s\r\ncontent-length: %d\r\n\r\n%s\r\n\r\n" % (
        fields,
        len(block),
        block,
    )


def expected_rows(rows, min_revisit_bytes):
    ids_by_payload = {}
    for page_id, _, html in rows:
        ids_by_payload.setdefault((html or "").encode(), []).append(page_id)
    for payload, ids in ids_by_payload.items():
        size_and_digest = (
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        ids.sort(key=lambda page_id: (page_id is not None, page_id or 0), reverse=True)
        for rank, page_id in enumerate(ids):
            type_and_ref = (
                ("revisit", ids[0])
                if rank and len(payload) >= min_revisit_bytes
                else ("response", None)
            )
            yield page_id, *size_and_digest, *type_and_ref


@pytest.mark.parametrize("least", [0, 100])
def test_pages_round_trip_with_deduplicated_payloads(
    spark, sample_folder, large_plans, least
):
    rows = [
        *read_sample_rows(sample_folder, "pages", ["page_id", "url", "html"]),
        *((page_id, None, html) for page_id, html in make_edge_case_rows()),
        *((1_000 + n, f"http://a.example/{n}", FAKE_WARC_HEADER) for n in range(60)),
        (None, "", FAKE_WARC_HEADER),
    ]
    archive = Archive.scratch(spark)
    archive_pages(archive, make_pages_df(spark, rows), min_revisit_bytes=least)
    assert row_multiset(list_captures(archive).drop("url")) == Counter(
        expected_rows(rows, least)
    )
    stored_payloads = values(archive.tables.read("payloads"), "payload")
    assert stored_payloads == sorted({html.encode() for *_, html in rows if html})


def test_writes_standard_warc_records_with_escaped_urls(spark, tmp_path):
    archive = Archive.scratch(spark)
    urls = ["http://a.example/é b\r\nWARC-Type: x", "http://b.example"]
    rows = [(page_id, url, "<p>é</p>") for page_id, url in enumerate(urls)]
    archive_pages(archive, make_pages_df(spark, rows), datetime(2024, 5, 1, tzinfo=UTC))
    archive.write_files(f"{tmp_path}/warc")
    data = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("warc/part-*")
    )
    response, revisit = sorted(read_records(BytesIO(data)))
    assert response.head.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert response.head.endswith(b"charset=utf-8\r\nContent-Length: 9\r\n\r\n")
    assert (response.payload, revisit.payload) == ("<p>é</p>".encode(), b"")
    assert (
        revisit.fields["warc-target-uri"]
        == "http://a.example/é%20b%0D%0AWARC-Type:%20x"
    )
    assert revisit.fields["warc-refers-to"] == response.fields["warc-record-id"]
    assert revisit.fields["warc-refers-to-date"] == response.fields["warc-date"]
    assert response.fields["warc-date"] == "2024-05-01T00:00:00Z"


def test_ingesting_third_party_records_is_lossless_and_idempotent(
    spark, tmp_path, large_plans
):
    body = bytes(range(256)) + FAKE_WARC_HEADER.encode()
    plain = [
        record(n, b"HTTP/1.0 200 OK\r\nX: %d\r\n\r\n%s" % (n, body)) for n in range(40)
    ]
    gzipped = [
        record(50, body, b"image/png"),
        record(51, b""),
        record(52, b"other", b"text/plain"),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(plain))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, gzipped)))
    archive = Archive.scratch(spark)
    for pattern in ("a.warc", "*.warc*"):
        archive.add(read_warc_files(spark, f"{tmp_path}/{pattern}"))
    assert values(archive.records(), "record") == sorted(plain + gzipped)
    assert values(archive.tables.read("payloads"), "payload") == [body, b"other"]

    archive.write_files(f"{tmp_path}/out", "none")
    reloaded = read_warc_files(spark, f"{tmp_path}/out").collect()
    assert sorted(head + payload + b"\r\n\r\n" for head, payload in reloaded) == sorted(
        plain + gzipped
    )


def test_streams_gzipped_files_regardless_of_line_endings(spark, tmp_path, configure):
    rng = random.Random(0)
    sizes = [*range(12), *(rng.randrange(200_000) for _ in range(20))]
    blocks = [bytes(rng.choices(b"\r\n\r\n\xff", k=size)) for size in sizes]
    common_records = [record(n, block, b"image/png") for n, block in enumerate(blocks)]
    expected = []
    for i, suffix in enumerate(
        [b"", b"\r", b"\r\n", b"\r\n\r", FAKE_WARC_HEADER.encode()]
    ):
        records = [*common_records, record(99, b"last" + suffix, b"text/plain")]
        members = records if i % 2 else [b"".join(records)]
        data = b"".join(gzip.compress(member, compresslevel=1) for member in members)
        (tmp_path / f"{i}.warc.gz").write_bytes(data)
        expected += records
    (tmp_path / "empty.warc.gz").write_bytes(gzip.compress(b""))
    # Make any whole-file read fail.
    configure("spark.sql.sources.binaryFile.maxLength", 1)
    configure("spark.sql.files.maxPartitionBytes", 2**16)
    actual = read_warc_files(spark, str(tmp_path)).collect()
    assert sorted(head + payload + b"\r\n\r\n" for head, payload in actual) == sorted(
        expected
    )


@pytest.mark.parametrize("name", ["cut.warc.gz", "zipped_but_not_named_so.warc"])
def test_corrupt_file_error_includes_file_name(spark, tmp_path, name):
    # Simulate a corrupt file.
    (tmp_path / name).write_bytes(
        gzip.compress(record(1, b"whole") + record(2, b"cut off")[:-6])
    )
    with pytest.raises(PySparkException, match=f"{name}: record .* does not end"):
        read_warc_files(spark, str(tmp_path)).collect()


def test_restoring_records_verifies_payloads_without_shuffling_them(spark, large_plans):
    archive = Archive.scratch(spark)
    archive_pages(archive, make_pages_df(spark, [(1, "u", "one"), (2, "u", "two")]))
    assert get_physical_plan(archive.records()).count("Exchange") == 1

    # Simulate corrupt and missing payloads.
    payloads_df = archive.tables.read("payloads")
    for corrupt_df in (
        payloads_df.withColumn("payload", F.lit(b"one")),
        payloads_df.limit(1),
    ):
        archive.tables.replace("payloads", corrupt_df)
        with pytest.raises(PySparkException, match="missing or damaged payload"):
            archive.records().collect()


@pytest.mark.parametrize(
    "data", [b"junk", record(1, b"body")[:-5], b"WARC/1.1\r\nA: b\r\n\r\n"]
)
def test_rejects_malformed_files(data):
    with pytest.raises(WarcError):
        list(read_records(BytesIO(data)))

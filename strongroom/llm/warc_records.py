"""Build record headers and parse records in the WARC 1.1 format (ISO 28500).

A record consists of a *head*, a payload and two CRLFs. The head is the WARC header, followed by
the HTTP header if the record contains an HTTP message.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from string import ascii_uppercase, digits
from typing import BinaryIO, NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from strongroom.llm.columns import let

# The standard's version line, record terminator and revisit profile for duplicate payloads.
VERSION = "WARC/1.1"
RECORD_END = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class WarcError(ValueError):
    """Raised when a WARC record is truncated or malformed."""


class Record(NamedTuple):
    """A record's raw head and payload bytes, with its WARC fields keyed by lowercase name."""

    head: bytes
    payload: bytes
    fields: dict[str, str]


def header(first_line: str, fields: Mapping[str, Column]) -> Column:
    """Build a WARC or HTTP header, including the terminating blank line. Omit null fields."""
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n"))


def base32(hex_digest: Column) -> Column:
    """Encode a hex SHA-1 digest as RFC 4648 Base32. Every 10 hex digits yield 8 characters."""
    chunks = (F.substring(hex_digest, start, 10) for start in (1, 11, 21, 31))
    converted = F.concat(*(F.lpad(F.conv(chunk, 16, 32), 8, "0") for chunk in chunks))
    return F.translate(
        converted, (digits + ascii_uppercase)[:32], ascii_uppercase + "234567"
    )


def record_id(seed: Column) -> Column:
    """Return a name-based UUID formatted as a URN."""
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(F.md5(seed), uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def escape_uri(url: Column) -> Column:
    """Percent-encode spaces and control characters so the URL cannot terminate its header field."""

    def escape_char(char: Column) -> Column:
        is_unsafe = (F.length(char) == 1) & (char <= " ")
        return F.when(is_unsafe, F.concat(F.lit("%"), F.hex(char))).otherwise(char)

    def encode(text: Column) -> Column:
        return F.array_join(F.transform(F.split(text, ""), escape_char), "")

    return let(
        url,
        lambda text: F.when(text.rlike(r"[\x00-\x20]"), encode(text)).otherwise(text),
    )


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from a stream. Content-Length delimits them, so payloads may hold any bytes.

    Blank lines between records are skipped.
    """
    while line := stream.readline():
        if not line.strip(b"\r\n"):
            continue
        if not line.startswith(b"WARC/"):
            raise WarcError(f"a record cannot start with {line[:20]!r}")
        lines, fields, name = [line], {}, ""
        while (line := stream.readline()).strip(b"\r\n"):
            lines.append(line)
            text = line.decode(errors="replace")
            if text[0] in " \t" and name:
                fields[name] += f" {text.strip()}"
            else:
                name = text.partition(":")[0].lower()
                fields[name] = text.partition(":")[2].strip()
        if not fields.get("content-length", "").isdecimal():
            raise WarcError("a record lacks its length")
        block = stream.read(int(fields["content-length"]))
        if stream.read(len(RECORD_END)) != RECORD_END:
            raise WarcError(
                f"record {fields.get('warc-record-id')} does not end where it should"
            )
        offset = 0
        if fields.get("content-type", "").startswith("application/http"):
            offset = (
                block.index(RECORD_END) + len(RECORD_END)
                if RECORD_END in block
                else len(block)
            )
        yield Record(b"".join([*lines, line, block[:offset]]), block[offset:], fields)

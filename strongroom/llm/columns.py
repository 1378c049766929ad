"""Text and array column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

TEXT_KEY_BYTES = 16


def document_id() -> Column:
    return F.col("doc_id").cast("bigint")


def text_or_empty(col_name: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes."""
    return text_or_empty().cast("binary").alias("text")


def content_hash(content: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the content."""
    return F.unhex(F.sha2(content, 256))


def text_key() -> Column:
    """Return a truncated hash of the document's text, as a compact key for exact duplicates."""
    return F.substring(content_hash(text_or_empty()), 1, TEXT_KEY_BYTES)


def nulls_last(col_name: str) -> list[Column]:
    """Return struct fields that sort rows by a column, with nulls last."""
    return [F.isnull(col_name).alias(f"no_{col_name}"), F.col(col_name)]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so it is evaluated once per row, wherever and however often ``body`` uses it.

    Spark would otherwise re-evaluate it for each element of an array that the body iterates over.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """Return the integers from 0 to ``count - 1``, or an empty array unless ``count > 0``."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def array_sum(values: Column, func: Callable[[Column], Column] = lambda x: x) -> Column:
    """Sum an integer-valued function over the elements of an array."""
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, x: acc + func(x))


def shingle(words: Column, start: Column, length: int) -> Column:
    """Join up to ``length`` words with spaces, beginning at index ``start``."""
    return F.concat_ws(
        " ", *(F.get(words, start + k if k else start) for k in range(length))
    )

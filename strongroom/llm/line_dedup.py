"""Deduplicate lines, paragraphs or sentences across a corpus, keeping the first occurrence.

Units are normalised and hashed, and one aggregation finds each digest's first occurrence. Partial
aggregation before the shuffle avoids skew, even if a line appears in a third of all documents.
First occurrences are then joined back to their documents and all other units are removed, except
for short, isolated ones that repeat by chance.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.llm.batches import flat_map
from strongroom.llm.boilerplate import find_boilerplate_lines
from strongroom.llm.columns import nulls_last
from strongroom.llm.spans import SPANS, Span, merge_spans, replace_spans
from strongroom.llm.units import (
    LINE,
    PARAGRAPH,
    SENTENCE,
    normalise,
    trim_span,
    unit_spans,
)
from strongroom.session import materialize

__all__ = ["LINE", "MIN_CHARS", "PARAGRAPH", "SENTENCE", "remove_repeated_units"]

# Duplicate text at least this long, in one unit or consecutive units, is not a chance match.
MIN_CHARS = 40


def remove_repeated_units(
    docs: DataFrame,
    delimiters: Sequence[str] = (LINE, SENTENCE),
    min_chars: int = MIN_CHARS,
    rank: Column | str = "doc_id",
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text`` and ``removed`` spans.

    By default both whole lines and the sentences within them are units, which catches a passage
    pasted into the middle of a line. Every non-blank unit is checked. A duplicate is removed if it

    - has at least ``min_chars`` characters, alone or combined with adjacent duplicates,
    - is a whole line that repeats significantly more often than expected by chance, or
    - is part of a copy of an earlier text.

    Spans are code point offsets into the original text.

    The occurrence with the lowest ``rank`` is kept, and within a document the first. Null ranks
    sort last, and ties are broken by the text's hash. Among duplicate rows, only one keeps its
    units. Null text stays null.
    """
    if min_chars < 1:
        raise ValueError("a unit has at least one character")
    text = F.make_valid_utf8(F.col("text").cast("string"))
    ranked = docs.select("doc_id", text, rank).toDF("doc_id", "text", "rank")
    indexed = materialize(ranked.withColumn("row", F.monotonically_increasing_id()))

    def hash_units(
        rank: object, tiebreaker: int, row_id: int, text: str | None
    ) -> Iterator[tuple]:
        text = text or ""
        units = [
            normalise(text[start:end]) for start, end in unit_spans(text, delimiters)
        ]
        if _is_short(text, min_chars):
            # Normalised units have no line breaks, so a whole text only matches other whole texts.
            units.append(f"\n{normalise(text)}")
        yield rank, tiebreaker, row_id, [
            xxhash.xxh3_128_digest(unit.encode()) for unit in units
        ]

    def remove_duplicates(
        doc_id: int | None,
        text: str | None,
        first_indices: list | None,
        boilerplate: list | None,
    ) -> Iterator[tuple]:
        keep_indices = set(first_indices or [])
        line_spans = set(map(tuple, boilerplate or []))
        spans = _find_spans_to_remove(
            text or "", delimiters, min_chars, keep_indices, line_spans
        )
        yield doc_id, text and replace_spans(text, spans, ""), spans

    rank_type = indexed.schema["rank"].dataType.simpleString()
    units = flat_map(
        indexed.select("rank", F.xxhash64("text").alias("tie"), "row", "text"),
        hash_units,
        f"rank {rank_type}, tie bigint, row bigint, digests array<binary>",
    ).select("rank", "tie", "row", F.posexplode("digests").alias("unit", "digest"))
    first_occurrences = (
        units.groupBy("digest")
        .agg(F.min(F.struct(*nulls_last("rank"), "tie", "row", "unit")).alias("first"))
        .select("first.row", "first.unit")
        .repartition("row")
        .groupBy("row")
        .agg(F.collect_list("unit").alias("firsts"))
    )
    annotated = (
        indexed.join(first_occurrences, "row", "left")
        .join(find_boilerplate_lines(indexed, min_chars), "row", "left")
        .select("doc_id", "text", "firsts", "boilerplate")
    )
    return flat_map(
        annotated, remove_duplicates, f"doc_id bigint, text string, removed {SPANS}"
    )


def _is_short(text: str, min_chars: int) -> bool:
    return 0 < len(text.strip()) < min_chars


def _find_spans_to_remove(
    text: str,
    delimiters: Sequence[str],
    min_chars: int,
    keep: set[int],
    boilerplate: set[Span],
) -> list[Span]:
    """Return the spans to remove, given the unit indices of first occurrences in ``keep``.

    A short text as a whole counts as one additional unit.
    """
    units = unit_spans(text, delimiters)
    if _is_short(text, min_chars) and len(units) not in keep:
        return [(0, len(text))]
    duplicates = [span for i, span in enumerate(units) if i not in keep]
    merged = _merge_across_whitespace(text, merge_spans(duplicates))
    to_remove = [
        (start, end)
        for start, end in merged
        if not _is_short(text[start:end], min_chars)
    ]
    to_remove += [span for span in duplicates if trim_span(text, span) in boilerplate]
    return [_preserve_line_break(text, *span) for span in merge_spans(to_remove)]


def _merge_across_whitespace(text: str, spans: list[Span]) -> list[Span]:
    """Merge sorted spans that are separated only by whitespace."""
    gaps = ((end, start) for (_, end), (start, _) in zip(spans, spans[1:]))
    return merge_spans([*spans, *(gap for gap in gaps if text[slice(*gap)].isspace())])


def _preserve_line_break(text: str, start: int, end: int) -> Span:
    """Exclude trailing line breaks from a span that starts mid-line, so lines are not joined."""
    if start == 0 or text[start - 1] == "\n":
        return start, end
    return start, start + len(text[start:end].rstrip("\r\n"))

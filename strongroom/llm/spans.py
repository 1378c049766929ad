"""Utilities for text spans, represented as half-open ``(start, end)`` intervals."""

from __future__ import annotations

from collections.abc import Iterable
from typing import AnyStr

import numpy as np

Span = tuple[int, int]

SPANS = "array<struct<start: bigint, end: bigint>>"


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def word_boundaries(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the words, splitting on ASCII whitespace."""
    codes = np.frombuffer(b" " + text + b" ", np.uint8)
    is_space = (codes == 0x20) | (codes >= 0x09) & (codes <= 0x0D)
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    return boundaries[::2], boundaries[1::2]


def expand_to_word_boundaries(text: bytes, spans: list[Span]) -> list[Span]:
    """Expand spans to the whole words they overlap, merging consecutive words into one span."""
    if not spans:
        return []
    starts, ends = word_boundaries(text)
    span_starts, span_ends = zip(*spans)
    word_ranges = zip(
        ends.searchsorted(span_starts, "right").tolist(),
        starts.searchsorted(span_ends).tolist(),
    )
    merged = merge_spans((first, stop) for first, stop in word_ranges if first < stop)
    return [(int(starts[first]), int(ends[stop - 1])) for first, stop in merged]


def replace_spans(text: AnyStr, spans: list[Span], replacement: AnyStr) -> AnyStr:
    """Replace each span of the text with ``replacement``. Spans must be sorted and disjoint."""
    offsets = [0, *(offset for span in spans for offset in span), len(text)]
    return replacement.join(
        text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
    )

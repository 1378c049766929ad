"""Split text into paragraphs, lines or sentences, and normalize these units."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Sequence

from strongroom.llm.spans import Span

# Delimiter patterns for each unit type. Trailing whitespace is part of the unit.
PARAGRAPH = r"\n[^\S\n]*\n\s*"
LINE = r"\n+"
SENTENCE = r"[.!?](?:[^\S\n]+|(?=\n))\n*|[。！？]\n*|\n+"


def normalized_words(text: str) -> list[str]:
    """Apply NFKC normalization and case folding, then split on whitespace."""
    return unicodedata.normalize("NFKC", text).casefold().split()


def normalise(unit: str) -> str:
    """Normalize a unit's Unicode form, case and whitespace."""
    return " ".join(normalized_words(unit))


def unit_spans(text: str, delimiter_patterns: Sequence[str]) -> list[Span]:
    """Return the sorted spans of the non-blank units produced by each delimiter pattern."""
    spans = set()
    for pattern in delimiter_patterns:
        boundaries = [
            0,
            *(match.end() for match in re.finditer(pattern, text)),
            len(text),
        ]
        spans.update(zip(boundaries, boundaries[1:]))
    return sorted((start, end) for start, end in spans if text[start:end].strip())


def trim_span(text: str, span: Span) -> Span:
    """Trim leading and trailing whitespace from a non-blank span."""
    start, end = span
    segment = text[start:end]
    return end - len(segment.lstrip()), start + len(segment.rstrip())

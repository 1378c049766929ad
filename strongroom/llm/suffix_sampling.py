"""Sample a sparse set of suffixes that is sufficient to find all long repeats in a text.

Each sliding *window* of the repeat length is anchored at the lowest-hash position among its first
``width`` (a minimizer: Roberts et al., Bioinformatics 2004). The anchor depends only on the
window's bytes, so equal windows select the same offset, and the suffixes starting there share a
*prefix* of ``min_length - width + 1`` bytes. Adjacent windows usually share an anchor.

When a prefix is hot (shared by many distinct suffixes), its windows are re-anchored using a smaller
width. This lengthens the prefixes and reduces skew, until at width 1 a prefix is a whole window.

Shorter repeats with many words use separate windows, from the last byte of the first word to the
first byte of the last. These use the same hash, so most fit in a suffix that is already sampled.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Container, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import numpy as np

from strongroom.llm.spans import word_boundaries

# (bytes from the anchor to the end of its last window, bytes from the start of its first window
# to the anchor, text key, anchor offset, prefix hash)
Suffix = tuple[bytes, bytes, bytes, int, int]

NARROWING_FACTOR = 7
SEGMENT_WINDOWS = 2**16

# Fibonacci hashing multiplier: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
POSITION_MASK = np.uint64(2**32 - 1)


def anchor_widths(min_length: int) -> list[int]:
    """Return the number of candidate anchor positions, initially and per re-anchoring round."""
    return _narrowing_widths(min_length - min_length // 12)


def min_prefix_length(min_length: int) -> int:
    return min_length - anchor_widths(min_length)[0] + 1


def min_window_words(min_length: int) -> int:
    """Return the minimum word count that guarantees a window can hold a full prefix."""
    return max(min_prefix_length(min_length) // 2 + 1, 2)


def sample_suffixes(
    key: bytes,
    text: bytes,
    min_length: int,
    hot_prefixes: Container[int],
    min_words: int | None = None,
) -> Iterator[Suffix]:
    """Yield suffixes of the text such that every window is covered by the suffix at its anchor.

    This covers all windows of ``min_length`` bytes, plus shorter windows of ``min_words`` words.
    """
    width, *narrower_widths = anchor_widths(min_length)
    min_prefix = min_length - width + 1
    windows = _Windows(
        text, range(len(text)), range(1, len(text) + 1), min_length, hot_prefixes
    )
    byte_spans = chain.from_iterable(
        windows.place(anchor, anchor + min_prefix, first, last, narrower_widths)
        for anchor, first, last in _minimizers(text, min_length, width)
    )
    word_spans = (
        _word_window_spans(text, min_length, min_words, hot_prefixes)
        if min_words
        else {}
    )
    for anchor, prefix_hash, start, end in byte_spans:
        word_start, word_end = word_spans.pop((anchor, prefix_hash), (start, end))
        start = min(start, word_start)
        end = max(end, word_end)
        yield text[anchor:end], text[start:anchor], key, anchor, prefix_hash
    for (anchor, prefix_hash), (start, end) in word_spans.items():
        yield text[anchor:end], text[start:anchor], key, anchor, prefix_hash


@dataclass(frozen=True)
class _Windows:
    """Window ``k``, of ``size`` bytes or words, is ``text[starts[k] : ends[k + size - 1]]``."""

    text: bytes
    starts: Sequence[int]
    ends: Sequence[int]
    size: int
    crowded: Container[int]

    def place(
        self, anchor: int, prefix_end: int, first: int, last: int, widths: list[int]
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(anchor, prefix_hash, start, end)`` for a window range, re-anchoring if hot."""
        prefix_hash = crc32(self.text[anchor:prefix_end])
        if prefix_hash not in self.crowded or not widths:
            yield anchor, prefix_hash, self.starts[first], self.ends[
                last + self.size - 1
            ]
            return
        width, *narrower_widths = widths
        anchor_idx = bisect_left(self.starts, anchor)
        for new_idx in range(last + (anchor_idx - last) % width, first - 1, -width):
            start = self.starts[new_idx]
            end = self.ends[new_idx + self.size - width]
            window_range = max(first, new_idx - width + 1), min(last, new_idx)
            yield from self.place(start, end, *window_range, narrower_widths)


def _narrowing_widths(width: int) -> list[int]:
    widths = [width]
    while widths[-1] > 1:
        widths.append(-(-widths[-1] // NARROWING_FACTOR))
    return widths


def _position_ranks(
    text: bytes, base: int, n_positions: int, min_prefix: int
) -> np.ndarray:
    """Rank positions from ``base``, packing a hash of the leading bytes above the offset."""
    prefix_mask = np.uint64(256 ** min(8, min_prefix) - 1)
    segment = text[base : base + n_positions + 7].ljust(n_positions + 7)
    hashes = (
        np.ndarray(n_positions, "<u8", segment, strides=(1,)) & prefix_mask
    ) * HASH_MULTIPLIER
    return hashes & ~POSITION_MASK | np.arange(n_positions, dtype=np.uint64)


def _word_window_spans(
    text: bytes, min_length: int, min_words: int, hot_prefixes: Container[int]
) -> dict[tuple[int, int], tuple[int, int]]:
    """Map each ``(anchor, prefix_hash)`` to the span covered by its short word windows."""
    word_starts, word_ends = word_boundaries(text)
    starts = word_ends - 1
    ends = word_starts + 1
    min_prefix = min_prefix_length(min_length)
    windows = _Windows(
        text, memoryview(starts), memoryview(ends), min_words, hot_prefixes
    )
    narrower_widths = _narrowing_widths(min_words - min_prefix // 2)[1:]
    anchored = chain.from_iterable(
        windows.place(anchor, anchor + min_prefix, first, last, narrower_widths)
        for anchor, first, last in _word_minimizers(
            text, starts[: 1 - min_words], ends[min_words - 1 :], min_length
        )
    )
    spans: dict[tuple[int, int], tuple[int, int]] = {}
    for anchor, prefix_hash, start, end in anchored:
        min_start, max_end = spans.get((anchor, prefix_hash), (start, end))
        spans[anchor, prefix_hash] = min(start, min_start), max(end, max_end)
    return spans


def _word_minimizers(
    text: bytes, starts: np.ndarray, ends: np.ndarray, min_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield each anchor with its first and last window index, for windows under ``min_length``."""
    min_prefix = min_prefix_length(min_length)
    for base in range(0, len(text), SEGMENT_WINDOWS):
        low, high = starts.searchsorted([base, base + SEGMENT_WINDOWS])
        short_idx = low + np.flatnonzero(ends[low:high] - starts[low:high] < min_length)
        if not len(short_idx):
            continue
        bounds = (
            np.column_stack(
                [starts[short_idx], ends[short_idx] - min_prefix + 1]
            ).ravel()
            - base
        )
        min_ranks = np.minimum.reduceat(
            _position_ranks(text, base, int(bounds[-1]) + 1, min_prefix), bounds
        )[::2]
        changes = np.flatnonzero(min_ranks[1:] != min_ranks[:-1])
        first_idx = np.append(0, changes + 1)
        last_idx = np.append(changes, len(min_ranks) - 1)
        anchors = base + (min_ranks[last_idx] & POSITION_MASK).astype(np.int64)
        yield from zip(
            anchors.tolist(),
            short_idx[first_idx].tolist(),
            short_idx[last_idx].tolist(),
        )


def _minimizers(
    text: bytes, min_length: int, width: int
) -> Iterator[tuple[int, int, int]]:
    """Yield each anchor with the start offsets of the first and last windows that select it."""
    n_windows = len(text) - min_length + 1
    for base in range(0, n_windows, SEGMENT_WINDOWS):
        n_positions = min(SEGMENT_WINDOWS, n_windows - base) + width - 1
        min_ranks = _position_ranks(text, base, n_positions, min_length - width + 1)
        covered = 1
        while covered < width:
            step = min(covered, width - covered)
            min_ranks = np.minimum(min_ranks[:-step], min_ranks[step:])
            covered = covered + step
        last_idx = np.append(
            np.flatnonzero(min_ranks[1:] != min_ranks[:-1]), len(min_ranks) - 1
        )
        first = base
        for anchor, last in zip(
            (min_ranks[last_idx] & POSITION_MASK).tolist(), last_idx.tolist()
        ):
            yield base + anchor, first, base + last
            first = base + last + 1

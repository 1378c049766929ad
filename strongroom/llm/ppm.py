"""Prediction by partial matching over bytes, with escape method C and exclusion (Moffat, 1990).

A *gram* is a byte n-gram packed into an integer: a sentinel 1 bit followed by the bytes. The empty
n-gram is therefore 1, and dropping the last byte gives an n-gram's context. With static counts, the
code length of a byte depends only on its n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

MAX_ORDER = 6
BLOCK_BYTES = 2**21


def truncate_grams(grams: np.ndarray, count: int | np.ndarray) -> np.ndarray:
    """Truncate n-grams to their last ``count`` bytes. Each must be at least that long."""
    sentinel = np.int64(1) << 8 * count
    return grams & (sentinel - 1) | sentinel


def text_grams(texts: pa.Array, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(grams, bounds)`` for each block, with one n-gram per byte.

    An n-gram includes up to ``order`` preceding bytes from the same text. Within a block, the
    n-grams of text ``i`` are ``grams[bounds[i]:bounds[i + 1]]``, which may be empty.
    """
    values = texts.to_pylist()
    offsets = np.cumsum([0, *map(len, values)])
    data = b"".join([bytes(7), *values])
    for block_start in range(0, offsets[-1], BLOCK_BYTES):
        size = min(BLOCK_BYTES, offsets[-1] - block_start)
        windows = np.ndarray(size, ">i8", data, offset=block_start, strides=(1,))
        grams = truncate_grams(windows.astype(np.int64), order + 1)
        bounds = np.clip(offsets - block_start, 0, size)
        for context_length in range(order):
            indices = offsets[:-1] - block_start + context_length
            indices = indices[(indices >= 0) & (indices < bounds[1:])]
            grams[indices] = truncate_grams(grams[indices], context_length + 1)
        yield grams, bounds


class ContextTree:
    """Static n-gram counts for one language, stored in sorted arrays.

    The tree must contain every suffix of each of its n-grams. A branch may stop at any depth; a
    byte is then encoded from the longest available context.

    For each n-gram, ``totals`` is its context's frequency and ``followers`` is the number of
    distinct bytes seen after that context, both before pruning. The counts of pruned n-grams are
    added to the escape count.
    """

    def __init__(
        self,
        grams: np.ndarray,
        counts: np.ndarray,
        totals: np.ndarray,
        followers: np.ndarray,
    ) -> None:
        sort_idx = np.argsort(grams)
        self.grams = grams[sort_idx]
        self.counts = counts[sort_idx]
        self.contexts, first_idx, context_idx = np.unique(
            self.grams >> 8, return_index=True, return_inverse=True
        )
        self.weights = (totals + followers)[sort_idx[first_idx]]
        self.escapes = self.weights - np.bincount(context_idx, self.counts)
        lengths = _gram_lengths(self.grams)
        self.depth = int(lengths.max(initial=0))
        # After an escape, the bytes seen in a context are excluded from the next shorter context.
        suffix_idx = np.searchsorted(
            self.grams, truncate_grams(self.grams, np.maximum(lengths - 1, 1))
        )
        self.excludes = np.bincount(
            context_idx, np.where(lengths > 1, self.counts[suffix_idx], 1)
        )

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context."""
        lengths = _gram_lengths(grams)
        probabilities = np.ones(len(grams))
        excluded = np.zeros(len(grams))
        pending = np.ones(len(grams), bool)
        for length in range(self.depth, 0, -1):
            active_idx = np.flatnonzero(pending & (lengths >= length))
            suffixes = truncate_grams(grams[active_idx], length)
            context_idx, has_context = _search_sorted(self.contexts, suffixes >> 8)
            active_idx = active_idx[has_context]
            context_idx = context_idx[has_context]
            gram_idx, has_gram = _search_sorted(self.grams, suffixes[has_context])
            counts = np.where(
                has_gram, self.counts[gram_idx], self.escapes[context_idx]
            )
            probabilities[active_idx] *= counts / (
                self.weights[context_idx] - excluded[active_idx]
            )
            excluded[active_idx] = self.excludes[context_idx]
            pending[active_idx[has_gram]] = False
        probabilities[pending] /= 256 - excluded[pending]
        return -np.log2(probabilities)


def _gram_lengths(grams: np.ndarray) -> np.ndarray:
    return np.searchsorted(256 ** np.arange(1, MAX_ORDER + 2), grams, side="right")


def _search_sorted(
    sorted_array: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(sorted_array, values), len(sorted_array) - 1)
    return indices, sorted_array[indices] == values

"""Shuffle serialization and final-stage repeat detection for the distributed suffix sort.

A *shuffle block* (the ``parcel`` column) is one compressed value holding a front-coded sorted run
of suffixes and the text spans that the sending task has already identified as repeats.
"""

from __future__ import annotations

import marshal
from bisect import bisect
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import zstandard

from strongroom.llm.sorted_runs import (
    Run,
    common_prefix,
    front_code,
    front_decode,
    merge_runs,
)
from strongroom.llm.spans import merge_spans
from strongroom.llm.suffix_sampling import Suffix, min_prefix_length

# The prefix hash a repeat was found under, and whether it is shorter than the minimum repeat
# length. Short repeats are only merged with each other, as they never count towards a long one.
Origin = tuple[int, bool]

# (origin, text key, start offset, end offset)
Repeat = tuple[Origin, bytes, int, int]

COMPRESSION_LEVEL = 6


@dataclass(frozen=True)
class ShuffleLevel:
    """One shuffle stage, after which each set of ``spread`` buckets still spans that many groups.

    A suffix's destination depends only on its prefix hash and its sender, never on the sender's
    input order, so partitioning is deterministic across task retries.
    """

    buckets: int
    spread: int
    run_suffixes: int

    def group(self, prefix_hash: int, sender_id: int) -> int:
        return (
            prefix_hash % self.buckets // self.spread * self.spread
            + sender_id % self.spread
        )


def encode_shuffle_blocks(
    suffixes: Iterable[Suffix],
    known_repeats: Iterable[Repeat],
    level: ShuffleLevel,
    sender_id: int,
    min_length: int = 1,
) -> Iterator[list[tuple[int, bytes]]]:
    """Sort the suffixes in runs of bounded size, and split each run into one block per group.

    Suffixes that are equal on both sides of the anchor are recorded as repeats in full, and only
    one is shuffled. Even a passage in a third of all documents thus adds just one suffix per run
    to its bucket. These repeats are flagged as short if they are under ``min_length`` bytes.
    """
    distinct: dict[tuple[bytes, bytes, int], Suffix] = {}
    repeat_spans = defaultdict(list)
    for origin, key, start, end in known_repeats:
        repeat_spans[origin, key].append((start, end))

    def record_repeat(
        right: bytes, left: bytes, key: bytes, anchor: int, prefix_hash: int
    ) -> None:
        start = anchor - len(left)
        end = anchor + len(right)
        spans = repeat_spans[(prefix_hash, end - start < min_length), key]
        if spans and spans[-1][0] <= start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
        else:
            spans.append((start, end))

    def flush_blocks() -> list[tuple[int, bytes]]:
        groups = defaultdict(lambda: ([], []))
        for suffix in distinct.values():
            groups[level.group(suffix[-1], sender_id)][0].append(suffix)
        for (origin, key), spans in repeat_spans.items():
            repeats = ((origin, key, *span) for span in merge_spans(spans))
            groups[level.group(origin[0], sender_id)][1].extend(repeats)
        distinct.clear()
        repeat_spans.clear()
        compress = zstandard.ZstdCompressor(COMPRESSION_LEVEL).compress
        return [
            (group, compress(marshal.dumps((front_code(run), repeats))))
            for group, (run, repeats) in groups.items()
        ]

    for suffix in suffixes:
        dedup_key = suffix[0], suffix[1], suffix[-1]
        if duplicate := distinct.get(dedup_key):
            record_repeat(*duplicate)
            record_repeat(*suffix)
        distinct[dedup_key] = suffix
        if len(distinct) + len(repeat_spans) >= level.run_suffixes:
            yield flush_blocks()
    yield flush_blocks()


def merge_shuffle_blocks(blocks: Iterable[bytes]) -> tuple[Run, list[Repeat]]:
    """Decode shuffle blocks into one sorted run of suffixes and a list of known repeats."""
    decompress = zstandard.ZstdDecompressor().decompress
    runs, known_repeats = [], []
    for block in blocks:
        encoded, repeats = marshal.loads(decompress(block))
        runs.append(front_decode(encoded))
        known_repeats += repeats
    return merge_runs(runs), known_repeats


def find_repeats(
    suffixes: Run, min_length: int, min_words: int | None = None
) -> Iterator[tuple[bytes, int, int]]:
    """Yield ``(key, start, end)`` for each long match around the anchors of two suffixes.

    A match must have at least ``min_length`` bytes or ``min_words`` words. Different suffixes at
    the same anchor of a text merely overlap, whereas identical ones come from copies of the text.

    Adjacent suffixes are merged into clusters in descending order of longest common prefix (LCP).
    Each cluster is sorted by the reversed bytes left of the anchor, so a new member is compared
    only with its neighbours: a more distant member cannot match it any further on either side.
    """

    def is_long_enough(member: tuple, left_len: int, right_len: int) -> bool:
        if min_words and 2 * min_words - 1 <= left_len + right_len < min_length:
            return (
                len((member[0][:left_len][::-1] + member[-1][:right_len]).split())
                >= min_words
            )
        return left_len + right_len >= min_length

    min_prefix = min_prefix_length(min_length)
    clusters: list[list] = []
    for lcp, suffix in chain(suffixes, [(0, (b"",) * 5)]):
        while len(clusters) > 1 and clusters[-1][0] >= lcp:
            right_len, members = clusters.pop()
            smaller, larger = sorted((members, clusters[-1][1]), key=len)
            clusters[-1][1] = larger
            for member in smaller:
                index = bisect(larger, member)
                for neighbour in larger[max(index - 1, 0) : index + 1]:
                    if member[1:3] == neighbour[1:3] and member != neighbour:
                        continue
                    left_len = common_prefix(member[0], neighbour[0])
                    if is_long_enough(member, left_len, right_len):
                        for _, key, anchor, _, _ in (member, neighbour):
                            yield key, anchor - left_len, anchor + right_len
                larger.insert(index, member)
        if lcp < min_prefix:
            clusters.clear()
        clusters.append([lcp, [(suffix[1][::-1], *suffix[2:], suffix[0])]])

"""Exact substring deduplication: remove long repeated byte strings with a distributed suffix sort.

Each task sorts the sampled suffixes of its texts and shuffles them as front-coded runs. Suffixes
with the same prefix go to the same bucket, where a loser tree merges them into part of a sparse
suffix array. Repeats are derived from its longest common prefixes, comparing bytes, not hashes.

The bucket count scales with the corpus size. Once it exceeds ``fan_out``, the sort adds merge
levels to keep runs long and tasks small at any scale.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from math import ceil, log
from zlib import crc32

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from strongroom.llm.batches import (
    Batches,
    arrow_schema,
    rows_to_batch,
    flat_map,
    map_batches,
    rows_of,
    slice_batches,
)
from strongroom.llm.columns import text_key, text_or_empty
from strongroom.llm.key_filter import split_by_bloom_filter
from strongroom.llm.lookups import find_common_keys
from strongroom.llm.spans import (
    SPANS,
    merge_spans,
    replace_spans,
    expand_to_word_boundaries,
)
from strongroom.llm.suffix_exchange import (
    ShuffleLevel,
    find_repeats,
    merge_shuffle_blocks,
    encode_shuffle_blocks,
)
from strongroom.llm.suffix_sampling import (
    anchor_widths,
    min_window_words,
    sample_suffixes,
)
from strongroom.operators.skew import salted_join, get_shuffle_partitions
from strongroom.session import materialize

REPEAT_BYTES = 400
PASSAGE_WORDS = 51
BUCKETS_PER_TASK = 2

# Approximate ratio of sampled suffix bytes to corpus bytes. It exceeds 1 because suffixes overlap.
SUFFIX_BYTES_PER_BYTE = 3

# Maximum number of hot prefixes split per re-anchoring round. The rest are sorted unsplit.
MAX_HOT_PREFIXES = 200_000

_SHUFFLE_BLOCK_SCHEMA = "group int, parcel binary"
_REPEAT_SCHEMA = "text_key binary, short boolean, start bigint, end bigint"


@dataclass(frozen=True)
class SortConfig:
    """Partitioning settings for the suffix sort. They do not affect the results.

    A prefix is considered hot, and is split, if a ``sample_share`` fraction of the texts suggests
    that more than ``crowd_suffixes`` distinct suffixes share it.
    """

    run_suffixes: int = 80_000
    bucket_bytes: int = 64 * 2**20
    fan_out: int = 4_096
    crowd_suffixes: int = 2_048
    sample_share: float = 1 / 128


def remove_repeats(
    docs: DataFrame,
    min_length: int = REPEAT_BYTES,
    sizes: SortConfig = SortConfig(),
    words: int | None = None,
) -> DataFrame:
    """Remove every substring of at least ``min_length`` bytes that occurs more than once.

    Returns each row's ``doc_id``, its UTF-8 size ``n_bytes``, the merged ``removed`` spans as byte
    offsets, and the ``kept`` bytes, which may end mid-character. All occurrences are removed,
    including the first, even if they overlap or are in the same document. Duplicate rows count as
    repeats. Texts shorter than ``min_length`` are unchanged, and null text is treated as empty.

    A long passage of short words may have too few bytes to be removed. If ``words`` is set, the
    result also has ``passages``: the byte spans of consecutive whole words that are at least partly
    removed or fall within a repeat of that many words. Words are split on ASCII whitespace, and the
    first and last word of such a repeat may be partial. ``words`` does not affect what is removed.
    """
    if min_length < 1:
        raise ValueError("a repeat has at least one byte")
    if words is not None and words < min_window_words(min_length):
        raise ValueError(
            f"at this length, a passage has at least {min_window_words(min_length)} words"
        )
    texts = docs.select(
        "doc_id",
        text_key().alias("text_key"),
        text_or_empty().cast("binary").alias("text"),
    )
    text_sizes = materialize(
        texts.select("text_key", F.length("text").alias("n_bytes"))
    )
    total_bytes = text_sizes.agg(F.sum("n_bytes")).first()[0] or 0
    first_level, *later_levels = _plan_shuffle_levels(
        total_bytes, get_shuffle_partitions(docs), sizes
    )

    contents = texts.select("text_key", "text")
    hot_prefixes = _find_hot_prefixes(contents, min_length, words, sizes)
    blocks = _sort_locally(contents, min_length, words, hot_prefixes, first_level)
    for level in later_levels:
        blocks = _merge_and_forward(
            _partition_by_group(blocks, first_level.buckets), min_length, level
        )
    matches = _merge_and_match(
        _partition_by_group(blocks, first_level.buckets), min_length, words
    )
    span = F.array("start", "end")
    is_short = F.col("short")
    repeats = materialize(
        matches.groupBy("text_key").agg(
            F.collect_set(F.when(~is_short, span)).alias("spans"),
            F.collect_set(F.when(is_short, span)).alias("short_spans"),
        )
    )

    def remove_spans(
        doc_id: int | None, text: bytes, spans: list | None, short_spans: list | None
    ) -> Iterator[tuple]:
        removed = merge_spans(spans or [])
        passages = (
            expand_to_word_boundaries(text, removed + (short_spans or []))
            if words
            else None
        )
        yield doc_id, len(text), removed, replace_spans(text, removed, b""), passages

    candidates, passthrough = split_by_bloom_filter(
        texts, repeats.select("text_key"), repeats.count()
    )
    joined = salted_join(
        candidates,
        repeats,
        "text_key",
        "left",
        find_common_keys(text_sizes, "text_key"),
    )
    annotated = joined.unionByName(passthrough, allowMissingColumns=True)
    schema = (
        f"doc_id bigint, n_bytes bigint, removed {SPANS}, kept binary, passages {SPANS}"
    )
    result = flat_map(
        annotated.select("doc_id", "text", "spans", "short_spans"), remove_spans, schema
    )
    return result if words else result.drop("passages")


def _plan_shuffle_levels(
    total_bytes: int, n_tasks: int, sizes: SortConfig
) -> list[ShuffleLevel]:
    target_buckets = max(
        total_bytes * SUFFIX_BYTES_PER_BYTE / sizes.bucket_bytes,
        BUCKETS_PER_TASK * n_tasks,
    )
    depth = ceil(log(target_buckets, sizes.fan_out))
    fan_out = ceil(target_buckets ** (1 / depth))
    return [
        ShuffleLevel(fan_out**depth, fan_out**k, sizes.run_suffixes)
        for k in reversed(range(depth))
    ]


def _find_hot_prefixes(
    texts: DataFrame, min_length: int, words: int | None, sizes: SortConfig
) -> frozenset[int]:
    sample = materialize(texts.sample(float(sizes.sample_share), seed=0))
    hot_prefixes: frozenset[int] = frozenset()
    for _ in anchor_widths(min_length)[1:]:

        def hash_suffixes(
            key: bytes, text: bytes, to_split: frozenset[int] = hot_prefixes
        ) -> set[tuple]:
            suffixes = sample_suffixes(key, text, min_length, to_split, words)
            return {
                (prefix_hash, crc32(right + left))
                for right, left, _, _, prefix_hash in suffixes
            }

        by_prefix = (
            flat_map(sample, hash_suffixes, "head bigint, content bigint")
            .distinct()
            .groupBy("head")
        )
        frequent = by_prefix.count().filter(
            F.col("count") > sizes.crowd_suffixes * sizes.sample_share
        )
        top_prefixes = (
            frequent.orderBy(F.desc("count")).limit(MAX_HOT_PREFIXES).collect()
        )
        if not top_prefixes:
            break
        hot_prefixes |= {prefix_hash for prefix_hash, _ in top_prefixes}
    return hot_prefixes


def _sort_locally(
    texts: DataFrame,
    min_length: int,
    words: int | None,
    hot_prefixes: frozenset[int],
    level: ShuffleLevel,
) -> DataFrame:
    schema = arrow_schema(_SHUFFLE_BLOCK_SCHEMA)

    def sort_partition(batches: Batches) -> Batches:
        rows = chain.from_iterable(map(rows_of, slice_batches(batches)))
        suffixes = chain.from_iterable(
            sample_suffixes(*r, min_length, hot_prefixes, words) for r in rows
        )
        for blocks in encode_shuffle_blocks(
            suffixes, [], level, TaskContext.get().partitionId(), min_length
        ):
            yield from slice_batches([rows_to_batch(blocks, schema)])

    return map_batches(texts, sort_partition, _SHUFFLE_BLOCK_SCHEMA)


def _partition_by_group(blocks: DataFrame, n_groups: int) -> GroupedData:
    """Assign groups to partitions round-robin, which balances equal sizes better than hashing."""
    n_partitions = max(n_groups // BUCKETS_PER_TASK, get_shuffle_partitions(blocks))
    return blocks.repartitionById(n_partitions, "group").groupBy("group")


def _merge_and_forward(
    groups: GroupedData, min_length: int, level: ShuffleLevel
) -> DataFrame:
    schema = arrow_schema(_SHUFFLE_BLOCK_SCHEMA)

    def forward_group(group: pa.Table) -> pa.Table:
        merged, known_repeats = merge_shuffle_blocks(group["parcel"].to_pylist())
        sender_id = group["group"][0].as_py()
        encoded = encode_shuffle_blocks(
            (suffix for _, suffix in merged),
            known_repeats,
            level,
            sender_id,
            min_length,
        )
        return pa.Table.from_batches(
            rows_to_batch(blocks, schema) for blocks in encoded
        )

    return groups.applyInArrow(forward_group, _SHUFFLE_BLOCK_SCHEMA)


def _merge_and_match(
    groups: GroupedData, min_length: int, words: int | None
) -> DataFrame:
    schema = arrow_schema(_REPEAT_SCHEMA)

    def find_group_repeats(group: pa.Table) -> pa.Table:
        merged, known_repeats = merge_shuffle_blocks(group["parcel"].to_pylist())
        spans = defaultdict(set)
        for (_, is_short), key, start, end in known_repeats:
            spans[key, is_short].add((start, end))
        for key, start, end in find_repeats(merged, min_length, words):
            spans[key, end - start < min_length].add((start, end))
        rows = (
            (*span_key, *span)
            for span_key, matches in spans.items()
            for span in merge_spans(matches)
        )
        return pa.Table.from_batches([rows_to_batch(rows, schema)])

    return groups.applyInArrow(find_group_repeats, _REPEAT_SCHEMA)

"""Cluster near-duplicate documents transitively by the Hamming distance of SimHash fingerprints.

Distinct fingerprints are bucketed into the hash tables of Manku, Jain and Das Sarma (WWW 2007).
Two fingerprints within the radius match on at least ``key_blocks`` of ``radius + key_blocks``
blocks, so they share a bucket in some table. Comparisons within a bucket are bit-sliced, and large
buckets are tiled across tasks. Each task emits a spanning forest of its matches, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, combinations, islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.llm.batches import Batches, flat_map, map_batches, slice_batches
from strongroom.llm.bit_slices import Pairs, find_pairs_within_radius
from strongroom.llm.columns import document_id, nulls_last, text_bytes, text_or_empty
from strongroom.llm.hamming import BITS, bit_blocks, bit_mask
from strongroom.llm.key_filter import split_by_bloom_filter
from strongroom.llm.lookups import skew_join
from strongroom.operators.components import connected_components
from strongroom.session import materialize

SHINGLE_BATCH_SIZE = 2**15


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings: words per shingle, and the maximum Hamming distance (``radius``) to match.

    The other two fields only affect performance. Increasing ``key_blocks`` gives more tables with
    smaller buckets: 2 gives 10 tables with 25-bit keys, and 3 gives 20 with 31-bit keys.
    """

    shingle_words: int = 3
    radius: int = 3
    key_blocks: int = 2
    tile_size: int = 2_048

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.radius + 1, self.key_blocks, self.tile_size)
            < 1
        ):
            raise ValueError(f"unusable {self}")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed integer: the bitwise majority of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than one
    shingle is treated as a single shingle, and a text with no words hashes to zero.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, k, None) for k in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(42)
    )
    votes, count = np.zeros(BITS, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), "<u8")):
        votes += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        count += len(batch)
    return int.from_bytes(
        np.packbits(2 * votes > count).tobytes(), "little", signed=True
    )


def find_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint``, ``group`` and ``component_id`` per row.

    ``group`` is a representative fingerprint of the row's group. ``component_id`` is the group's
    minimum id, or null if all its ids are null. Null and empty texts have fingerprint zero and are
    matched like any other text. Sharing an id does not put rows in the same group.
    """

    def fingerprint_row(
        doc_id: int | None, text_hash: int, text: bytes
    ) -> Iterator[tuple]:
        yield doc_id, text_hash, fingerprint(text, config.shingle_words)

    texts = docs.select("doc_id", _text_hash(), text_bytes())
    fingerprints = materialize(
        flat_map(
            texts,
            fingerprint_row,
            "doc_id bigint, text_hash bigint, fingerprint bigint",
        )
    )
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    )
    components = connected_components(build_fingerprint_edges(distinct, config))
    grouped = distinct.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    group = F.coalesce("component", "fingerprint").alias("group")
    grouped = materialize(grouped.select("fingerprint", "least_id", group))
    min_ids = grouped.groupBy("group").agg(F.min("least_id").alias("component_id"))
    labels = skew_join(grouped.drop("least_id"), min_ids, "group", "inner")
    labelled = skew_join(fingerprints, labels, "fingerprint", "inner")
    return labelled.select(*fingerprints.columns, "group", "component_id")


def keep_one_per_group(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Deduplicate each near-duplicate group to the row with the lowest id, keeping all columns.

    Null ids sort last and ties are broken by text hash. Among exact duplicates, any one is kept.
    """
    row_key = F.struct(*nulls_last("doc_id"), "text_hash").alias("identity")
    members = materialize(
        find_near_duplicates(docs, config).groupBy("group", row_key).count()
    )
    first = F.min(F.struct("identity", "count")).alias("first")
    canonical = members.groupBy("group").agg(first).select("first.*")
    duplicates = materialize(
        members.join(canonical.filter("count = 1"), "identity", "left_anti")
    )

    # Only shuffle candidate duplicates. All other rows stay in their input partitions.
    keyed = docs.select(document_id(), _text_hash(), F.struct("*").alias("row"))
    rows = keyed.select(row_key, "row")
    candidates, passthrough = split_by_bloom_filter(
        rows, duplicates.select("identity"), duplicates.count()
    )
    # A semi join would be pushed below the aggregate, sending all copies of a row to one task.
    deduplicated = candidates.dropDuplicates(["identity"]).join(
        canonical.select("identity"), "identity"
    )
    return passthrough.unionByName(deduplicated).select("row.*")


def build_fingerprint_edges(
    fingerprints: DataFrame, config: SimHashConfig
) -> DataFrame:
    """Return edges ``(a, b)`` connecting each distinct ``fingerprint`` to all within the radius."""

    def compare_tiles(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            yield pa.record_batch(
                list(_compute_tile_edges(batch, config.radius)), names=["a", "b"]
            )

    return map_batches(
        _tile_pairs(fingerprints, config), compare_tiles, "a bigint, b bigint"
    )


def _text_hash() -> Column:
    return F.xxhash64(text_or_empty()).alias("text_hash")


def _tile_pairs(fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return ``probes`` and ``targets`` for each tile pair in a bucket, including self-pairs."""
    blocks = bit_blocks(config.radius + config.key_blocks)
    masks = [bit_mask(chain(*key)) for key in combinations(blocks, config.key_blocks)]
    buckets = F.array(
        *(F.expr(f"xxhash64({mask}L, fingerprint & {mask}L)") for mask in masks)
    )
    entries = fingerprints.select("fingerprint", F.explode(buckets).alias("bucket"))
    shared_buckets = entries.groupBy("bucket").count().filter("count > 1")
    tile_counts = shared_buckets.select(
        "bucket", F.ceil(F.col("count") / config.tile_size).alias("tiles")
    )
    tiles = (
        skew_join(entries, tile_counts, "bucket", "inner")
        .groupBy(
            "bucket", "tiles", F.expr("pmod(xxhash64(fingerprint), tiles) AS tile")
        )
        .agg(F.collect_list("fingerprint").alias("members"))
    )
    return (
        tiles.withColumn("other", F.explode(F.expr("sequence(0, tiles - 1)")))
        .groupBy(
            "bucket",
            F.expr("least(tile, other) AS a"),
            F.expr("greatest(tile, other) AS b"),
        )
        .agg(
            F.expr("min_by(members, tile) AS probes"),
            F.expr("max_by(members, tile) AS targets"),
        )
        .selectExpr("probes", "targets", "a = b AS same")
    )


def _compute_tile_edges(batch: pa.RecordBatch, radius: int) -> Pairs:
    probes, targets = (
        batch[name].flatten().to_numpy() for name in ("probes", "targets")
    )
    n_probes, n_targets = (
        pc.list_value_length(batch[n]).to_numpy() for n in ("probes", "targets")
    )
    row_idx = np.repeat(np.arange(len(batch)), n_probes)
    probe_idx = np.arange(len(probes)) - (np.cumsum(n_probes) - n_probes)[row_idx]
    ends = np.cumsum(n_targets)[row_idx]
    is_self_pair = batch["same"].to_numpy(zero_copy_only=False)[row_idx]
    starts = ends - n_targets[row_idx] + np.where(is_self_pair, probe_idx + 1, 0)
    pair_batches = find_pairs_within_radius(probes, targets, starts, ends, radius)
    forests = [_spanning_forest(*pairs) for pairs in pair_batches]
    return _spanning_forest(*map(np.concatenate, zip(*forests)))


def _spanning_forest(src: np.ndarray, dst: np.ndarray) -> Pairs:
    """Reduce a graph to one edge from each non-root node to its component's minimum node."""
    nodes, edges = np.unique(np.stack([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    root = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        edges = root[edges]
    non_roots = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[non_roots], nodes[root[non_roots]]

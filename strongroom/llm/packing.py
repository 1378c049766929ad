"""Pack document pieces into as few training sequences as possible, without splitting them further.

Uses sum-of-squares bin packing (Csirik et al., JACM 2006): count the open sequences by remaining
capacity, and place each piece to minimise the sum of the squared counts. Pieces are hash
partitioned into shards of bounded size, which each reflect the corpus's length distribution and are
packed independently.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.llm.lookups import find_common_keys
from strongroom.operators.skew import is_hot
from strongroom.session import materialize

CAPACITY = 4_096
SHARD_PIECES = 50_000

_PACKING_ORDER = [
    ("length", "descending"),
    ("lot", "ascending"),
    ("number", "ascending"),
]


def pack_sum_of_squares(
    lengths: list[int], capacity: int
) -> tuple[list[int], list[int]]:
    """Pack the lengths in the given order and return their sequence ids and offsets.

    Ties go to the tightest fit. The total length gives a lower bound on the number of sequences;
    once it is reached, a new sequence is opened only for a piece that fits no existing one.
    """
    min_sequences = ceil(sum(lengths) / capacity)
    n_sequences = 0
    counts = np.zeros(capacity, np.int64)
    sequences_by_gap: list[list[int]] = [[] for _ in range(capacity)]
    sequence_ids, offsets = [], []
    for length in lengths:
        gap = capacity
        if len(residuals := np.flatnonzero(counts[length:])):
            # Placement decrements one count and increments another. Full sequences are not counted.
            costs = (
                1
                - 2 * counts[residuals + length]
                + (2 * counts[residuals] + 1) * (residuals > 0)
            )
            best = costs.argmin()
            if (
                n_sequences >= min_sequences
                or costs[best] <= 2 * counts[capacity - length] + 1
            ):
                gap = int(residuals[best]) + length
        if gap == capacity:
            sequence_id = n_sequences
            n_sequences = n_sequences + 1
        else:
            sequence_id = sequences_by_gap[gap].pop()
            counts[gap] -= 1
        if gap > length:
            sequences_by_gap[gap - length].append(sequence_id)
            counts[gap - length] += 1
        sequence_ids.append(sequence_id)
        offsets.append(capacity - gap)
    return sequence_ids, offsets


def pack_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, pieces_per_shard: int = SHARD_PIECES
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Existing ``sequence_id`` and ``offset`` columns are replaced; all others are preserved.
    Sequences are filled contiguously from offset 0. Duplicate rows are placed separately. Longer
    pieces are placed first, with ties broken by the hash of their id. Raises ``ValueError`` if a
    length is null or outside 1 to ``capacity``.
    """
    indexed = materialize(
        pieces.select(
            F.monotonically_increasing_id().alias("number"),
            F.xxhash64("doc_id", "piece").alias("lot"),
            F.col("length").cast("bigint"),
            F.struct("*").alias("row"),
        )
    )
    valid_count_expr = F.count_if(F.col("length").between(1, capacity))
    total_count, valid_count = indexed.agg(F.count("*"), valid_count_expr).first()
    if valid_count < total_count:
        raise ValueError(
            f"{total_count - valid_count} pieces have no length from 1 to {capacity}"
        )
    n_shards = max(ceil(total_count / pieces_per_shard), 1)

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(_PACKING_ORDER)
        local_ids, offsets = pack_sum_of_squares(shard["length"].to_pylist(), capacity)
        global_ids = np.array(local_ids) * n_shards + shard["shard"][0].as_py()
        return pa.table(
            {"number": shard["number"], "sequence_id": global_ids, "offset": offsets}
        )

    # Shard rows with a hot id by their row number instead, to avoid skew.
    shard_key = F.when(
        is_hot("lot", find_common_keys(indexed, "lot")), F.xxhash64("number")
    )
    assignments = (
        indexed.select("number", "lot", "length")
        .withColumn("shard", F.pmod(shard_key.otherwise(F.col("lot")), F.lit(n_shards)))
        .groupBy("shard")
        .applyInArrow(pack_shard, "number bigint, sequence_id bigint, offset bigint")
    )
    input_columns = [
        F.col("row")[c].alias(c) for c in pieces.drop("sequence_id", "offset").columns
    ]
    packed = indexed.select("number", "row").join(assignments, "number")
    return packed.select(*input_columns, "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
                "ids"
            ),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )

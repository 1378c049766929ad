"""Detect benchmark contamination in documents using only built-in Spark functions.

1. A *window* is a document span with the same number of word shingles as some benchmark item. Its
   SimHash is computed over the weighted vocabulary of the items of that size. Windows with too few
   in-vocabulary shingles to reach the similarity threshold are pruned first, with no loss of recall.
2. Multi-index hashing (Norouzi, Punjani and Fleet, CVPR 2012) pairs each window with every item of
   the same size whose fingerprint is within the Hamming radius. Such a pair differs by at most
   ``radius // blocks`` bits in some block, and the index holds all such variants of each item block.
3. Candidate pairs are verified with the exact weighted Jaccard similarity of their shingles.

Item shingles are down-weighted by the number of items containing them, so a shared prompt alone
does not count as contamination. All other shingles in a window have full weight, and each repeated
occurrence of a shingle counts separately.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.llm.columns import (
    array_sum,
    index_range,
    let,
    shingle,
    text_key,
    text_or_empty,
)
from strongroom.llm.hamming import BITS, bit_blocks, bit_mask
from strongroom.llm.lookups import join_lookup, join_sparse_lookup
from strongroom.session import materialize

# Weights are integers so that sums do not depend on summation order.
FULL_WEIGHT = 1_000


@dataclass(frozen=True)
class MatchConfig:
    """Parameters for matching a document window to a benchmark item.

    An exact copy has Hamming distance 0. A match at the default similarity threshold differs by 7
    bits on average and exceeds the default radius less than 1% of the time. An item longer than
    ``passage_shingles`` is split into equal passages, and a match on any passage counts.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 14
    blocks: int = 5
    passage_shingles: int = 256

    def __post_init__(self) -> None:
        counts = self.shingle_words, self.radius + 1, self.blocks, self.passage_shingles
        if min(counts) < 1 or not 0 < self.min_similarity <= 1:
            raise ValueError(f"unusable {self}")

    @property
    def flips(self) -> int:
        return self.radius // self.blocks

    @property
    def masks(self) -> list[int]:
        return [bit_mask(block) for block in bit_blocks(self.blocks)]


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the best ``similarity`` and its ``start`` word per matched (``text_key``, ``item_id``).

    Words are lowercased runs of letters and digits. A text shorter than the shingle length forms a
    single shingle, so such an item only matches a document with exactly the same words. Texts
    with no words never match. Items with identical words are deduplicated, keeping the smallest
    ``item_id``.
    """
    item_shingles = _item_shingles(benchmark, config)
    shingle_count, item_count = item_shingles.agg(
        F.count("*"), F.count_if("leads")
    ).first()
    items = materialize(
        item_shingles.groupBy("item", "origin", "size")
        .agg(F.collect_list(F.struct("shingle", "token", "weight")).alias("members"))
        .withColumn("item_print", _simhash(F.col("members")))
    )
    vocabulary = item_shingles.select("shingle", "size", "weight").distinct()

    hits = join_sparse_lookup(
        _explode_shingles(docs, config), vocabulary, "shingle", "inner", shingle_count
    )
    candidates = _find_candidate_items(
        _build_candidate_windows(hits, config), items, item_count, config
    )
    pairs = join_lookup(
        candidates,
        items.select("item", "origin", "members"),
        "item",
        "inner",
        shingle_count,
    )
    similarity = _weighted_jaccard(F.col("members"), F.col("shingles"), F.col("length"))
    best_match = F.max(
        F.struct(similarity.alias("similarity"), (-F.col("start")).alias("earliness"))
    )
    return (
        pairs.groupBy("text_key", "origin")
        .agg(best_match.alias("best"))
        .filter(F.col("best.similarity") >= config.min_similarity)
        .selectExpr(
            "text_key", "origin.item_id", "best.similarity", "-best.earliness AS start"
        )
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag and the number of matched items.

    ``item_id``, ``similarity`` and ``start`` describe the closest match, or are null if none exists.
    """
    closest_match = F.min(
        F.struct((-F.col("similarity")).alias("distance"), "start", "item_id")
    )
    match_summary = materialize(
        find_contamination(docs, benchmark, config)
        .groupBy("text_key")
        .agg(F.count("*").alias("n_items"), closest_match.alias("closest"))
    )
    keyed = docs.select("doc_id", text_key().alias("text_key"))
    return join_sparse_lookup(
        keyed, match_summary, "text_key", "left", match_summary.count()
    ).selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "zeroifnull(n_items) AS n_items",
        "closest.item_id",
        "-closest.distance AS similarity",
        "closest.start",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows in which :func:`find_contamination` finds an item, preserving all columns."""
    matches = find_contamination(docs, benchmark, config)
    contaminated_keys = materialize(
        matches.select("text_key", F.lit(True).alias("leaked")).distinct()
    )
    keyed = docs.select(F.struct("*").alias("row"), text_key().alias("text_key"))
    flagged = join_sparse_lookup(
        keyed, contaminated_keys, "text_key", "left", contaminated_keys.count()
    )
    return flagged.filter("leaked IS NULL").select("row.*")


def _shingle_hashes(config: MatchConfig) -> Column:
    """Return the hashes of a text's shingles, in order."""
    length = config.shingle_words

    def hash_shingles(words: Column) -> Column:
        count = F.greatest(F.size(words) - length + 1, F.least(F.size(words), F.lit(1)))
        return F.transform(
            index_range(count), lambda start: F.xxhash64(shingle(words, start, length))
        )

    casefolded = F.replace(F.lower(text_or_empty()), F.lit("ß"), F.lit("ss"))
    return let(
        F.regexp_extract_all(casefolded, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0), hash_shingles
    )


def _occurrence_tokens(shingles: Column) -> Column:
    """Pair each ``shingle`` with a ``token`` that distinguishes its repeated occurrences."""

    def assign_tokens(sorted_shingles: Column) -> Column:
        def tag_occurrence(value: Column, i: Column) -> Column:
            occurrence_idx = i + 1 - F.array_position(sorted_shingles, value)
            repeat_token = F.when(
                value == F.get(sorted_shingles, i - 1),
                F.xxhash64(value, occurrence_idx),
            )
            return F.struct(
                value.alias("shingle"), repeat_token.otherwise(value).alias("token")
            )

        return F.transform(sorted_shingles, tag_occurrence)

    return let(F.sort_array(shingles), assign_tokens)


def _item_shingles(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return one weighted row per shingle of each distinct item. ``leads`` flags its first row.

    Each passage of a long item becomes a separate ``item`` whose ``origin`` identifies the parent.
    """
    n_passages = f"ceil(size(shingles) / {config.passage_shingles})"
    start, end = (
        f"int(size(shingles) * bigint(part + {n}) div {n_passages})" for n in (0, 1)
    )
    item_shingles = materialize(
        benchmark.groupBy(_shingle_hashes(config).alias("shingles"))
        .agg(F.min("item_id").alias("item_id"))
        .withColumn(
            "origin", F.struct(F.xxhash64("shingles").alias("content"), "item_id")
        )
        .withColumn("part", F.explode(index_range(F.expr(n_passages))))
        .withColumn(
            "shingles", F.expr(f"slice(shingles, {start} + 1, {end} - {start})")
        )
        .withColumns({"item": F.xxhash64("origin", "part"), "size": F.size("shingles")})
        .select(
            "item",
            "origin",
            "size",
            F.posexplode(_occurrence_tokens(F.col("shingles"))),
        )
        .selectExpr("item", "origin", "size", "pos = 0 AS leads", "col.*")
    )
    weight = F.ceil(FULL_WEIGHT / (1 + F.ln(F.count_distinct("origin.content"))))
    weights = item_shingles.groupBy("shingle").agg(weight.alias("weight"))
    return materialize(
        join_lookup(item_shingles, weights, "shingle", "inner", item_shingles.count())
    )


def _explode_shingles(docs: DataFrame, config: MatchConfig) -> DataFrame:
    shingled = docs.select(
        text_key().alias("text_key"), _shingle_hashes(config).alias("shingles")
    )
    # With an inner explode, Spark would add a filter that computes the shingles a second time.
    exploded = F.posexplode_outer("shingles").alias("position", "shingle")
    return shingled.withColumn("total", F.size("shingles")).select(
        "text_key", "total", exploded
    )


def _build_candidate_windows(hits: DataFrame, config: MatchConfig) -> DataFrame:
    """Return every window with enough hits, with the matched ``shingles`` and their fingerprint.

    Hits are grouped into overlapping tiles of twice the window size, which keeps groups small even
    for long or heavily duplicated documents. A document shorter than the item is a single window.
    """
    size = F.col("size")
    length = F.col("length")
    start = F.col("start")
    has_enough_hits = F.size("hits") / length >= config.min_similarity
    tile_idx = F.expr("position div size")
    tiles = (
        hits.withColumn("tile", F.explode(F.array(tile_idx, tile_idx - 1)))
        .groupBy("text_key", "total", "size", (F.col("tile") * size).alias("first"))
        .agg(F.collect_set(F.struct("position", "shingle", "weight")).alias("hits"))
        .withColumn("length", F.least("size", "total"))
        .withColumn("last", F.expr("least(first + size - 1, total - length)"))
        .filter(F.expr("first BETWEEN 0 AND last") & has_enough_hits)
    )
    window_hits = F.filter(
        "hits", lambda hit: hit["position"].between(start, start + length - 1)
    )
    windows = tiles.withColumn("start", F.explode(F.sequence("first", "last")))
    return (
        windows.withColumn("hits", window_hits)
        .filter(has_enough_hits)
        .withColumns(
            {"shingles": F.col("hits.shingle"), "print": _simhash(F.col("hits"))}
        )
        .select("text_key", "size", "start", "length", "shingles", "print")
    )


def _simhash(features: Column) -> Column:
    """Compute a SimHash, setting each bit by weighted majority vote of the shingle hashes."""

    def compute_bit(bit: Column) -> Column:
        weighted_sum = array_sum(
            features, lambda f: (F.getbit(f["shingle"], bit) * 2 - 1) * f["weight"]
        )
        return F.call_function("shiftleft", (weighted_sum > 0).cast("bigint"), bit)

    # Make the result non-nullable so joins do not duplicate this expression in a null check.
    return F.coalesce(
        array_sum(F.sequence(F.lit(0), F.lit(BITS - 1)), compute_bit), F.lit(0)
    )


def _find_candidate_items(
    windows: DataFrame, items: DataFrame, item_count: int, config: MatchConfig
) -> DataFrame:
    """Pair each window exactly once with every same-size ``item`` within the Hamming radius."""
    variants = [
        f"named_struct('mask', {bit_mask(block)}L, 'flipped', {bit_mask(bits)}L)"
        for block in bit_blocks(config.blocks)
        for n_flips in range(config.flips + 1)
        for bits in combinations(block, n_flips)
    ]
    item_variants = items.selectExpr(
        "item", "size", "item_print", f"inline(array({', '.join(variants)}))"
    )
    index = item_variants.selectExpr(
        "item",
        "item_print",
        "xxhash64(size, mask, (item_print ^ flipped) & mask) AS cell",
    )
    masks = F.array(*(F.lit(mask).cast("bigint") for mask in config.masks))
    probes = windows.withColumn("mask", F.explode(masks))
    probes = probes.withColumn("cell", F.expr("xxhash64(size, mask, print & mask)"))

    diff_bits = F.col("print").bitwiseXOR(F.col("item_print"))
    matching_masks = F.filter(
        masks, lambda mask: F.bit_count(diff_bits.bitwiseAND(mask)) <= config.flips
    )
    candidates = join_lookup(probes, index, "cell", "inner", item_count * len(variants))
    within_radius = candidates.filter(F.bit_count(diff_bits) <= config.radius)
    deduplicated = within_radius.filter(F.get(matching_masks, 0) == F.col("mask"))
    return deduplicated.select("text_key", "start", "length", "shingles", "item")


def _weighted_jaccard(
    item_shingles: Column, window_shingles: Column, window_length: Column
) -> Column:
    """Compute weighted Jaccard similarity of an item and a window, given its vocabulary hits."""

    def compute_similarity(intersection: Column) -> Column:
        unmatched_weight = (window_length - F.size(intersection)).cast(
            "bigint"
        ) * FULL_WEIGHT
        return array_sum(intersection["weight"]) / (
            array_sum(item_shingles["weight"]) + unmatched_weight
        )

    def intersect(tokens: Column) -> Column:
        return F.filter(item_shingles, lambda x: F.array_contains(tokens, x["token"]))

    return let(
        let(_occurrence_tokens(window_shingles)["token"], intersect), compute_similarity
    )

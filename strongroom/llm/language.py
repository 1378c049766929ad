"""Identify a text's language by finding the compression model that encodes it in the fewest bits.

Training counts the byte n-grams of all labelled texts and shuffles only the counts. Prediction is
a single pass with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strongroom.llm.batches import Batches, map_batches, slice_batches
from strongroom.llm.columns import document_id, text_bytes, text_or_empty
from strongroom.llm.ppm import BLOCK_BYTES, MAX_ORDER, ContextTree, text_grams
from strongroom.session import materialize

UNDETERMINED = "und"

ORDER = 3
MAX_NODES = 2_000_000
MAX_LANGUAGES = 1_000


@dataclass(frozen=True)
class LanguageModel:
    """One PPM context tree per language, sorted by language name."""

    order: int
    trees: dict[str, ContextTree]


def train_language_model(
    docs: DataFrame, order: int = ORDER, max_nodes: int = MAX_NODES
) -> LanguageModel:
    """Train a PPM model per non-null ``lang``, using contexts of up to ``order`` bytes.

    Model size is capped at ``max_nodes`` n-grams across all trees. The n-grams that are rarest
    within their language are pruned first, and their bytes back off to shorter contexts. A retained
    n-gram has the same probability as in the unpruned tree. Duplicate rows are each counted.
    Languages with only null or empty texts are omitted.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {MAX_ORDER}")
    nodes = materialize(_count_grams(docs, order))
    lang_sizes = (
        nodes.filter("gram < 512").groupBy("lang").agg(F.sum("n").alias("n_bytes"))
    )
    if lang_sizes.count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    binned = nodes.join(F.broadcast(lang_sizes), "lang")
    binned = binned.withColumn("rarity", F.expr("floor(8 * log2(n_bytes / n))"))
    bins = sorted(binned.groupBy("rarity").count().collect())
    totals = accumulate(count for _, count in bins)
    max_rarity = max(
        (b.rarity for b, total in zip(bins, totals) if total <= max_nodes), default=-1
    )
    window = Window.partitionBy("lang", F.shiftright("gram", 8))
    unpruned_stats = {
        "total": F.sum("n").over(window),
        "followers": F.count("*").over(window),
    }
    columns = ["gram", "n", *unpruned_stats]
    retained = binned.withColumns(unpruned_stats).filter(F.col("rarity") <= max_rarity)
    retained = retained.select("lang", *columns).toArrow()

    trees = {}
    for language in sorted(retained["lang"].unique().to_pylist()):
        lang_nodes = retained.filter(pc.field("lang") == language)
        trees[language] = ContextTree(
            *(lang_nodes[name].to_numpy() for name in columns)
        )
    return LanguageModel(order, trees)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, ``lang_pred``, ``score`` and code length in ``bits``.

    The score is the language's posterior probability under a uniform prior. Ties are broken by
    language name. Null texts and texts without letters are labelled ``und`` with score 0 and null
    bits, as is every text if the model has no languages.
    """

    def predict(batches: Batches) -> Batches:
        languages = pa.array(list(model.trees) or [UNDETERMINED])
        for batch in slice_batches(batches, BLOCK_BYTES):
            bits = (
                code_lengths(batch["text"], model)
                if model.trees
                else np.zeros((1, len(batch)))
            )
            min_bits = bits.min(axis=0)
            score = 1 / np.exp2(min_bits - bits).sum(axis=0)
            results = {
                "best": languages.take(bits.argmin(axis=0)),
                "p": score,
                "b": min_bits,
            }
            yield pa.record_batch(
                {name: batch[name] for name in ("doc_id", "legible")} | results
            )

    is_classifiable = text_or_empty().rlike(r"\p{L}") & F.lit(bool(model.trees))
    texts = docs.select(document_id(), is_classifiable.alias("legible"), text_bytes())
    schema = "doc_id bigint, legible boolean, best string, p double, b double"
    predictions = map_batches(texts, predict, schema)
    return predictions.select(
        "doc_id",
        F.when(predictions.legible, predictions.best)
        .otherwise(UNDETERMINED)
        .alias("lang_pred"),
        F.when(predictions.legible, predictions.p).otherwise(0.0).alias("score"),
        F.when(predictions.legible, predictions.b).alias("bits"),
    )


def code_lengths(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    """Return exact code lengths in bits by language and text, scoring each distinct n-gram once."""
    bits = np.zeros((len(model.trees), len(texts)))
    for grams, bounds in text_grams(texts, model.order):
        encoded = pa.array(grams).dictionary_encode()
        unique = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy().astype(np.intp)
        nonempty = np.flatnonzero(np.diff(bounds))
        for total, tree in zip(bits, model.trees.values()):
            total[nonempty] += np.add.reduceat(
                tree.code_lengths(unique)[indices], bounds[nonempty]
            )
    return bits


def _count_grams(docs: DataFrame, order: int) -> DataFrame:
    def count_longest_grams(batches: Batches) -> Batches:
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for grams, _ in text_grams(texts, order):
                    unique, counts = pc.value_counts(pa.array(grams)).flatten()
                    columns = [pa.repeat(language, len(unique)), unique, counts]
                    yield pa.record_batch(columns, ["lang", "gram", "n"])

    labelled = docs.filter(F.isnotnull("lang")).select(
        F.col("lang").cast("string"), text_bytes()
    )
    longest_gram_counts = (
        map_batches(labelled, count_longest_grams, "lang string, gram bigint, n bigint")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    sentinels = F.array(
        *(F.lit(256**length).cast("bigint") for length in range(1, order + 2))
    )
    return (
        longest_gram_counts.withColumn("lead", F.explode(sentinels))
        .filter("lead <= gram")
        .groupBy("lang", F.expr("gram & (lead - 1) | lead").alias("gram"))
        .agg(F.sum("n").alias("n"))
    )

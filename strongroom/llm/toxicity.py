"""Score document toxicity with ordinal regression on word and word-stem features.

The model is trained on a bounded sample of labeled documents. Spark counts all their terms and
selects those associated with higher grades; the term weights are then fitted in memory. Scoring
is a single pass over the full text of every document, with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.llm import ordinal
from strongroom.llm.batches import Batches, map_batches, slice_batches
from strongroom.llm.columns import document_id
from strongroom.llm.ordinal import SparseRows
from strongroom.llm.terms import count_terms, normalized_text
from strongroom.session import materialize


@dataclass(frozen=True)
class TrainingConfig:
    """Training limits and hyperparameters, independent of corpus size.

    Attributes:
        max_examples: Maximum number of labeled documents, sampled by the hash of their ID.
        max_terms: Maximum vocabulary size.
        min_evidence: Minimum z-score of a term's association with higher grades.
        penalty: L1 regularization strength, in log-likelihood per unit of weight.
    """

    max_examples: int = 30_000
    max_terms: int = 10_000
    min_evidence: float = 4.0
    penalty: float = 2.0


@dataclass(frozen=True)
class SeverityModel:
    """A fitted model: ascending ``grades``, the thresholds between them, and weighted ``terms``."""

    grades: np.ndarray
    thresholds: np.ndarray
    terms: pa.Array
    weights: np.ndarray


def train_severity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> SeverityModel:
    """Fit a model to ``labels``: ``doc_id`` and integer ``grade`` (0 is harmless, higher is worse).

    If an ID has multiple grades, the highest applies to every row with that ID. Null IDs, null
    grades and IDs with no matching document are ignored. With only one distinct grade, the model
    always predicts that grade; with none, it predicts that everything is harmless.
    """
    examples = _sample_examples(docs, labels, config.max_examples)
    terms = _select_predictive_terms(examples, config)

    def featurize_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            features = _extract_features(batch["words"], terms)
            offsets = np.searchsorted(features.rows, np.arange(len(batch) + 1))
            entries = features.columns.astype(np.int32), features.values.astype(
                np.float32
            )
            indices, data = (
                pa.ListArray.from_arrays(offsets, values) for values in entries
            )
            yield batch.drop_columns("words").append_column(
                "at", indices
            ).append_column("x", data)

    schema = "lot bigint, grade int, at array<int>, x array<float>"
    sample = map_batches(examples, featurize_batches, schema).toArrow().sort_by("lot")
    features = SparseRows(
        (len(sample), len(terms)),
        pc.list_parent_indices(sample["at"]).to_numpy(),
        pc.list_flatten(sample["at"]).to_numpy().astype(np.intp),
        pc.list_flatten(sample["x"]).to_numpy(),
    )
    levels, ranks = np.unique(sample["grade"].to_numpy(), return_inverse=True)
    weights, thresholds = ordinal.fit(features, ranks, config.penalty)
    levels = levels if len(levels) else np.zeros(1, np.int32)
    return SeverityModel(
        levels, thresholds, terms.filter(weights > 0), weights[weights > 0]
    )


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Return each row's ``doc_id``, expected ``severity``, median ``grade`` and toxicity.

    ``p_toxic`` is the probability of a grade above 0, and ``toxic`` is true when it exceeds 0.5.
    Null or empty text scores the same as any text with no predictive terms.
    """
    output_columns = ["doc_id", "toxic", "severity", "grade", "p_toxic"]

    def score_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            scores = _extract_features(batch["words"], model.terms).scores(
                model.weights
            )
            exceedance_probs = ordinal.exceedance_probabilities(
                scores, model.thresholds
            )
            probs = -np.diff(exceedance_probs, prepend=1.0, append=0.0)
            median = model.grades[(exceedance_probs > 0.5).sum(axis=1)]
            results = [
                median > 0,
                probs @ model.grades,
                median,
                probs @ (model.grades > 0),
            ]
            yield pa.record_batch([batch["doc_id"], *results], output_columns)

    schema = "doc_id bigint, toxic boolean, severity double, grade int, p_toxic double"
    return map_batches(
        docs.select(document_id(), normalized_text()), score_batches, schema
    )


def _extract_features(texts: pa.Array, terms: pa.Array) -> SparseRows:
    """Compute length-normalized term features: log(1 + occurrences per 1,000 words)."""
    _, frequencies = count_terms(texts, terms)
    return replace(frequencies, values=np.log1p(1_000 * frequencies.values))


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labeled documents, returning ``words``, ``grade`` and the hash sort key ``lot``.

    Only the bounded sets of sampled keys and labels are broadcast, so the joins shuffle no text.
    """
    sampled_labels = (
        labels.dropna(subset=["doc_id", "grade"])
        .groupBy("doc_id")
        .agg(F.max("grade").cast("int").alias("grade"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    labeled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    row_hash = F.xxhash64("doc_id", "text").alias("lot")
    examples = materialize(labeled_docs.select(row_hash, "grade", normalized_text()))
    if examples.count() <= max_examples:
        return examples
    # Duplicate document IDs pushed the sample over the limit.
    sampled_hashes = (
        examples.select("lot").distinct().orderBy("lot").limit(max_examples)
    )
    return materialize(
        examples.join(F.broadcast(sampled_hashes), "lot").dropDuplicates(["lot"])
    )


def _select_predictive_terms(examples: DataFrame, config: TrainingConfig) -> pa.Array:
    """Select the terms most strongly associated with above-average grades, using a trend test."""
    count, mean, stddev = examples.agg(
        F.count("*"), F.avg("grade"), F.stddev_pop("grade")
    ).first()
    if not stddev:
        return pa.array([], pa.string())

    def compute_term_stats(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            terms, freqs = count_terms(batch["words"])
            grades = batch["grade"].to_numpy()[freqs.rows]
            sums = np.bincount(freqs.columns, grades).astype(np.int64)
            yield pa.record_batch(
                {"term": terms, "n": np.bincount(freqs.columns), "grades": sums}
            )

    n = F.col("n")
    z_score = F.try_divide(
        F.col("grades") - n * mean, stddev * F.sqrt(n * (1 - n / count))
    )
    top_terms = (
        map_batches(
            examples, compute_term_stats, "term string, n bigint, grades bigint"
        )
        .groupBy("term")
        .agg(F.sum("n").alias("n"), F.sum("grades").alias("grades"))
        .filter(z_score >= config.min_evidence)
        .orderBy(z_score.desc(), "term")
        .limit(config.max_terms)
    )
    return pa.array([row.term for row in top_terms.collect()], pa.string())

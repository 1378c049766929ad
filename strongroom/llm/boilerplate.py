"""Detect short lines that repeat significantly more often than expected by chance.

Short lines of common words recur without being copied, increasingly so as the corpus grows, so a
fixed count threshold cannot identify boilerplate. Instead, a line's repeat count is compared with
the expected number of lines starting with its words under a unigram model, where each word is drawn
independently at its frequency in the rest of the corpus.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.llm.batches import (
    Batches,
    arrow_schema,
    rows_to_batch,
    flat_map,
    map_batches,
    slice_batches,
)
from strongroom.llm.key_filter import split_by_bloom_filter
from strongroom.llm.lookups import join_lookup
from strongroom.llm.units import (
    LINE,
    normalise,
    normalized_words,
    trim_span,
    unit_spans,
)
from strongroom.session import materialize

# A line is boilerplate if the probability of reaching its repeat count by chance is below this.
SIGNIFICANCE = 0.001


def find_boilerplate_lines(texts: DataFrame, length_limit: int) -> DataFrame:
    """Return each ``row`` whose ``text`` has short ``boilerplate`` lines, with their trimmed spans.

    Includes every occurrence, even the first. Row numbers must be unique. The input is read twice.
    """

    def extract_line_stats(row_id: int, text: str) -> Iterator[tuple]:
        spans = [trim_span(text, span) for span in unit_spans(text, [LINE])]
        short_lines = [
            (a, b, normalise(text[a:b])) for a, b in spans if b - a < length_limit
        ]
        yield row_id, len(spans), len(normalized_words(text)), short_lines

    texts = texts.filter(F.isnotnull("text")).select("row", "text")
    short_lines_type = "array<struct<start: bigint, end: bigint, line: string>>"
    line_stats = materialize(
        flat_map(
            texts,
            extract_line_stats,
            f"row bigint, n_lines bigint, n_words bigint, short {short_lines_type}",
        )
    )
    n_lines, n_words = line_stats.agg(F.sum("n_lines"), F.sum("n_words")).first()
    lines = line_stats.select("row", F.inline("short"))
    repeated = (
        lines.groupBy("line")
        .agg(F.expr("count(*) - 1 AS repeats"))
        .filter("repeats > 0")
    )
    boilerplate = materialize(
        _filter_significant_repeats(repeated, texts, n_lines or 1, n_words or 1)
    )
    return (
        join_lookup(lines, boilerplate, "line", "inner", boilerplate.count())
        .groupBy("row")
        .agg(F.collect_list(F.array("start", "end")).alias("boilerplate"))
    )


def _filter_significant_repeats(
    repeated: DataFrame, texts: DataFrame, n_lines: int, n_words: int
) -> DataFrame:
    """Keep each ``line`` whose ``repeats`` are significant under the Poisson Chernoff bound."""
    line_words = materialize(
        repeated.withColumn("words", F.split("line", " "))
        .withColumn("word", F.explode("words"))
        .selectExpr(
            "line", "repeats", "word", "size(filter(words, w -> w = word)) AS times"
        )
    )
    vocabulary = line_words.select("word").distinct()
    vocabulary_size = vocabulary.count()
    candidate_counts, _ = split_by_bloom_filter(
        _count_words(texts), vocabulary, vocabulary_size
    )
    word_counts = materialize(
        candidate_counts.groupBy("word").agg(F.sum("n").alias("n"))
    )

    # Exclude the line's own repeats, which would inflate its word frequencies and expected count.
    background_count = F.expr("n - repeats * times")
    log_expected = math.log(n_lines) + F.sum(F.log(background_count / n_words))
    neg_log_bound = F.expr(
        "repeats * (ln(repeats) - log_expected - 1) + exp(log_expected)"
    )
    return (
        join_lookup(line_words, word_counts, "word", "inner", word_counts.count())
        .groupBy("line", "repeats")
        .agg(log_expected.alias("log_expected"))
        .filter(
            F.expr("ln(repeats) > log_expected")
            & (neg_log_bound > -math.log(SIGNIFICANCE))
        )
        .select("line")
    )


def _count_words(texts: DataFrame) -> DataFrame:
    """Return partial word counts: one (``word``, ``n``) row per distinct word per batch slice."""
    ddl = "word string, n bigint"
    schema = arrow_schema(ddl)

    def count_per_batch(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            counts: Counter[str] = Counter()
            for text in batch["text"].to_pylist():
                counts.update(normalized_words(text))
            yield rows_to_batch(counts.items(), schema)

    return map_batches(texts.select("text"), count_per_batch, ddl)

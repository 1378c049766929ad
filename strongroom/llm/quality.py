"""Reject documents that are too short, repetitive or not prose, using only Spark built-ins.

Rules are profiled on a sample to choose their evaluation order. The order affects cost, but never
whether a document passes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.llm import measures
from strongroom.llm.cascade import (
    SAMPLE_ROWS,
    Rule,
    first_rejection,
    order_rules,
    profile_rules,
)
from strongroom.llm.columns import let, text_or_empty

MIN_WORDS = 10
MAX_REPEATED_WORDS_PERCENT = 20
MAX_SYMBOLS_PER_100_WORDS = 20
MAX_DUPLICATE_LINES_PERCENT = 50
MAX_DOUBLED_WORDS_PERCENT = 35
MAX_CAPITALS_PERCENT = 40
MIN_LETTERS_PERCENT = 50
MEAN_WORD_LENGTHS = (2, 15)


def _exceeds_percent(count: Column, percent: int, total: Column) -> Column:
    return count.cast("bigint") * 100 > total.cast("bigint") * percent


def _is_too_short(text: Column, words: Column) -> Column:
    return F.size(words) < MIN_WORDS


def _has_repeated_phrases(text: Column, words: Column) -> Column:
    return _exceeds_percent(
        measures.count_repeated_words(words), MAX_REPEATED_WORDS_PERCENT, F.size(words)
    )


def _has_excess_symbols(text: Column, words: Column) -> Column:
    n_symbols = measures.count_matches(text, measures.SYMBOLS)
    return _exceeds_percent(n_symbols, MAX_SYMBOLS_PER_100_WORDS, F.size(words))


def _has_duplicate_lines(text: Column, words: Column) -> Column:
    def exceeds_duplicate_limit(lines: Column) -> Column:
        return _exceeds_percent(
            measures.count_duplicates(lines), MAX_DUPLICATE_LINES_PERCENT, F.size(lines)
        )

    return let(measures.non_blank_lines(text), exceeds_duplicate_limit)


def _has_doubled_words(text: Column, words: Column) -> Column:
    doubled_words = F.filter(words, lambda word, i: word == F.get(words, i - 1))
    return _exceeds_percent(
        F.size(doubled_words), MAX_DOUBLED_WORDS_PERCENT, F.size(words)
    )


def _has_excess_uppercase(text: Column, words: Column) -> Column:
    return _exceeds_percent(
        measures.count_matches(text, r"\p{Lu}"), MAX_CAPITALS_PERCENT, F.length(text)
    )


def _has_too_few_letters(text: Column, words: Column) -> Column:
    n_non_letters = measures.count_matches(text, rf"[^\p{{L}}\p{{M}}{measures.SPACES}]")
    return _exceeds_percent(
        n_non_letters, 100 - MIN_LETTERS_PERCENT, measures.word_chars(words)
    )


def _has_abnormal_word_length(text: Column, words: Column) -> Column:
    return ~F.try_divide(measures.word_chars(words), F.size(words)).between(
        *MEAN_WORD_LENGTHS
    )


# Rules applied to every corpus.
BASE_RULES = (
    Rule("too_short", _is_too_short),
    Rule("repeats_phrases", _has_repeated_phrases),
)

# Rules for prose with space-separated words. Code and other writing systems need their own.
PROSE_RULES = (
    Rule("many_symbols", _has_excess_symbols),
    Rule("repeats_lines", _has_duplicate_lines),
    Rule("stutters", _has_doubled_words),
    Rule("shouts", _has_excess_uppercase),
    Rule("few_letters", _has_too_few_letters),
    Rule("odd_word_length", _has_abnormal_word_length),
)


def rejection_reason(
    docs: DataFrame, rules: Sequence[Rule] = PROSE_RULES, sample_rows: int = SAMPLE_ROWS
) -> Column:
    """Return a column for ``docs`` naming the base or supplied rule that rejects each row, or null.

    If several rules reject a row, the first in the profiled order is reported. A rule that
    evaluates to null counts as a pass.
    """
    rules = [*BASE_RULES, *rules]
    ordered = order_rules(rules, profile_rules(docs, rules, sample_rows))
    text = text_or_empty()
    return let(
        measures.split_words(text), lambda words: first_rejection(ordered, text, words)
    )


def filter_by_quality(
    docs: DataFrame, rules: Sequence[Rule] = PROSE_RULES, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Return the rows that pass every rule, with all columns. Null text counts as too short."""
    return docs.filter(rejection_reason(docs, rules, sample_rows).isNull())


def assess_quality(
    docs: DataFrame, rules: Sequence[Rule] = PROSE_RULES, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Return each row's ``doc_id``, quality metrics, and ``base_failed`` and ``kept`` flags.

    ``kept`` matches :func:`filter_by_quality`. Null or empty text has zero counts and fails.
    """
    ordered = order_rules(rules, profile_rules(docs, rules, sample_rows))
    text = text_or_empty()

    def build_report(words: Column, n_repeated: Column) -> Column:
        is_repetitive = _exceeds_percent(
            n_repeated, MAX_REPEATED_WORDS_PERCENT, F.size(words)
        )
        base_failed = _is_too_short(text, words) | is_repetitive
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            measures.word_chars(words).alias("word_chars"),
            measures.count_matches(text, measures.SYMBOLS).alias("n_symbols"),
            measures.count_duplicates(measures.non_blank_lines(text)).alias(
                "n_dup_lines"
            ),
            n_repeated.alias("n_repeat_words"),
            base_failed.alias("base_failed"),
            (~base_failed & first_rejection(ordered, text, words).isNull()).alias(
                "kept"
            ),
        )

    def assess_words(words: Column) -> Column:
        return let(
            measures.count_repeated_words(words),
            lambda count: build_report(words, count),
        )

    reports = docs.select(
        "doc_id", let(measures.split_words(text), assess_words).alias("report")
    )
    return reports.select("doc_id", "report.*")

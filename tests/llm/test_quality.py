import random
import re
from collections import Counter

from pyspark.sql import functions as F

from strongroom.llm import measures
from strongroom.llm.cascade import (
    Profile,
    Rule,
    first_rejection,
    order_rules,
    profile_rules,
)
from strongroom.llm.quality import (
    BASE_RULES,
    PROSE_RULES,
    assess_quality,
    filter_by_quality,
)
from strongroom.sources.tables import read_table
from tests.helpers import row_multiset, get_physical_plan
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)

# Synthetic test data: one low-quality text per rule.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(0, 9),
    "repeats_phrases": f"{generate_text(1, 30)} {generate_text(1, 6)}",
    "many_symbols": generate_text(2, 40).replace(" ", "# "),
    "repeats_lines": "".join(
        f"{generate_text(n, 5)}\nmenu\nhome\nabout\n" for n in range(9)
    ),
    "stutters": " ".join(f"{word} {word}" for word in generate_text(3, 20).split()),
    "shouts": generate_text(4, 40).upper(),
    "few_letters": " ".join(map(str, range(100, 140))),
    "odd_word_length": " ".join(
        generate_text(n, 5).replace(" ", "") for n in range(12)
    ),
}


def reference_counts(doc_id, text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_words = len(
        {i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)}
    )
    base_failed = len(words) < 10 or 100 * repeated_words > 20 * len(words)
    symbols, repeated_lines = sum(map(text.count, "#*$%&|<>")), len(lines) - len(
        set(lines)
    )
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        symbols,
        repeated_lines,
        repeated_words,
        base_failed,
    )


def test_counts_match_brute_force_and_filter_matches_report(spark, sample_folder):
    rng = random.Random(0)
    random_texts = ["".join(rng.choices("ab#  \n\r", k=n)) for n in range(300)]
    rows = [
        *read_sample_rows(sample_folder),
        *make_edge_case_rows(),
        *enumerate([*random_texts, *LOW_QUALITY_TEXTS.values()]),
    ]
    rows.append((0, "again " * 50_000))
    docs = documents(spark, rows)
    report = assess_quality(docs).collect()
    assert Counter(row[:-1] for row in report) == Counter(
        reference_counts(*row) for row in rows
    )
    assert not any(row.kept and row.base_failed for row in report)
    assert row_multiset(filter_by_quality(docs), "doc_id") == Counter(
        (row.doc_id,) for row in report if row.kept
    )


def test_each_rule_rejects_only_its_target_text_and_accepts_prose(spark):
    docs = documents(
        spark,
        enumerate(
            [*LOW_QUALITY_TEXTS.values(), generate_text(9, 10), generate_text(9, 500)]
        ),
    )
    profile = profile_rules(docs, [*BASE_RULES, *PROSE_RULES])
    assert profile.outcomes == {
        frozenset(): 2,
        **{frozenset([name]): 1 for name in LOW_QUALITY_TEXTS},
    }


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    costs = {"idle": 1, "dear": 100, "twin": 3, "cheap": 2}
    outcomes = {
        frozenset(["cheap", "twin", "dear"]): 30,
        frozenset(["dear"]): 60,
        frozenset(): 10,
    }
    ordered = order_rules(
        [Rule(name, None) for name in costs], Profile(costs, outcomes)
    )
    assert [rule.name for rule in ordered] == ["cheap", "dear", "idle", "twin"]


def test_profiling_orders_faster_rule_first_when_rejections_are_equal(spark):
    rules = [
        Rule("slow", lambda text, words: measures.count_repeated_words(words) >= 0),
        Rule("fast", lambda text, words: F.size(words) >= 0),
    ]
    docs = documents(spark, [(n, generate_text(n, 5_000)) for n in range(60)])
    assert order_rules(rules, profile_rules(docs, rules)) == rules[::-1]


def test_rules_short_circuit_after_first_rejection(spark):
    def raise_if_evaluated(text, words):
        return F.raise_error(text).cast("boolean")

    text = F.col("text")
    rejection_reason = first_rejection(
        [*BASE_RULES, Rule("trap", raise_if_evaluated)],
        text,
        measures.split_words(text),
    )
    assert row_multiset(documents(spark, [(1, "short")]), rejection_reason) == {
        ("too_short",): 1
    }


def test_report_agrees_with_labels_without_python_udfs_or_shuffle(spark, sample_folder):
    report_df = assess_quality(read_table(spark, sample_folder, "documents"))
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(report_df))
    labelled_df = report_df.join(read_table(spark, sample_folder, "labels"), "doc_id")
    outcomes = row_multiset(labelled_df, "base_failed", "quality", "kept")
    assert outcomes[False, 1, False] == 0
    assert outcomes[False, 0, False] > 10 * outcomes[False, 0, True]

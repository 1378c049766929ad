import math
import re
import unicodedata
from collections import Counter
from itertools import groupby

from pyspark.sql import functions as F

from strongroom.llm.line_dedup import LINE, PARAGRAPH, remove_repeated_units
from tests.helpers import row_multiset
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)

FOOTER = "All rights to this invented page are reserved by nobody"


def texts_by_id(result):
    return dict(result.select("doc_id", "text").collect())


def normalize_words(text):
    return tuple(unicodedata.normalize("NFKC", text).casefold().split())


def find_overrepresented_lines(texts):
    line_counts = Counter(
        normalize_words(line)
        for text in texts
        for line in text.split("\n")
        if line.strip()
    )
    word_counts = Counter(word for text in texts for word in normalize_words(text))
    n_lines = line_counts.total()
    n_words = word_counts.total()
    for line, count in line_counts.items():
        repeats = count - 1
        word_probs = (
            (word_counts[word] - repeats * line.count(word)) / n_words for word in line
        )
        mean = n_lines * math.prod(word_probs)
        if (
            repeats > mean
            and math.exp(repeats - mean) * (mean / repeats) ** repeats < 0.001
        ):
            yield line


def test_line_dedup_matches_sequential_reference_on_sample(spark, sample_folder):
    rows = sorted(read_sample_rows(sample_folder))
    seen_lines = set()
    seen_texts = set()
    expected = {}
    boilerplate = set(find_overrepresented_lines([text for _, text in rows]))

    def is_duplicate(line):
        already_seen = normalize_words(line) in seen_lines
        seen_lines.add(normalize_words(line))
        return already_seen and bool(line.strip())

    for doc_id, text in rows:
        expected[doc_id] = ""
        for repeated, group in groupby(re.findall(r"[^\n]*\n*", text), is_duplicate):
            run = list(group)
            if not repeated:
                expected[doc_id] += "".join(run)
            elif (
                len("".join(run).strip()) < 20
                and normalize_words(text) not in seen_texts
            ):
                expected[doc_id] += "".join(
                    line for line in run if normalize_words(line) not in boilerplate
                )
        seen_texts.add(normalize_words(text))
    result = remove_repeated_units(documents(spark, rows), [LINE], min_chars=20)
    assert texts_by_id(result) == expected != dict(rows)


def test_keeps_first_occurrence_and_reports_offsets_in_original_text(spark):
    uppercase_footer = FOOTER.upper().replace(" ", "  ")
    rows = [
        (2, f"😀 intro\n{uppercase_footer}\nend"),
        (1, f"{FOOTER}\nok\n{FOOTER}\nok"),
    ]
    result = {
        row.doc_id: row
        for row in remove_repeated_units(documents(spark, rows)).collect()
    }
    assert result[1].text == f"{FOOTER}\nok\n"
    assert result[2].text == "😀 intro\nend"
    assert [rows[0][1][start:end] for start, end in result[2].removed] == [
        f"{uppercase_footer}\n"
    ]


def test_removes_mid_line_passage_and_preserves_line_breaks(spark):
    passage = " ".join(f"{generate_text(n, 20)}." for n in range(3))
    rows = [
        (1, f"One. {passage} More."),
        (2, f"Two. {passage} Less.\nLast. {passage}\nEnd"),
    ]
    result = texts_by_id(remove_repeated_units(documents(spark, rows)))
    assert result == {1: rows[0][1], 2: "Two. Less.\nLast. \nEnd"}


def test_removes_short_boilerplate_but_keeps_equally_frequent_chance_repeats(
    spark, either_plan
):
    # The notices are synthetic. "So." appears as a line just as often, but is also common within lines.
    notices = "All rights reserved.\n", " Home \n", "版权所有。"
    format_page = "{0} so. {1} so. {2} so.\n{5}{3}. So.\nSo.\n{4}\n{6}{0}!\n{7}".format
    unique_parts = {
        n: [generate_text(f"{n} {k}", 5) for k in range(5)] for n in range(20)
    }
    rows = [(n, format_page(*parts, *notices)) for n, parts in unique_parts.items()]
    expected = {
        n: format_page(*parts, "", "", "") for n, parts in unique_parts.items()
    } | dict(rows[:1])
    assert texts_by_id(remove_repeated_units(documents(spark, rows))) == expected


def test_removes_short_units_in_long_runs_but_keeps_isolated_ones(spark):
    passage = "It rained. We left. Nobody came. The inn was shut."
    verse = "The first short line\n \nThe other short line\n"
    rows = [
        (1, f"{passage}\n{verse}"),
        (2, f"Before. {passage} After."),
        (3, f"Above\n{verse}Below"),
        (4, "At noon. We left. By train. It rained. Nobody came. A pity."),
    ]
    result = texts_by_id(remove_repeated_units(documents(spark, rows)))
    assert result == dict(rows) | {2: "Before. After.", 3: "Above\nBelow"}


def test_empties_duplicate_documents_regardless_of_length(spark):
    texts = [
        f"Yes. {generate_text(1, 20)}. No.\nOk\n{generate_text(2, 20)}",
        "Yes.",
        "Fine",
    ]
    result = texts_by_id(
        remove_repeated_units(documents(spark, list(enumerate(texts * 2))))
    )
    assert result == dict(enumerate([*texts, "", "", ""]))


def test_deduplicates_paragraphs_with_custom_rank(spark):
    rows = [(1, f"{FOOTER}\nfirst\n\n{FOOTER}\nsecond"), (2, f"{FOOTER} first\n \nown")]
    result = remove_repeated_units(
        documents(spark, rows), [PARAGRAPH], rank=-F.col("doc_id")
    )
    assert texts_by_id(result) == {1: f"{FOOTER}\nsecond", 2: rows[1][1]}


def test_edge_case_rows_are_unchanged_except_duplicates_and_null_id_ranks_last(spark):
    rows = [*make_edge_case_rows(), (None, FOOTER), (2**63 - 1, FOOTER)]
    result = row_multiset(
        remove_repeated_units(documents(spark, rows)), "doc_id", "text"
    )
    assert result == dict.fromkeys({*rows, (120, ""), (None, "")} - {(None, FOOTER)}, 1)

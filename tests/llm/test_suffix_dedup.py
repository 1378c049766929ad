import hashlib
import random
import re
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strongroom.llm import jobs, sorted_runs, suffix_sampling
from strongroom.llm.sorted_runs import front_code, front_decode, merge_runs
from strongroom.llm.spans import merge_spans, expand_to_word_boundaries
from strongroom.llm.suffix_dedup import SortConfig, remove_repeats
from strongroom.llm.suffix_exchange import (
    ShuffleLevel,
    find_repeats,
    merge_shuffle_blocks,
    encode_shuffle_blocks,
)
from strongroom.llm.suffix_sampling import sample_suffixes
from tests.helpers import row_multiset
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    write_corpus,
)

two_letter_texts = st.text("ab", max_size=70).map(str.encode)
few_word_texts = st.lists(
    st.sampled_from([b"a ", b"b ", b"a", b"\n"]), max_size=50
).map(b"".join)


def find_repeated_bytes(texts, length):
    """Return a mask of the repeated bytes in each text by counting every sliding window."""
    windows = [
        [hash(t[i : i + length]) for i in range(len(t) - length + 1)] for t in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    masks = [bytearray(len(text)) for text in texts]
    for mask, doc_windows in zip(masks, windows):
        for start, window in enumerate(doc_windows):
            if counts[window] > 1:
                mask[start : start + length] = b"\x01" * length
    return masks


def expected_rows(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    for (doc_id, _), text, mask in zip(rows, texts, find_repeated_bytes(texts, length)):
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, mask) if not is_removed
        )
        yield doc_id, len(text), (b"\x00" + mask).count(b"\x00\x01"), kept_bytes


def find_repeated_passages(texts, length, min_words):
    """Return the spans of repeated words in each text by counting every byte and word window."""
    word_spans = [
        [word.span() for word in re.finditer(rb"\S+", text)] for text in texts
    ]
    windows = [
        [
            hash(text[first[1] - 1 : last[0] + 1])
            for first, last in zip(doc_spans, doc_spans[min_words - 1 :])
        ]
        for text, doc_spans in zip(texts, word_spans)
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for doc_spans, doc_windows, mask in zip(
        word_spans, windows, find_repeated_bytes(texts, length)
    ):
        repeated = {span for span in doc_spans if 1 in mask[span[0] : span[1]]}
        for first, window in enumerate(doc_windows):
            if counts[window] > 1:
                repeated.update(doc_spans[first : first + min_words])
        runs = [
            list(run)
            for is_repeated, run in groupby(doc_spans, repeated.__contains__)
            if is_repeated
        ]
        yield [(run[0][0], run[-1][1]) for run in runs]


def generate_short_words(seed, n_words):
    return generate_text(seed, n_words, "abcdefghijklmnop")


class EvenNumbers:
    def __contains__(self, value):
        return value % 2 == 0


@given(st.lists(st.lists(two_letter_texts, max_size=8), max_size=7))
def test_merge_runs_returns_sorted_entries_with_common_prefix_lengths(runs):
    merged = merge_runs(
        [front_decode(front_code((string,) for string in run)) for run in runs]
    )
    strings = sorted(string for run in runs for string in run)
    prefix_lengths = [len(commonprefix(pair)) for pair in zip([b"", *strings], strings)]
    assert list(merged) == [
        (n, (string,)) for n, string in zip(prefix_lengths, strings)
    ]


def test_merge_runs_does_not_recompare_known_prefixes(monkeypatch):
    strings = [b"p" * 300 + f"{n:03}".encode() for n in range(400)]
    runs = [front_decode(front_code((s,) for s in strings[k::8])) for k in range(8)]
    original_common_prefix = sorted_runs.common_prefix
    bytes_compared = []

    def spy_common_prefix(a, b, known_length):
        bytes_compared.append(original_common_prefix(a, b, known_length) - known_length)
        return known_length + bytes_compared[-1]

    monkeypatch.setattr(sorted_runs, "common_prefix", spy_common_prefix)
    assert [entry[0] for _, entry in merge_runs(runs)] == strings
    assert sum(bytes_compared) <= 7 * 300 + 3 * len(strings)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(two_letter_texts, max_size=6),
    st.integers(1, 14),
    st.sampled_from([frozenset(), EvenNumbers()]),
    st.sampled_from([1, 5, 1_000]),
)
def test_repeats_from_sampled_suffixes_match_brute_force(
    texts, length, hot_anchors, run_suffixes
):
    keys = [bytes([n]) for n in range(len(texts))]
    suffixes = (
        s
        for row in zip(keys, texts)
        for s in sample_suffixes(*row, length, hot_anchors)
    )
    blocks = [
        block
        for run in encode_shuffle_blocks(
            suffixes, [], ShuffleLevel(3, 1, run_suffixes), 0
        )
        for block in run
    ]
    masks = [bytearray(len(text)) for text in texts]
    for bucket in range(3):
        merged, known_repeats = merge_shuffle_blocks(
            block for block_bucket, block in blocks if block_bucket == bucket
        )
        for key, start, end in [
            *find_repeats(merged, length),
            *(r[1:] for r in known_repeats),
        ]:
            masks[key[0]][start:end] = b"\x01" * (end - start)
    assert masks == find_repeated_bytes(texts, length)


def test_sparse_suffix_sample_covers_each_window_of_long_text_once():
    text = generate_text("long", 30_000).encode()
    assert len(text) > 2 * suffix_sampling.SEGMENT_WINDOWS
    suffixes = list(sample_suffixes(b"k", text, 400, ()))
    start_ranges = [
        (offset - len(left_context), offset + len(suffix) - 399)
        for suffix, left_context, _, offset, _ in suffixes
    ]
    assert merge_spans(start_ranges) == [(0, len(text) - 399)]
    assert sum(end - start for start, end in start_ranges) == len(text) - 399
    assert len(suffixes) < len(text) / 120


def test_resampling_hot_anchors_reduces_skew_from_common_passage():
    passage = generate_text("common", 50)
    texts = [
        f"{generate_text(n, 80)} {passage} {generate_text(n + 200, 80)}".encode()
        for n in range(200)
    ]
    hot_anchors, max_counts = set(), []
    for _ in suffix_sampling.anchor_widths(400):
        distinct_suffixes = {
            (s[:2], s[-1])
            for t in texts
            for s in sample_suffixes(b"", t, 400, hot_anchors)
        }
        anchor_counts = Counter(anchor for _, anchor in distinct_suffixes)
        max_counts.append(max(anchor_counts.values()))
        hot_anchors |= {anchor for anchor, count in anchor_counts.items() if count > 20}
    assert max_counts[0] > 100 and max_counts[-1] <= 20


@pytest.mark.parametrize(
    "sizes",
    [
        SortConfig(),
        SortConfig(run_suffixes=300, fan_out=4, crowd_suffixes=3, sample_share=1),
    ],
    ids=["one level", "three levels and crowds"],
)
def test_removal_matches_brute_force_on_edge_case_rows(spark, large_plans, sizes):
    passage = "".join(random.Random(0).choices("cdefgh", k=700))
    rows = [
        *make_edge_case_rows(),
        (1, f"A{passage[:400]}B"),
        (2, f"C{passage[:400]}D"),
        (3, f"E{passage[301:]}F"),
        (4, f"G{passage[301:]}H"),
        (5, f"{generate_text('self', 80)} | {generate_text('self', 80)}"),
        (6, "é" * 199 + "è" * 201),
        *(
            (
                n,
                f"{generate_text(n, 70)} {generate_text('common', 75)} {generate_text(n + 50, 70)}",
            )
            for n in range(10, 40)
        ),
        *[(None, generate_text("copied", 100))] * 30,
    ]
    result = remove_repeats(documents(spark, rows), sizes=sizes)
    actual = row_multiset(
        result.selectExpr("doc_id", "n_bytes", "size(removed)", "kept")
    )
    assert actual == Counter(expected_rows(rows, 400))
    assert (1, 402, 1, b"AB") in actual and (3, 401, 0, rows[-64][1].encode()) in actual


def test_job_matches_brute_force_on_sample(spark, sample_folder):
    rows = read_sample_rows(sample_folder)
    passages = find_repeated_passages(
        [(text or "").encode() for _, text in rows], 400, 51
    )
    lengths = [sum(end - start for start, end in runs) for runs in passages]
    expected = Counter(
        (
            doc_id,
            size,
            size - len(kept_bytes),
            n_spans,
            hashlib.sha256(kept_bytes).hexdigest(),
            n_passage_bytes,
        )
        for (doc_id, size, n_spans, kept_bytes), n_passage_bytes in zip(
            expected_rows(rows, 400), lengths
        )
    )
    assert row_multiset(jobs.repeated_strings(spark, sample_folder)) == expected


def test_job_reports_shared_passage_over_50_words_below_removal_threshold(
    spark, tmp_path
):
    over_limit = generate_short_words("over", 51)
    at_limit = generate_short_words("at", 50)
    rows = [
        (1, f"A {over_limit} B"),
        (2, f"C\n{over_limit}"),
        (3, f"D {at_limit} E"),
        (4, f"F {at_limit} G"),
    ]
    result = jobs.repeated_strings(spark, write_corpus(tmp_path, rows))
    actual = row_multiset(result.select("doc_id", "n_removed", "n_passage_bytes"))
    assert actual == Counter(
        [(1, 0, len(over_limit)), (2, 0, len(over_limit)), (3, 0, 0), (4, 0, 0)]
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(few_word_texts, max_size=6),
    st.integers(1, 30),
    st.integers(2, 10),
    st.sampled_from([frozenset(), EvenNumbers()]),
    st.sampled_from([1, 5, 1_000]),
)
def test_passages_from_sampled_suffixes_match_brute_force(
    texts, length, min_words, hot_anchors, run_suffixes
):
    rows = [(bytes([n]), text) for n, text in enumerate(texts)]
    suffixes = (
        s for row in rows for s in sample_suffixes(*row, length, hot_anchors, min_words)
    )
    blocks = [
        block
        for run in encode_shuffle_blocks(
            suffixes, [], ShuffleLevel(3, 1, run_suffixes), 0, length
        )
        for block in run
    ]
    spans = {(key, is_short): [] for key, _ in rows for is_short in (False, True)}
    for bucket in range(3):
        merged, known_repeats = merge_shuffle_blocks(
            block for block_bucket, block in blocks if block_bucket == bucket
        )
        for (_, is_short), key, start, end in known_repeats:
            spans[key, is_short].append((start, end))
        for key, start, end in find_repeats(merged, length, min_words):
            spans[key, end - start < length].append((start, end))
    expected = zip(
        find_repeated_bytes(texts, length),
        find_repeated_passages(texts, length, min_words),
    )
    for (key, text), (mask, passages) in zip(rows, expected):
        removed = merge_spans(spans[key, False])
        assert removed == [run.span() for run in re.finditer(b"\x01+", mask)]
        assert expand_to_word_boundaries(text, removed + spans[key, True]) == passages


@pytest.mark.parametrize(
    "sizes",
    [
        SortConfig(),
        SortConfig(run_suffixes=300, fan_out=4, crowd_suffixes=3, sample_share=1),
    ],
    ids=["one level", "three levels and crowds"],
)
def test_passages_match_brute_force_without_affecting_removal(
    spark, large_plans, sizes
):
    chained = generate_short_words("chained", 200)
    common = generate_short_words("common", 60)
    rows = [
        *make_edge_case_rows(),
        (1, chained),
        *((2, chained[start : start + 399]) for start in range(0, len(chained), 100)),
        (3, f"{generate_short_words('self', 55)} | {generate_short_words('self', 55)}"),
        (
            4,
            f"{generate_short_words('far', 20_000)[: suffix_sampling.SEGMENT_WINDOWS - 20]} {common}",
        ),
        (5, "a " * 150),
        (6, " " * 900),
        *(
            (n, f"{generate_text(n, 70)} {common} {generate_text(n + 50, 70)}")
            for n in range(10, 40)
        ),
        *[(None, generate_short_words("copied", 70))] * 30,
    ]
    result = remove_repeats(documents(spark, rows), sizes=sizes, words=51).collect()
    actual = Counter(
        (r.doc_id, r.n_bytes, len(r.removed), bytes(r.kept), *map(tuple, r.passages))
        for r in result
    )
    passages = find_repeated_passages(
        [(text or "").encode() for _, text in rows], 400, 51
    )
    assert actual == Counter(
        (*row, *runs) for row, runs in zip(expected_rows(rows, 400), passages)
    )


def test_merges_passages_separated_by_whitespace_regardless_of_input_spans():
    for spans in ([(1, 11)], [(1, 6), (6, 11)], [(1, 5), (7, 11)]):
        assert expand_to_word_boundaries(b"aa bb \ncc dd ee", spans) == [(0, 12)]


def test_rejects_passage_length_too_short_for_anchor(spark):
    with pytest.raises(ValueError, match="at least 18 words"):
        remove_repeats(documents(spark, []), words=17)

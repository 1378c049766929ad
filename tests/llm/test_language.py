import math
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from strongroom.llm import jobs, ppm
from strongroom.llm.language import (
    code_lengths,
    identify_languages,
    train_language_model,
)
from strongroom.operators.frames import create_local_frame
from tests.helpers import row_multiset
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, read_sample_rows

SYLLABLES = {"aa": ["ka", "lo", "mi", "ré"], "bb": ["sch", "ung", "öl", "ka"]}
TRAINING_ROWS = [
    (lang, generate_text(n, 40, syllables))
    for lang, syllables in SYLLABLES.items()
    for n in range(5)
]


def reference_code_length(training_texts, text, order):
    """Compute the PPM code length in bits, byte by byte, using escape method C and exclusion."""
    context_counts = defaultdict(Counter)
    for training_text in training_texts:
        for i, byte in enumerate(training_text):
            for k in range(min(i, order) + 1):
                context_counts[training_text[i - k : i]][byte] += 1
    bits = 0.0
    for i, byte in enumerate(text):
        excluded = set()
        for k in range(min(i, order), -1, -1):
            if byte_counts := context_counts[text[i - k : i]]:
                total = sum(
                    n for b, n in byte_counts.items() if b not in excluded
                ) + len(byte_counts)
                bits -= math.log2((byte_counts[byte] or len(byte_counts)) / total)
                if byte_counts[byte]:
                    break
                excluded |= byte_counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def labelled(spark):
    invalid_rows = [(None, "unlabelled zzz"), ("cc", None), ("cc", "")]
    return create_local_frame(
        spark, TRAINING_ROWS + invalid_rows, "lang string, text string"
    )


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference_across_block_boundaries(
    labelled, monkeypatch, order
):
    model = train_language_model(labelled, order)
    texts = [
        (t or "").encode()[:200]
        for t in [generate_text(9, 30, SYLLABLES["aa"]), *EDGE_CASE_TEXTS, "k"]
    ]
    monkeypatch.setattr(ppm, "BLOCK_BYTES", 37)
    assert list(model.trees) == ["aa", "bb"]
    for lang, bits in zip(model.trees, code_lengths(pa.array(texts), model)):
        training_texts = [
            text.encode() for label, text in TRAINING_ROWS if label == lang
        ]
        assert list(bits) == pytest.approx(
            [reference_code_length(training_texts, t, order) for t in texts]
        )


@pytest.mark.parametrize("max_nodes", [90, 10_000])
def test_next_byte_probabilities_sum_to_one_with_and_without_pruning(
    labelled, max_nodes
):
    model = train_language_model(labelled, max_nodes=max_nodes)
    assert 0 < sum(len(tree.grams) for tree in model.trees.values()) <= max_nodes
    for context in (b"", b"kalo", b"zzk", b"sch"):
        bits = code_lengths(
            pa.array([context, *(context + bytes([b]) for b in range(256))]), model
        )
        assert list((2 ** (bits[:, :1] - bits[:, 1:])).sum(axis=1)) == pytest.approx(
            [1, 1]
        )


@pytest.mark.parametrize("max_nodes", [40, 90, 150])
def test_pruning_preserves_code_lengths_of_retained_ngrams(labelled, max_nodes):
    full_model = train_language_model(labelled)
    pruned_model = train_language_model(labelled, max_nodes=max_nodes)
    for lang, full_tree in full_model.trees.items():
        tree = pruned_model.trees[lang]
        assert 0 < len(tree.grams) < len(full_tree.grams)
        assert tree.code_lengths(tree.grams) == pytest.approx(
            full_tree.code_lengths(tree.grams)
        )


def test_uses_full_text_and_marks_text_without_letters_undetermined(spark, labelled):
    mixed_text = f"{generate_text(1, 3_000, SYLLABLES['aa'])} {generate_text(2, 30_000, SYLLABLES['bb'])}"
    rows = [
        (1, mixed_text),
        (None, "kalomi"),
        (None, "kalomi"),
        (2, None),
        (3, ""),
        (4, "12 😀 !"),
    ]
    result_df = identify_languages(
        documents(spark, rows), train_language_model(labelled)
    )
    assert row_multiset(result_df, "doc_id", "lang_pred", F.round("score", 3)) == {
        (1, "bb", 1.0): 1,
        (None, "aa", 1.0): 2,
        **{(n, "und", 0.0): 1 for n in (2, 3, 4)},
    }


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    tied_df = create_local_frame(
        spark, [("y", "same"), ("x", "same")], "lang string, text string"
    )
    docs_df = documents(spark, [(1, "same")])
    for training_df, expected in (
        (tied_df, ("x", 0.5)),
        (tied_df.limit(0), ("und", 0.0)),
    ):
        result_df = identify_languages(docs_df, train_language_model(training_df))
        assert row_multiset(result_df, "lang_pred", "score") == {expected: 1}


def test_held_out_accuracy_without_label_leakage(spark, sample_folder, tmp_path):
    rows = read_sample_rows(sample_folder, columns=["doc_id", "text", "lang"])
    true_labels = {
        n: lang for n, _, lang in rows if zlib.crc32(str(n).encode()) % 4 == 2
    }
    masked_rows = [
        (n, text, "masked" if n in true_labels else lang) for n, text, lang in rows
    ]
    df = create_local_frame(
        spark, masked_rows, "doc_id bigint, text string, lang string"
    )
    df.write.parquet(f"{tmp_path}/documents.parquet")
    held_out = jobs.languages(spark, str(tmp_path)).filter("held_out").collect()
    assert {row.doc_id for row in held_out} == true_labels.keys()
    assert sum(
        row.lang_pred == true_labels[row.doc_id] for row in held_out
    ) > 0.98 * len(true_labels)
    assert all(0 <= row.score <= 1 and row.lang_pred != "masked" for row in held_out)

"""Helpers for building small test corpora. All words and data defects are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from strongroom.operators.frames import create_local_frame

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu ze ré ñu öl".split()

# Column names that the operators use for their output and intermediate results.
CONFLICTING_COLUMN_NAMES = (
    "row rank text_key text_hash fingerprint group component_id identity blob secrets hidden leaked"
    " words grade lot piece start length offset sequence_id ids n_words kept report size address id"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "word",
    "Two Words",
    "12345 ... !!!",
    "nul\x00byte and no-break\xa0space and line separator",
    "😀 emoji, 漢字 and İstanbul ΟΔΟΣ straße é",
    "x" * 5_000,
]


def generate_text(seed, num_words, syllables=SYLLABLES):
    """Generate ``num_words`` synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(num_words)
    )


def make_edge_case_rows():
    """Return ``(doc_id, text)`` rows covering nulls, duplicates, ties and one very long text."""
    return [
        *enumerate(EDGE_CASE_TEXTS, start=100),
        (None, generate_text("no id", 90)),
        (None, None),
        (120, generate_text("twice", 90)),
        (120, generate_text("twice", 90)),
        (121, generate_text("one id", 90)),
        (121, generate_text("another text", 90)),
        (-(2**63), generate_text("least id", 90)),
        (122, generate_text("long", 40_000)),
    ]


def documents(spark, rows, num_partitions=3):
    return create_local_frame(spark, rows, "doc_id bigint, text string").repartition(
        num_partitions
    )


def read_sample_rows(folder, table="documents", columns=("doc_id", "text")):
    arrow_table = pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def write_corpus(folder, rows):
    """Write all four corpus tables from the rows, adding nulls and conflicting column names."""
    ids = pa.array([doc_id for doc_id, _ in rows], pa.int64())
    texts = pa.array([text for _, text in rows], pa.string())

    def cycle(dtype, *values):
        return pa.array([values[i % len(values)] for i in range(len(rows))], dtype)

    tables = {
        "documents": {
            "doc_id": ids,
            "text": texts,
            "lang": cycle(pa.string(), "en", None, "de"),
            "source": cycle(pa.string(), "crawl", None),
            "n_chars": cycle(pa.int64(), None, 7),
        },
        "labels": {
            "doc_id": ids,
            "quality": cycle(pa.int32(), 1, 0, None, 1),
            "toxic": cycle(pa.int32(), 0, 1, None),
        },
        "benchmark": {
            "item_id": ids,
            "text": cycle(pa.string(), None, "", "word", generate_text("one id", 30)),
        },
        "pages": {
            "page_id": ids,
            "url": cycle(pa.string(), "//a.example/", None),
            "html": texts,
        },
    }
    for name, columns in tables.items():
        extra_columns = dict.fromkeys(
            CONFLICTING_COLUMN_NAMES, cycle(pa.string(), "extra", None)
        )
        pq.write_table(
            pa.table(columns | extra_columns), Path(folder, f"{name}.parquet")
        )
    return str(folder)

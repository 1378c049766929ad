from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from strongroom.llm.jobs import packing_plan
from strongroom.sources.tables import read_table
from tests.helpers import row_multiset
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, write_corpus

EDGE_CASE_ID_COUNTS = Counter(doc_id for doc_id, _ in make_edge_case_rows())
DROPPED_IDS = {
    "quality_rules": [*range(100, 109), None],
    "simhash_near_dedup": [101, 102, None, 120],
    "benchmark_decontamination": [103, 121],
    "secret_scans": [],
}


def test_packing_plan_reflects_every_pipeline_stage(spark, tmp_path):
    rows = [
        (1, generate_text("clean", 300)),
        (2, generate_text("copied", 900).upper()),
        (3, generate_text("copied", 900)),
        (4, f"{generate_text('copied', 900)} end"),
        (
            5,
            f"{generate_text('before', 50)} {generate_text('item', 30)} {generate_text('after', 50)}",
        ),
        # Dummy password, used only in this test.
        (6, f"{generate_text('leaky', 50)} password=made_up_for_a_test"),
        (7, None),
    ]
    folder = write_corpus(tmp_path, rows)
    benchmark = pa.table({"item_id": [1], "text": [generate_text("item", 30)]})
    pq.write_table(benchmark, tmp_path / "benchmark.parquet")
    expected_rows = [
        rows[0],
        rows[2],
        (6, f"{generate_text('leaky', 50)} password=[REDACTED]"),
    ]
    assert row_multiset(corpus_pipeline.run(spark, folder)) == row_multiset(
        packing_plan(documents(spark, expected_rows))
    )


@pytest.mark.parametrize("name", DROPPED_IDS)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, odd_corpus, empty_corpus, name
):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = read_table(spark, odd_corpus, "documents")
    result = stage(spark, docs, odd_corpus)
    output_rows = row_multiset(result)
    assert result.dtypes == docs.dtypes and output_rows <= row_multiset(docs)
    assert EDGE_CASE_ID_COUNTS - Counter(
        row[0] for row in output_rows.elements()
    ) == Counter(DROPPED_IDS[name])
    assert (
        stage(spark, read_table(spark, empty_corpus, "documents"), odd_corpus).collect()
        == []
    )


def test_empty_corpus_produces_empty_packing_plan(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []

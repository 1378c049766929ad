"""Test all jobs on nulls, duplicates, column conflicts and empty tables, and some against SQL."""

from collections import Counter

import pytest

from strongroom.llm import jobs, sql
from strongroom.llm.__main__ import main
from tests.helpers import assert_matches_sql
from tests.llm.corpus import make_edge_case_rows

EXPECTED_COLUMNS = {
    jobs.repeated_lines: "doc_id n_removed removed text",
    jobs.languages: "doc_id held_out lang_pred score",
    jobs.near_duplicate_groups: "doc_id fingerprint component_id",
    jobs.secrets: "doc_id n_assign n_access n_hex base_sha256 spans",
    jobs.toxicity: "doc_id toxic severity grade p_toxic",
    jobs.archived_pages: "page_id payload_bytes payload_digest record_type refers_to url",
    jobs.repeated_strings: "doc_id n_bytes n_removed n_spans kept_sha256 n_passage_bytes",
    jobs.quality_verdicts: (
        "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept"
    ),
    jobs.benchmark_leaks: "doc_id contaminated n_items item_id similarity start",
    jobs.packed_documents: "doc_id piece start length ids_crc32 sequence_id offset",
}


@pytest.mark.parametrize("job", EXPECTED_COLUMNS)
def test_job_preserves_edge_case_rows_and_handles_empty_input(
    spark, odd_corpus, empty_corpus, job
):
    edge_case_df = job(spark, odd_corpus)
    empty_df = job(spark, empty_corpus)
    assert (
        edge_case_df.columns == EXPECTED_COLUMNS[job].split()
        and empty_df.dtypes == edge_case_df.dtypes
    )
    ids = [row[0] for row in edge_case_df.collect() if not row.asDict().get("piece")]
    assert Counter(ids) == Counter(doc_id for doc_id, _ in make_edge_case_rows())
    assert empty_df.collect() == []


@pytest.mark.parametrize(
    "job, statement",
    [
        (jobs.quality_verdicts, sql.QUALITY_VERDICTS),
        (jobs.archived_pages, sql.ARCHIVED_PAGES),
    ],
    ids=["quality_verdicts", "archived_pages"],
)
def test_job_matches_reference_sql(spark, sample_folder, job, statement):
    assert_matches_sql(job(spark, sample_folder), statement, sample_folder)


def test_cli_exposes_all_jobs(spark, odd_corpus, tmp_path, monkeypatch):
    monkeypatch.setattr("strongroom.llm.__main__.build_session", lambda: spark)
    main(["languages", "--sources", odd_corpus, "--out", f"{tmp_path}/result"])
    assert spark.read.parquet(f"{tmp_path}/result").count() == len(
        make_edge_case_rows()
    )
    assert set(jobs.JOBS) == EXPECTED_COLUMNS.keys()

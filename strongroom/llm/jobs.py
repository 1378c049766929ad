"""Predefined corpus reports. Each job applies one operator to a full table in the source folder.

The folder contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.llm.archive import Archive
from strongroom.llm.decontamination import flag_contaminated
from strongroom.llm.language import identify_languages, train_language_model
from strongroom.llm.line_dedup import remove_repeated_units
from strongroom.llm.packing import CAPACITY, pack_pieces
from strongroom.llm.page_captures import archive_pages, list_captures
from strongroom.llm.quality import assess_quality
from strongroom.llm.secret_ledger import SecretScanStore
from strongroom.llm.secret_rules import BASE_RULES
from strongroom.llm.simhash import find_near_duplicates
from strongroom.llm.suffix_dedup import PASSAGE_WORDS, remove_repeats
from strongroom.llm.tokens import tokenize_and_split
from strongroom.llm.toxicity import train_severity_model, score_severity
from strongroom.sources.tables import read_table

TOKENIZER_NAME = "word_bpe_49k.json"
END_OF_DOCUMENT = 1

_REMOVED_LENGTH = "aggregate(removed, 0L, (total, run) -> total + run.end - run.start)"
_PASSAGE_LENGTH = "aggregate(passages, 0L, (total, run) -> total + run.end - run.start)"


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate lines and sentences, returning each document's text and removed spans."""
    return remove_repeated_units(read_table(spark, folder, "documents")).selectExpr(
        "doc_id", f"{_REMOVED_LENGTH} AS n_removed", "removed", "text"
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A quarter of documents are ``held_out`` from training."""
    docs = read_table(spark, folder, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate component."""
    return find_near_duplicates(read_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def secrets(
    spark: SparkSession, folder: str, ledger: SecretScanStore | None = None
) -> DataFrame:
    """Report the secret spans in each document, with counts and a digest for the base rules."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    ledger = ledger or SecretScanStore.scratch(spark)
    return ledger.findings(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def severity_grades(labels: DataFrame) -> DataFrame:
    """Map labels to severity grades: 0 if non-toxic, 1 if toxic, 2 if toxic with zero quality."""
    grade = "CASE WHEN toxic = 0 THEN 0 WHEN toxic = 1 THEN if(quality <=> 0, 2, 1) END"
    return labels.selectExpr("doc_id", f"{grade} AS grade")


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's expected severity with a model trained on the labelled documents."""
    docs = read_table(spark, folder, "documents")
    grades = severity_grades(read_table(spark, folder, "labels"))
    return score_severity(docs, train_severity_model(docs, grades))


def archived_pages(
    spark: SparkSession, folder: str, archive: Archive | None = None
) -> DataFrame:
    """Archive the pages and list their records as read back from the archive."""
    archive = archive or Archive.scratch(spark)
    archive_pages(archive, read_table(spark, folder, "pages"))
    return list_captures(archive)


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's bytes in long repeated substrings and a digest of the remaining text.

    ``n_passage_bytes`` also counts repeated passages of over 50 words that are too short to remove.
    """
    return remove_repeats(
        read_table(spark, folder, "documents"), words=PASSAGE_WORDS
    ).selectExpr(
        "doc_id",
        "n_bytes",
        f"{_REMOVED_LENGTH} AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        f"{_PASSAGE_LENGTH} AS n_passage_bytes",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's word, symbol and repeat counts, and whether it passes the rules."""
    return assess_quality(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the closest match."""
    benchmark = read_table(spark, folder, "benchmark")
    return flag_contaminated(read_table(spark, folder, "documents"), benchmark)


def packing_plan(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Return the packed position of each document chunk, with a checksum instead of its token ids.

    By default, the tokenizer is loaded from the directory in the ``TOKENIZER_DIR`` env variable.
    """
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    chunks = tokenize_and_split(docs, tokenizer_file, CAPACITY, END_OF_DOCUMENT)
    return pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), CAPACITY
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences."""
    return packing_plan(read_table(spark, folder, "documents"))


JOBS = (
    repeated_lines,
    languages,
    near_duplicate_groups,
    secrets,
    toxicity,
    archived_pages,
    repeated_strings,
    quality_verdicts,
    benchmark_leaks,
    packed_documents,
)

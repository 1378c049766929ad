"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the source table directory. Every
stage except the last preserves the input schema. Stage one drops null and empty texts, and stage
two removes duplicate rows; nulls in the ID or any other column pass through.
Cheap, selective stages run first to reduce the input to the expensive ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strongroom.llm.decontamination import drop_contaminated
from strongroom.llm.jobs import packing_plan
from strongroom.llm.quality import filter_by_quality
from strongroom.llm.secret_ledger import SecretScanStore
from strongroom.llm.simhash import keep_one_per_group
from strongroom.session import materialize
from strongroom.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID per SimHash group. Texts with no words form one group."""
    return keep_one_per_group(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders, keeping all rows. Null and empty texts are unchanged."""
    return SecretScanStore.scratch(spark).redact(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a sequence position. Null or empty text counts as one token."""
    return packing_plan(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

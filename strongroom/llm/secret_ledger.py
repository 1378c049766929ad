"""Incrementally scan all document versions for secrets, once per distinct text and rule version.

A *blob* is a text, content-addressed by its SHA-256. The scan store records which rule versions
have scanned each blob and where they matched. It stores offsets, never the secrets themselves, and
is bucketed by blob so that updates do not shuffle it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.llm.batches import flat_map
from strongroom.llm.columns import content_hash, text_or_empty
from strongroom.llm.key_filter import split_by_bloom_filter
from strongroom.llm.lookups import join_sparse_lookup
from strongroom.llm.secret_rules import RULES, SecretRule
from strongroom.llm.spans import merge_spans, replace_spans
from strongroom.operators.frames import create_local_frame
from strongroom.session import materialize, make_scratch_path, make_unique_name
from strongroom.sinks.merges import append_bucketed, estimate_initial_buckets
from strongroom.sinks.tables import TableStore

REDACTED = "[REDACTED]"

_SCANS = "scans"
_SCAN_COLUMNS = (
    "blob binary, rules array<string>,"
    " found array<struct<rule: string, start: bigint, end: bigint>>"
)


class SecretScanStore:
    """Scan results stored under ``location`` and exposed to SQL as ``<schema>.scans``."""

    def __init__(
        self, spark: SparkSession, location: str, schema: str = "secret_ledger"
    ) -> None:
        self.tables = TableStore(spark, schema, location)

    @classmethod
    def scratch(cls, spark: SparkSession) -> SecretScanStore:
        """Create an empty store in the shared scratch directory."""
        return cls(
            spark, make_scratch_path(spark, "ledger"), make_unique_name("ledger")
        )

    def scans(self) -> DataFrame:
        """Return each scan of a ``blob``, with the ``rules`` applied and the matches ``found``."""
        if self.tables.state(_SCANS):
            return self.tables.read_for_join(_SCANS)
        return create_local_frame(self.tables.spark, [], _SCAN_COLUMNS)

    def update(self, versions: DataFrame, rules: Sequence[SecretRule] = RULES) -> int:
        """Scan all new (blob, rule version) pairs and return their count.

        An interrupted update is safe to retry. Null and empty texts map to the same blob.
        """
        rules_by_version = {rule.version: rule for rule in rules}
        scanned = (
            self.scans()
            .groupBy("blob")
            .agg(F.flatten(F.collect_set("rules")).alias("seen"))
        )
        missing_rules = F.array_except(
            _version_list(rules), F.coalesce("seen", F.array())
        )
        input_blobs = versions.groupBy(_blob_hash()).count()
        table_state = self.tables.state(_SCANS)
        if table_state:
            input_blobs = input_blobs.repartition(table_state.buckets, "blob")
        pending = materialize(
            input_blobs.join(scanned, "blob", "left")
            .select("blob", missing_rules.alias("rules"), F.expr("count > 1 AS copied"))
            .filter(F.size("rules") > 0)
        )
        totals = pending.agg(F.count("*"), F.count_if("copied"), F.sum(F.size("rules")))
        n_blobs, n_duplicated, n_pairs = totals.first()
        if not n_blobs:
            return 0

        def scan_blob(blob: bytes, to_run: list[str], text: str) -> Iterator[tuple]:
            yield blob, to_run, [
                (v, *span) for v in to_run for span in rules_by_version[v].find(text)
            ]

        blobs = versions.select(
            _blob_hash(), F.make_valid_utf8(text_or_empty()).alias("text")
        )
        if table_state:
            # Filter out scanned blobs map-side, so that mostly new texts are shuffled.
            candidates, _ = split_by_bloom_filter(
                blobs, pending.select("blob"), n_blobs
            )
            to_scan = candidates.dropDuplicates(["blob"]).join(pending, "blob")
        else:
            # On the first run every blob needs every rule, so unique texts can skip the shuffle.
            duplicates, unique = split_by_bloom_filter(
                blobs, pending.filter("copied").select("blob"), n_duplicated
            )
            deduplicated = duplicates.dropDuplicates(["blob"]).unionByName(unique)
            to_scan = deduplicated.withColumn(
                "rules", F.array_distinct(_version_list(rules))
            )
        scans = flat_map(
            to_scan.select("blob", "rules", "text"), scan_blob, _SCAN_COLUMNS
        )
        if table_state:
            append_bucketed(self.tables, _SCANS, scans, ["blob"])
        else:
            self.tables.replace(
                _SCANS,
                scans,
                bucket_by=["blob"],
                buckets=estimate_initial_buckets(pending),
            )
        return n_pairs

    def findings(
        self,
        versions: DataFrame,
        key_columns: Sequence[str] = ("doc_id",),
        rules: Sequence[SecretRule] = RULES,
    ) -> DataFrame:
        """Update the store and return each row's ``key_columns`` with its ``secrets``.

        Secrets have a ``start``, ``end`` and ``kind``, and are sorted by start, then by rule order.
        Keys may be null or duplicated. The list is empty if the text is null or contains no
        secrets.
        """
        joined = self._with_secrets(versions, F.struct(*key_columns), rules)
        return joined.select("row.*", F.coalesce("secrets", F.array()).alias("secrets"))

    def redact(self, docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
        """Update the store and return all rows with each secret in ``text`` replaced by a marker.

        Overlapping secrets share one marker. Other texts and columns are unchanged, except that
        ``n_chars``, if present, is recomputed for redacted texts. In an assignment, the value is
        redacted and the name is preserved.
        """
        rules = [replace(rule, whole_match=False) for rule in rules]

        @F.arrow_udf("string")
        def redact_texts(texts: pa.Array, secrets: pa.Array) -> pa.Array:
            redacted = []
            for text, matches in zip(texts.tolist(), secrets.tolist()):
                spans = merge_spans(
                    (secret["start"], secret["end"]) for secret in matches or []
                )
                redacted.append(text and replace_spans(text, spans, REDACTED))
            return pa.array(redacted, pa.string())

        text_to_redact = F.when(F.isnotnull("secrets"), F.make_valid_utf8("row.text"))
        joined = self._with_secrets(docs, F.struct("*"), rules)
        joined = joined.withColumn("hidden", redact_texts(text_to_redact, "secrets"))
        row = F.col("row").withField("text", F.coalesce("hidden", "row.text"))
        if dtype := dict(docs.dtypes).get("n_chars"):
            row = row.withField(
                "n_chars", F.coalesce(F.length("hidden").cast(dtype), "row.n_chars")
            )
        return joined.select(row.alias("row")).select("row.*")

    def _with_secrets(
        self, versions: DataFrame, row: Column, rules: Sequence[SecretRule]
    ) -> DataFrame:
        self.update(versions, rules)
        sorted_matches = F.sort_array(F.collect_set(F.struct("start", "rank", "end")))
        kinds = F.lit([rule.kind for rule in rules]).cast("array<string>")

        def resolve_kind(secret: Column) -> Column:
            return secret.withField(
                "kind", F.get(kinds, secret["rank"] - 1)
            ).dropFields("rank")

        secrets = materialize(
            self.scans()
            .select("blob", F.inline("found"))
            .withColumn(
                "rank",
                F.array_position(_version_list(rules), F.col("rule")).cast("int"),
            )
            .filter("rank > 0")
            .groupBy("blob")
            .agg(F.transform(sorted_matches, resolve_kind).alias("secrets"))
        )
        n_entries = secrets.agg(F.sum(F.size("secrets"))).first()[0] or 0
        hashed_rows = versions.select(row.alias("row"), _blob_hash())
        return join_sparse_lookup(hashed_rows, secrets, "blob", "left", n_entries)


def _blob_hash() -> Column:
    return content_hash(text_or_empty()).alias("blob")


def _version_list(rules: Sequence[SecretRule]) -> Column:
    return F.lit([rule.version for rule in rules]).cast("array<string>")

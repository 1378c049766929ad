"""Tests for table replace, append and merge operations, including failed writes."""

from contextlib import suppress
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from strongroom import Vault, settings
from strongroom.operators.frames import create_local_frame
from strongroom.session import make_unique_name
from strongroom.sinks import merges
from strongroom.sinks.catalog import Schema
from strongroom.sinks.files import ConcurrentWriteError, Files
from strongroom.sinks.tables import MissingTableError, TableStore
from tests.helpers import get_physical_plan, record_calls, find_shuffled_scans, values


@pytest.fixture
def tables(vault):
    return vault.tables


def ids(tables, name="T"):
    """Return the table's ids, asserting that file and catalog reads agree."""
    stored_ids = values(tables.read(name), "id")
    assert values(tables.spark.table(tables.schema.qualified(name)), "id") == stored_ids
    return stored_ids


def make_failing_df(spark):
    """Return a DataFrame whose last partition raises an error when evaluated."""
    return spark.range(99, numPartitions=4).selectExpr(
        "if(id < 98, id, raise_error('stop')) AS id"
    )


def test_readers_have_snapshot_isolation(spark, tables):
    tables.replace("T", spark.range(2))
    first_snapshot = tables.read("T")
    tables.append("T", spark.range(2, 5))
    second_snapshot = tables.read("T")
    tables.replace("T", second_snapshot.filter("id = 4"))
    counts = [
        df.groupBy().count()
        for df in (first_snapshot, second_snapshot, tables.read("T"))
    ]
    assert values(counts[0].union(counts[1]).union(counts[2]), "count") == [1, 2, 5]
    assert ids(tables) == [4]
    assert len(tables.unused_folders("T")) == 1


def test_failed_initial_write_does_not_create_table(spark, tables):
    with pytest.raises(SparkRuntimeException):
        tables.replace("T", make_failing_df(spark))
    assert tables.names() == []
    assert not tables.schema.has("T")
    with pytest.raises(MissingTableError):
        tables.read("T")


@pytest.mark.parametrize("write", [TableStore.replace, TableStore.append])
def test_failed_write_leaves_table_unchanged(spark, tables, write):
    tables.replace("T", spark.range(2))
    with pytest.raises(SparkRuntimeException):
        write(tables, "T", make_failing_df(spark))
    tables.append("T", spark.range(2, 3))
    assert ids(tables) == [0, 1, 2]


def test_schema_change_is_allowed_on_replace_but_not_append(spark, tables):
    tables.replace("T", spark.range(1))
    extra_column_df = spark.range(1, 2).withColumn("note", F.lit("x"))
    with pytest.raises(ValueError, match="has the columns"):
        tables.append("T", extra_column_df)
    tables.replace("T", extra_column_df)
    assert spark.table(tables.schema.qualified("T")).columns == ["id", "note"]


def test_register_adds_existing_table_to_catalog(spark, tables):
    merges.write_batch(tables, "T", spark.range(1), 0)
    merges.write_batch(tables, "T", spark.range(1, 2), 1)
    other_vault = Vault(spark, make_unique_name("other"), tables.location)
    other_vault.register()
    assert values(spark.table(f"{other_vault.schema}.T"), "id") == [0, 1]


def test_reader_sees_commits_from_another_store_instance(spark, tables):
    reader = TableStore(spark, tables.schema.name, tables.location)
    assert reader.state("T") is None
    for row_count in (1, 2):
        tables.replace("T", spark.range(row_count))
        assert reader.read("T").count() == row_count


def test_replace_rejects_table_not_created_by_library(spark, tables):
    tables.schema.create()
    spark.range(3).write.saveAsTable(tables.schema.qualified("T"))
    with pytest.raises(ValueError, match="not created by this library"):
        tables.replace("T", spark.range(1))
    spark.catalog.refreshTable(tables.schema.qualified("T"))
    assert spark.table(tables.schema.qualified("T")).count() == 3
    assert not tables.files.names(f"{tables.location}/t", "data_*")


@pytest.mark.parametrize("name", ["../t", "a.b", "a`b", ""])
def test_rejects_unsafe_table_names(spark, tables, name):
    with pytest.raises(ValueError, match="cannot name"):
        tables.replace(name, spark.range(1))


def test_location_supports_spaces_and_quotes(spark, tmp_path):
    tables = TableStore(
        spark, make_unique_name("schema"), str(tmp_path / "the shop's vault")
    )
    tables.replace("T", spark.range(1))
    tables.append("T", spark.range(1, 2))
    assert ids(tables) == [0, 1]


def test_duplicate_commit_raises_concurrent_write_error(tables):
    tables.files.add_note(tables.notes_folder("T"), 1, {})
    with pytest.raises(ConcurrentWriteError):
        tables.files.add_note(tables.notes_folder("T"), 1, {})


def test_replayed_batch_overwrites_previous_attempt(spark, tables):
    for batch_id, row_ids in [(0, [1, 1]), (1, [7]), (1, [1, 2]), (2, [])]:
        merges.write_batch(
            tables, "T", create_local_frame(spark, zip(row_ids), "id bigint"), batch_id
        )
    assert ids(tables) == [1, 1, 1, 2]
    assert merges.get_next_batch_number(tables, "T") == 3
    with pytest.raises(ValueError, match="already past batch 0"):
        merges.write_batch(tables, "T", spark.range(1), 0)


def test_merge_rewrites_only_affected_partitions(spark, tables, configure):
    configure(settings.IDS_PER_PARTITION.name, 10)
    merges.upsert(tables, "T", spark.range(0, 60, 5), "id", lambda df: df.distinct())
    files_before = set(tables.read("T").inputFiles())

    # A table keeps the partitioning with which it was created.
    configure(settings.IDS_PER_PARTITION.name, 3)
    merges.upsert(tables, "T", spark.range(15, 17), "id", lambda df: df.distinct())
    merges.replace_by_ids(tables, "T", spark.range(30, 41), spark.range(0))

    assert ids(tables) == [0, 5, 10, 15, 16, 20, 25, 45, 50, 55]
    unchanged_files = files_before & set(tables.read("T").inputFiles())
    assert {Path(file).parent.name[-1] for file in unchanged_files} == {"0", "2", "5"}
    assert all(Path(urlparse(file).path).exists() for file in files_before)


def test_upsert_supports_string_ids(spark, tables):
    for row_ids in (["a", "b"], ["b", ""]):
        updates_df = create_local_frame(spark, zip(row_ids), "id string")
        merges.upsert(tables, "T", updates_df, "id", lambda df: df.distinct())
    assert ids(tables) == ["", "a", "b"]


def test_keys_are_broadcast_only_within_count_threshold(
    spark, tables, configure, large_plans
):
    tables.replace("T", spark.range(100))
    configure(settings.BROADCAST_KEYS.name, 5)
    small_df, large_df = (
        merges.read_pruned_by_keys(tables, "T", spark.range(10, end, 10), ["id"])
        for end in (51, 61)
    )
    assert "Broadcast" in get_physical_plan(small_df) and values(small_df, "id") == [
        10,
        20,
        30,
        40,
        50,
    ]
    assert "Broadcast" not in get_physical_plan(large_df) and values(
        large_df, "id"
    ) == list(range(10, 61))
    assert "GreaterThanOrEqual(id,10)" in get_physical_plan(large_df)
    assert merges.read_pruned_by_keys(tables, "T", spark.range(0), ["id"]).isEmpty()


def test_join_does_not_shuffle_bucketed_table(spark, tables, large_plans):
    tables.replace("T", spark.range(50), bucket_by=["id"], buckets=8)
    merges.append_new_rows(tables, "T", spark.range(40, 60), ["id"])
    assert ids(tables) == list(range(60))
    unmatched_df = spark.range(58, 62).join(
        tables.read_for_join("T"), "id", "left_anti"
    )
    assert get_physical_plan(unmatched_df).count("Exchange") == 1
    assert values(unmatched_df, "id") == [60, 61]


@pytest.mark.parametrize("partitioned", [False, True])
@pytest.mark.parametrize(
    "owner, step",
    [
        (Files, "add_note"),
        (Schema, "point_table"),
        (Schema, "point_partitions"),
        (Schema, "set_properties"),
    ],
)
def test_failure_during_publish_loses_no_data(
    spark, vault, monkeypatch, owner, step, partitioned
):
    def write(tables, df):
        if partitioned:
            merges.write_batch(tables, "T", df, 0)
        else:
            tables.replace("T", df)

    def fail(*_):
        raise RuntimeError("stopped by the test")

    def write_with_failure(df):
        with monkeypatch.context() as patch, suppress(RuntimeError):
            patch.setattr(owner, step, fail)
            write(vault.tables, df)

    write(vault.tables, spark.range(1))
    write_with_failure(spark.range(2))
    reopened_vault = Vault(spark, vault.base, vault.tables.location)
    assert ids(reopened_vault.tables) == ([0] if owner is Files else [0, 1])

    write_with_failure(spark.range(3))
    unused_folders = [
        urlparse(folder).path for folder in vault.tables.unused_folders("T")
    ]
    snapshots = [
        vault.tables.read("T"),
        spark.table(vault.tables.schema.qualified("T")),
    ]
    live_files = [urlparse(file).path for df in snapshots for file in df.inputFiles()]
    assert len(unused_folders) == 2 and live_files
    assert not any(
        file.startswith(folder) for file in live_files for folder in unused_folders
    )


def test_next_write_registers_partitions_missing_from_catalog(
    spark, tables, monkeypatch
):
    merges.write_batch(tables, "T", spark.range(1), 0)
    with monkeypatch.context() as patch:
        patch.setattr(TableStore, "_point_catalog", lambda *_: None)
        merges.write_batch(tables, "T", spark.range(1, 2), 1)
    merges.write_batch(tables, "T", spark.range(2, 3), 2)
    assert ids(tables) == [0, 1, 2]


def test_batch_partitions_are_compacted_even_with_replay(spark, tables, monkeypatch):
    monkeypatch.setattr(merges, "BATCHES_PER_FOLD", 2)
    for batch_id in (0, 1, 2, 3, 4, 4, 5, 6):
        merges.write_batch(tables, "T", spark.range(batch_id, batch_id + 1), batch_id)
    assert ids(tables) == list(range(7))
    assert sorted(tables.state("T").partitions) == ["0", "4", "6"]


def test_table_is_rebucketed_when_buckets_exceed_target_size(spark, tables, configure):
    merges.append_new_rows(tables, "T", spark.range(50), ["id"])
    assert tables.state("T").buckets == merges.MIN_BUCKETS
    configure(settings.BUCKET_BYTES.name, tables.size("T") // 30)
    merges.append_new_rows(tables, "T", spark.range(40, 60), ["id"])
    assert (tables.state("T").buckets, ids(tables)) == (32, list(range(60)))


def test_upsert_shuffles_only_rows_with_matching_ids(
    spark, tables, monkeypatch, configure
):
    merges.upsert(tables, "T", spark.range(100), "id", lambda df: df.distinct())
    write_calls = record_calls(monkeypatch, TableStore, "replace_partitions")
    merges.upsert(tables, "T", spark.range(98, 102), "id", lambda df: df.distinct())
    (((_, _, written_df, *_), _),) = write_calls
    assert get_physical_plan(written_df).count("FileScan") == 2
    assert sum("FileScan" in scan for scan in find_shuffled_scans(written_df)) == 1

    configure(settings.BROADCAST_KEYS.name, 1)
    monkeypatch.setattr(merges, "FILES_PER_PARTITION", 1)
    merges.upsert(tables, "T", spark.range(100, 105), "id", lambda df: df.distinct())
    assert ids(tables) == list(range(105))
    assert len(tables.read("T").inputFiles()) == 1

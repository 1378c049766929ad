"""Test shuffle volume and rows per task for loads and maintenance operations."""

from contextlib import contextmanager
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from strongroom import Vault, build_rows, settings
from strongroom.marts.bridge import build_bridge, update_bridge
from strongroom.operators.frames import create_local_frame
from strongroom.plans import shop
from strongroom.session import materialize
from strongroom.sinks import merges
from strongroom.sources.streams import read_stream
from strongroom.sources.tables import (
    filter_by_landing_time,
    filter_sources_by_landing_time,
)
from strongroom.streaming.batches import run_to_end
from strongroom.streaming.freshness import refresh_due_entities
from strongroom.streaming.loads import entity_writer
from strongroom.vault import deliveries, jobs, removals, reports, runs
from tests.helpers import row_multiset, day, source

LINK = shop.LINK_ORDER_PRODUCT
SATELLITE = shop.SAT_ORDER_DETAILS
HUB = shop.HUB_ORDER
ROWS = 20_000

# Total bytes for one hex MD5 digest per row. Shuffle compression cannot shrink digests.
DIGESTS = 32 * ROWS


@pytest.fixture
def sources(spark):
    """Return single-line orders with landing times spread evenly over 100 days."""
    orders_df = spark.range(ROWS, numPartitions=2).selectExpr(
        "id AS order_id",
        "id % 97 AS customer_id",
        "id * 7 AS product_id",
        "'north' AS store_key",
        "DATE '2024-01-01' AS order_date",
        "cast(id / 100 AS decimal(12, 2)) AS total_price",
        "'open' AS order_state",
        "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(int(id % 100)) AS landed_at",
    )
    return {shop.ORDERS: orders_df}


@pytest.fixture
def shuffled(spark, configure):
    """Return a context manager that records the shuffle write size in ``bytes``.

    Automatic broadcast joins are disabled so that joins are planned as for large tables.
    """
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    jvm_context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes():
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().executorSummary("driver").totalShuffleWrite()

    @contextmanager
    def measure_shuffle():
        shuffle = SimpleNamespace()
        initial_bytes = get_total_shuffle_bytes()
        yield shuffle
        shuffle.bytes = get_total_shuffle_bytes() - initial_bytes
        assert shuffle.bytes > 0

    return measure_shuffle


def max_rows_per_file(df):
    """Return the row count of the table's largest file, which a single task sorted and wrote."""
    return df.groupBy("_metadata.file_path").count().agg(F.max("count")).first()[0]


def test_rollback_does_not_reshuffle_stored_rows(vault, sources, shuffled):
    load_times = [day(51), day(101)]
    for load_ts, batch in runs.split_backfill_loads(sources, load_times).items():
        vault.append([LINK, SATELLITE], batch, load_ts)
    with shuffled() as shuffle:
        removals.roll_back_landings(
            vault, [LINK, SATELLITE], sources, day(50), day(52), load_times
        )
    assert vault.read(LINK).count() == vault.read(SATELLITE).count() == ROWS * 98 // 100
    assert shuffle.bytes < DIGESTS


def test_first_append_sizes_buckets_for_incoming_rows(vault, sources, configure):
    configure(settings.BUCKET_ROWS.name, 2_000)
    vault.rebuild(
        [LINK], filter_sources_by_landing_time(sources, before=day(2)), day(2)
    )
    vault.append([LINK], sources, day(101))
    assert row_multiset(vault.read(LINK), "load_ts") == {
        (day(2),): 200,
        (day(101),): ROWS - 200,
    }
    assert max_rows_per_file(vault.read(LINK)) <= 2_000


@pytest.mark.parametrize("entity", [LINK, SATELLITE], ids=lambda entity: entity.name)
def test_rebucketing_preserves_corrupt_and_duplicate_rows(vault, sources, entity):
    vault.rebuild(
        [entity], filter_sources_by_landing_time(sources, before=day(2)), day(2)
    )
    # Inject synthetic corruption into the hash columns.
    corrupt_sql = "element_at(array({0}, upper({0}), NULL, '', 'abc', 'né'), pmod(hash({0}), 6) + 1)"
    corrupt_df = vault.read(entity).withColumns(
        {c: F.expr(corrupt_sql.format(c)) for c in entity.hashes}
    )
    vault.store(entity, corrupt_df.union(corrupt_df))
    before = row_multiset(vault.read(entity))
    vault.append(
        [entity],
        filter_sources_by_landing_time(sources, since=day(2), before=day(3)),
        day(3),
    )
    after = row_multiset(vault.read(entity))
    assert before <= after and (after - before).total() == 200


def test_incremental_refresh_does_not_rewrite_existing_files(vault, sources, tmp_path):
    file_sets = []
    for now, batch in runs.split_backfill_loads(sources, [day(91), day(101)]).items():
        batch[shop.ORDERS].write.parquet(f"{tmp_path}/{shop.ORDERS}.parquet", "append")
        refresh_due_entities(vault, [LINK], str(tmp_path), now)
        file_sets.append(set(vault.read(LINK).inputFiles()))
    assert file_sets[0] < file_sets[1] and vault.read(LINK).count() == ROWS


def test_stream_sizes_new_table_buckets_for_first_batch(
    vault, sources, configure, tmp_path
):
    configure(settings.BUCKET_ROWS.name, 2_000)
    sources[shop.ORDERS].write.parquet(f"{tmp_path}/{shop.ORDERS}.parquet")
    orders_stream = read_stream(vault.spark, str(tmp_path), shop.ORDERS)
    run_to_end(entity_writer(vault, [LINK, shop.HUB_STORE], orders_stream))
    assert (
        vault.read(LINK).count() == ROWS
        and max_rows_per_file(vault.read(LINK)) <= 2_000
    )
    assert vault.tables.state(shop.HUB_STORE.name).buckets == 4


def write_link_with_duplicates(vault, sources):
    """Write the link with 1% of rows duplicated in a later load, and return the original rows."""
    original_df = build_rows(LINK, sources, day(1))
    duplicates_df = build_rows(
        LINK, filter_sources_by_landing_time(sources, before=day(2)), day(2)
    )
    vault.store(LINK, original_df.union(duplicates_df))
    return row_multiset(original_df)


@pytest.mark.parametrize("entity", [LINK, SATELLITE], ids=lambda entity: entity.name)
def test_appends_avoid_digest_shuffle_and_limit_task_rows(
    vault, sources, configure, shuffled, entity
):
    configure(settings.BUCKET_ROWS.name, 1_000)
    with shuffled() as shuffle:
        for load_ts, batch in runs.split_backfill_loads(
            sources, [day(51), day(101)]
        ).items():
            vault.append([entity], batch, load_ts)
    assert row_multiset(vault.read(entity), "load_ts") == {
        (day(51),): ROWS / 2,
        (day(101),): ROWS / 2,
    }
    assert max_rows_per_file(vault.read(entity)) <= 1_000
    assert shuffle.bytes < 1.5 * DIGESTS


def test_many_small_appends_respect_bucket_row_limit(vault, sources, configure):
    configure(settings.BUCKET_ROWS.name, 1_000)
    load_times = [day(n) for n in (21, 41, 61, 81, 101)]
    for load_ts, batch in runs.split_backfill_loads(
        sources, [day(2), *load_times]
    ).items():
        vault.append([HUB], batch, load_ts)
    later_counts = {(ts,): 4_000 for ts in load_times[1:]}
    assert row_multiset(vault.read(HUB), "load_ts") == {
        (day(2),): 200,
        (day(21),): 3_800,
        **later_counts,
    }
    assert ROWS / vault.tables.state(HUB.name).buckets <= 1_000


def test_append_does_not_shuffle_existing_keys(vault, sources, shuffled):
    vault.append(
        [LINK], filter_sources_by_landing_time(sources, before=day(100)), day(100)
    )
    incoming_df = materialize(
        filter_by_landing_time(sources[shop.ORDERS], since=day(99))
    )
    with shuffled() as shuffle:
        vault.append([LINK], {shop.ORDERS: incoming_df}, day(101))
    assert row_multiset(vault.read(LINK), "load_ts") == {
        (day(100),): ROWS - 200,
        (day(101),): 200,
    }
    assert shuffle.bytes < 2 * ROWS


def test_append_does_not_broadcast_existing_keys(spark, vault):
    existing_df = create_local_frame(spark, [(1,), (1,), (2,), (None,)], "id bigint")
    incoming_df = create_local_frame(spark, [(1,), (3,), (None,)], "id bigint")
    vault.tables.replace("T", existing_df, bucket_by=["id"], buckets=4)
    new_rows_df = merges.find_new_rows(vault.tables, "T", incoming_df, ["id"])
    assert row_multiset(new_rows_df) == {(3,): 1, (None,): 1}
    assert (
        "Broadcast" not in new_rows_df._jdf.queryExecution().executedPlan().toString()
    )


def test_snapshot_diff_does_not_shuffle_every_digest(vault, sources, shuffled):
    vault.rebuild([LINK], filter_sources_by_landing_time(sources, before=day(100)))
    old_snapshot = vault.read_all()
    vault.rebuild([LINK], filter_sources_by_landing_time(sources, since=day(3)))
    with shuffled() as shuffle:
        changes = row_multiset(
            reports.diff_snapshots(old_snapshot, vault.read_all()), "change_kind"
        )
    assert changes == {("added",): 200, ("removed",): 400}
    assert shuffle.bytes < 1.5 * DIGESTS


def test_snapshot_diff_ignores_changed_business_keys_with_same_hash(sources):
    hub_df = build_rows(HUB, filter_sources_by_landing_time(sources, before=day(2)))
    changed_keys_df = hub_df.withColumn("order_id", F.col("order_id") + 1)
    assert reports.diff_snapshots({HUB: hub_df}, {HUB: changed_keys_df}).isEmpty()


def test_bridge_is_hashed_after_final_shuffle(vault, sources, shuffled):
    links = [shop.LINK_ORDER_CUSTOMER, LINK]
    vault.append([HUB, *links], sources, day(1))
    with shuffled() as build_shuffle:
        expected = row_multiset(build_bridge(vault, HUB, links))
    with shuffled() as update_shuffle:
        update_bridge(vault, "BRIDGE", HUB, links, day(1))
    assert row_multiset(vault.tables.read("BRIDGE")) == expected
    assert update_shuffle.bytes - build_shuffle.bytes < DIGESTS


def test_feed_load_shuffles_rebuilt_vault_once_in_packed_form(
    spark, vault, sources, shuffled
):
    vault.rebuild(shop.ORDER_ENTITIES, sources, day(1))
    csv_lines = [
        "1,1,7,north,2024-01-01,0.01,open",
        f"{ROWS},1,7,north,2024-01-01,0.01,open",
    ]
    feed_rows = [
        {"line_id": n, "file_name": "f", "line_text": line}
        for n, line in enumerate(csv_lines)
    ]
    with shuffled() as shuffle:
        deliveries.load_feed(vault, source(spark, shop.ORDER_FEED, feed_rows), day(2))
    for entity in (HUB, LINK, SATELLITE):
        assert row_multiset(vault.read(entity), "load_ts") == {
            (day(1),): ROWS,
            (day(2),): 1,
        }
    assert shuffle.bytes < 4 * DIGESTS


def test_order_feed_job_does_not_rewrite_vault_tables(
    spark, sources, tmp_path, monkeypatch
):
    vault = Vault.scratch(spark)
    monkeypatch.setattr(Vault, "scratch", lambda _: vault)
    csv_lines = [
        "1,1,7,north,2024-01-01,0.01,open",
        f"{ROWS},1,7,north,2024-01-01,0.01,open",
    ]
    feed_rows = [
        {"line_id": n, "file_name": "f", "line_text": line}
        for n, line in enumerate(csv_lines)
    ]
    for name, df in {
        **sources,
        shop.ORDER_FEED: source(spark, shop.ORDER_FEED, feed_rows),
    }.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    counts_df = jobs.load_order_feed(spark, str(tmp_path))
    assert row_multiset(counts_df, "rows_before", "rows_added") == {
        (ROWS, 1): 4,
        (1, 0): 1,
    }
    for entity in shop.ORDER_ENTITIES:
        assert vault.tables.unused_folders(entity.name) == []

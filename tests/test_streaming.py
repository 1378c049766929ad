"""Check that streaming output is independent of micro-batch boundaries, failures and restarts."""

import os
from itertools import count
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from strongroom import build_rows, settings
from strongroom.plans import shop
from strongroom.sinks.files import Files
from strongroom.sources.order_feed import bad_lines, parse_lines, sound_rows
from strongroom.sources.streams import read_stream
from strongroom.sources.tables import read_table
from strongroom.streaming import jobs, loads, sql
from strongroom.streaming.batches import run_to_end
from strongroom.vault import sql as vault_sql
from tests.helpers import (
    assert_matches_sql,
    row_multiset,
    day,
    write_source_file,
    source,
    values,
)

# Maps each streaming job to its sources and reference SQL.
STREAMS = {
    jobs.hub_customer: ([shop.CUSTOMERS], vault_sql.HUB_CUSTOMER),
    jobs.order_feed_tallies: ([shop.ORDER_FEED], sql.ORDER_FEED_TALLIES),
    jobs.current_customers: ([shop.CUSTOMER_CHANGES], sql.CURRENT_CUSTOMERS),
    jobs.landing_monitor: ([shop.ORDERS], sql.LANDING_WINDOWS),
    jobs.links_without_hub: ([shop.ORDERS, shop.CUSTOMERS], sql.LINKS_WITHOUT_HUB),
}


@pytest.fixture
def landing(tmp_path, configure):
    """Return a landing folder and limit streams to one file per micro-batch."""
    configure(settings.BATCH_BYTES.name, 1)
    return str(tmp_path)


def write_shuffled_files(source_folder, source_name, landing, files=3):
    rows = pq.read_table(f"{source_folder}/{source_name}.parquet").to_pylist()
    rows.sort(key=repr)
    Random(source_name).shuffle(rows)
    for start in range(files):
        write_source_file(landing, source_name, rows[start::files])


def fail_after_loads(monkeypatch, *load_numbers):
    """Inject a failure right after each given load commits, counting from 1 across all tables."""
    add_note = Files.add_note
    commit_counter = count(1)

    def commit_then_fail(*args):
        add_note(*args)
        if next(commit_counter) in load_numbers:
            raise RuntimeError("stopped by the test")

    monkeypatch.setattr(Files, "add_note", commit_then_fail)


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_out_of_order_batches_with_restarts(
    spark, vault, odd_folder, landing, monkeypatch, job
):
    sources, reference_sql = STREAMS[job]
    for source_name in sources:
        write_shuffled_files(odd_folder, source_name, landing)
    fail_after_loads(monkeypatch, 1, 4)
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            job(spark, landing, vault)
    assert_matches_sql(job(spark, landing, vault), reference_sql, odd_folder)


def test_feed_writes_are_exactly_once_after_failure(
    spark, vault, odd_folder, landing, monkeypatch
):
    write_shuffled_files(odd_folder, shop.ORDER_FEED, landing)
    fail_after_loads(monkeypatch, 5)
    with pytest.raises(StreamingQueryException):
        jobs.order_feed_tallies(spark, landing, vault)
    jobs.order_feed_tallies(spark, landing, vault)
    parsed_df = parse_lines(read_table(spark, odd_folder, shop.ORDER_FEED))
    assert row_multiset(vault.tables.read(loads.STREAMED_ORDERS)) == row_multiset(
        sound_rows(parsed_df)
    )
    assert row_multiset(vault.tables.read(loads.STREAMED_QUARANTINE)) == row_multiset(
        bad_lines(parsed_df)
    )


def test_restart_reads_only_new_files_and_replay_is_idempotent(spark, vault, landing):
    satellite = shop.SAT_CUSTOMER_DETAILS
    table = vault.tables.schema.qualified(satellite.name)

    def run_stream(day_number, name=None):
        customers = read_stream(spark, landing, shop.CUSTOMERS)
        run_to_end(
            loads.entity_writer(vault, [satellite], customers, day(day_number), name)
        )
        return sorted(row_multiset(spark.table(table), "city", "load_ts").elements())

    write_source_file(landing, shop.CUSTOMERS, [{"customer_id": 1, "city": "a"}])
    assert run_stream(1) == [("a", day(1))]
    write_source_file(
        landing, shop.CUSTOMERS, [{"customer_id": 1, "city": city} for city in "ba"]
    )
    assert run_stream(2) == run_stream(3) == [("a", day(1)), ("b", day(2))]
    assert vault.tables.state(satellite.name).number == 2
    assert run_stream(4, name="replay") == [("a", day(1)), ("b", day(2))]


def test_file_with_old_modification_time_is_not_skipped(spark, vault, landing):
    write_source_file(landing, shop.CUSTOMERS, [{"customer_id": 1}])
    jobs.hub_customer(spark, landing, vault)
    os.utime(write_source_file(landing, shop.CUSTOMERS, [{"customer_id": 2}]), (1, 1))
    assert values(jobs.hub_customer(spark, landing, vault), "customer_id") == [1, 2]


def test_stream_reads_partitioned_source(spark, vault, landing):
    df = source(
        spark,
        shop.CUSTOMERS,
        [{"customer_id": 1, "country": country} for country in "ab"],
    )
    df.write.partitionBy("country").parquet(f"{landing}/{shop.CUSTOMERS}.parquet")
    assert values(jobs.sat_customer_details(spark, landing, vault), "country") == [
        "a",
        "b",
    ]


def test_out_of_order_change_does_not_undo_delete(spark, vault, landing):
    def apply_change(change_id, op):
        change = {"change_id": change_id, "op": op, "customer_id": 1}
        write_source_file(landing, shop.CUSTOMER_CHANGES, [change])
        return [
            row.change_id
            for row in jobs.current_customers(spark, landing, vault).collect()
        ]

    changes = [(1, "I"), (3, "D"), (2, "U"), (5, "I"), (4, "D")]
    assert [apply_change(*change) for change in changes] == [[1], [], [], [5], [5]]


def test_orphan_status_is_corrected_by_out_of_order_rows(spark, vault, landing):
    def ingest_and_get_statuses(source_name, day_number):
        write_source_file(
            landing,
            source_name,
            [{"order_id": 1, "customer_id": 1, "landed_at": day(day_number)}],
        )
        return [
            row.status
            for row in jobs.links_without_hub(spark, landing, vault).collect()
        ]

    write_source_file(landing, shop.CUSTOMERS, [])
    assert ingest_and_get_statuses(shop.ORDERS, 5) == ["missing"]
    assert ingest_and_get_statuses(shop.CUSTOMERS, 7) == ["late"]
    assert ingest_and_get_statuses(shop.CUSTOMERS, 6) == []
    assert ingest_and_get_statuses(shop.ORDERS, 4) == ["late"]


def test_stream_recovers_from_failure_between_entity_writes(
    spark, vault, odd_folder, landing, monkeypatch
):
    def run_stream():
        orders = read_stream(spark, landing, shop.ORDERS)
        run_to_end(loads.entity_writer(vault, shop.ORDER_ENTITIES, orders))

    write_shuffled_files(odd_folder, shop.ORDERS, landing, files=2)
    vault.threads = 1
    fail_after_loads(monkeypatch, 2, 8)
    for expected_entity_count in (2, 5):
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            run_stream()
        assert len(vault.entities()) == expected_entity_count
    run_stream()
    sources = {shop.ORDERS: read_table(spark, odd_folder, shop.ORDERS)}
    for entity, df in vault.read_all().items():
        assert row_multiset(df, *entity.identity) == row_multiset(
            build_rows(entity, sources), *entity.identity
        )


def test_stream_appends_new_rows_to_batch_loaded_link(spark, vault, landing):
    link = shop.LINK_ORDER_PRODUCT
    lines = [{"order_id": 1, "product_id": n} for n in (1, 2, 2)]
    vault.rebuild([link], {shop.ORDERS: source(spark, shop.ORDERS, lines[:1])}, day(1))
    write_source_file(landing, shop.ORDERS, lines)
    run_to_end(
        loads.entity_writer(
            vault, [link], read_stream(spark, landing, shop.ORDERS), day(2)
        )
    )
    assert row_multiset(vault.read(link), "product_id", "load_ts") == {
        (1, day(1)): 1,
        (2, day(2)): 1,
    }

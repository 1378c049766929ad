"""Tests for refreshing entities as source files are added, modified and deleted."""

import os
from dataclasses import replace
from datetime import timedelta
from itertools import count
from queue import Queue

import pytest
from pyspark.errors import AnalysisException

from strongroom.plans import shop
from strongroom.streaming.freshness import refresh_due_entities, start_refresh_stream
from tests.helpers import day, write_source_file, values

HUB = shop.HUB_CUSTOMER


def write_landing_file(folder, ids, modified):
    path = write_source_file(
        folder, shop.CUSTOMERS, [{"customer_id": customer_id} for customer_id in ids]
    )
    os.utime(path, (modified, modified))
    return path


def test_refresh_uses_cheapest_action_equivalent_to_rebuild(vault, tmp_path):
    def refresh(day_number):
        assert refresh_due_entities(vault, [HUB], str(tmp_path), day(day_number)) == [
            HUB
        ]
        return vault.status(HUB.name).details["action"], values(
            vault.read(HUB), "customer_id"
        )

    first_file = write_landing_file(tmp_path, [1, 2], modified=100)
    assert refresh(1) == ("rebuilt", [1, 2])
    initial_snapshot = vault.read(HUB)
    assert refresh(2) == ("unchanged", [1, 2])
    write_landing_file(tmp_path, [2, 3], modified=200)
    assert refresh(3) == ("appended", [1, 2, 3])
    write_landing_file(tmp_path, [4], modified=150)
    assert refresh(4) == ("rebuilt", [1, 2, 3, 4])
    first_file.unlink()
    assert refresh(5) == ("rebuilt", [2, 3, 4])
    assert (
        refresh_due_entities(vault, [HUB], str(tmp_path), day(5) + timedelta(hours=23))
        == []
    )
    assert values(initial_snapshot, "customer_id") == [1, 2]


def test_refresh_handles_partitioned_source_with_uppercase_columns(
    spark, vault, tmp_path
):
    for day_number in (1, 2):
        df = spark.range(1).selectExpr(
            f"{day_number}L AS CUSTOMER_ID", f"{day_number} AS landing"
        )
        df.write.partitionBy("landing").parquet(
            f"{tmp_path}/{shop.CUSTOMERS}.parquet", "append"
        )
        refresh_due_entities(vault, [HUB], str(tmp_path), day(day_number))
    assert values(vault.read(HUB), "load_ts") == [day(1), day(2)]


def test_hub_refreshes_from_all_sources(vault, tmp_path):
    hub = replace(HUB, further_sources=(shop.ORDERS,))
    write_source_file(tmp_path, shop.ORDERS, [{"customer_id": 1}])
    for day_number, ids, expected_source in [
        (1, [], "RAW_ORDERS"),
        (2, [1], "RAW_CUSTOMERS"),
    ]:
        write_landing_file(tmp_path, ids, modified=day_number)
        refresh_due_entities(vault, [hub], str(tmp_path), day(day_number))
        assert values(vault.read(hub), "record_source") == [expected_source]


def test_entity_refreshes_before_exceeding_target_lag(vault, tmp_path):
    write_landing_file(tmp_path, [1], modified=100)
    interval = timedelta(milliseconds=100)
    poll_results = Queue()
    times = iter([day(1), day(2) - 2 * interval, day(2) - interval])
    query = start_refresh_stream(
        vault,
        [HUB],
        str(tmp_path),
        interval,
        lambda: next(times, day(2)),
        poll_results.put,
        timer=lambda: 0,
    )
    try:
        assert [poll_results.get(timeout=60) for _ in range(4)] == [
            [HUB],
            [],
            [HUB],
            [],
        ]
    finally:
        query.stop()


def test_poll_interval_longer_than_target_lag_is_rejected(vault, tmp_path):
    with pytest.raises(ValueError, match=HUB.name):
        start_refresh_stream(vault, [HUB], str(tmp_path), timedelta(days=2))


def test_slow_refreshes_finish_within_target_lag(vault, tmp_path):
    write_landing_file(tmp_path, [1], modified=100)
    interval = timedelta(hours=5, minutes=55)
    duration = timedelta(hours=3)
    timer = count(step=duration.seconds).__next__
    lags = []
    data_as_of = day(1)
    for now in (day(1) + n * interval for n in range(13)):
        if refresh_due_entities(
            vault, [HUB], str(tmp_path), now, interval, timer=timer
        ):
            lags.append(now + duration - data_as_of)
            data_as_of = now
    assert len(lags) == 5 and max(lags) <= timedelta(days=1)


def test_source_failure_does_not_stop_other_refreshes_or_polling(vault, tmp_path):
    write_landing_file(tmp_path, [1], modified=100)
    entities, poll_results, vault.threads = [shop.HUB_ORDER, HUB], Queue(), 1
    with pytest.raises(AnalysisException, match="while refreshing HUB_ORDER"):
        refresh_due_entities(vault, entities, str(tmp_path))
    assert vault.entities() == [HUB]

    interval = timedelta(milliseconds=100)
    query = start_refresh_stream(
        vault, entities, str(tmp_path), interval, after_check=poll_results.put
    )
    try:
        assert poll_results.get(timeout=60) == []
        write_source_file(tmp_path, shop.ORDERS, [{"order_id": 1}])
        while not (refreshed := poll_results.get(timeout=60)):
            assert query.isActive
        assert refreshed == [shop.HUB_ORDER]
    finally:
        query.stop()

"""Tests that stored history is independent of batch boundaries, load order and replays."""

from datetime import date, datetime

import pytest

from strongroom.history import jobs, loads, sql, timelines
from strongroom.marts import point_in_time, star
from strongroom.plans import shop
from strongroom.sources.tables import (
    filter_by_landing_time,
    build_load_windows,
    read_table,
)
from tests.helpers import (
    assert_matches_sql,
    row_multiset,
    busiest_task,
    day,
    digest,
    source,
    values,
)

CUTOFFS = [
    datetime(2024, 2, 1),
    datetime(2024, 7, 2),
    datetime(2024, 8, 1),
    datetime(2024, 8, 2),
]
SATELLITE = shop.SAT_CUSTOMER_DETAILS


def make_city_history(spark, *city_changes):
    """Build one customer's source rows from (landing day, city) pairs."""
    rows = [
        {"customer_id": 1, "city": city, "landed_at": day(n)}
        for n, city in city_changes
    ]
    return source(spark, shop.CUSTOMERS, rows)


def test_versions_are_independent_of_batch_boundaries_and_replays(
    spark, vault, odd_folder
):
    jobs.order_versions(spark, odd_folder, vault, CUTOFFS)
    files = set(vault.tables.read(jobs.ORDER_VERSIONS).inputFiles())
    replayed_df = jobs.order_versions(spark, odd_folder, vault, CUTOFFS[:1])
    assert_matches_sql(replayed_df, sql.ORDER_VERSIONS, odd_folder)
    assert files <= set(replayed_df.inputFiles())


def test_timeline_is_independent_of_load_order(spark, vault, odd_folder):
    changes = read_table(spark, odd_folder, shop.CUSTOMER_CHANGES)
    first, second, third = build_load_windows(CUTOFFS[:2])
    for window in (third, first, second, third):
        loads.apply_changes(
            vault, "T", SATELLITE, filter_by_landing_time(changes, *window)
        )
    timeline = vault.tables.read("T").drop("customer_id")
    assert_matches_sql(timeline, sql.CUSTOMER_TIMELINE, odd_folder)


def test_late_arriving_change_restores_previously_redundant_change(spark, vault):
    def apply_batch(*changes):
        rows = [
            {"change_id": n, "op": op, "customer_id": 1, "changed_at": day(n)}
            for n, op in changes
        ]
        loads.apply_changes(
            vault, "T", SATELLITE, source(spark, shop.CUSTOMER_CHANGES, rows)
        )
        return sorted(
            row_multiset(
                vault.tables.read("T"), "change_id", "deleted", "valid_to"
            ).elements()
        )

    assert apply_batch((1, "I"), (3, "U")) == [(1, False, None)]
    assert apply_batch((2, "D")) == [
        (1, False, day(2)),
        (2, True, day(3)),
        (3, False, None),
    ]


def test_upsert_keeps_earliest_first_seen_and_latest_last_seen(spark, vault):
    for batch in ([(1, 5), (2, 5)], [(1, 9), (None, 9)], [(1, 2)], [(1, 5)], []):
        rows = [{"order_id": order_id, "landed_at": day(n)} for order_id, n in batch]
        loads.upsert_seen_times(
            vault, "T", shop.HUB_ORDER, source(spark, shop.ORDERS, rows)
        )
    seen_times = row_multiset(
        vault.tables.read("T"), "order_id", "first_seen_at", "last_seen_at"
    )
    assert sorted(seen_times.elements()) == [(1, day(2), day(9)), (2, day(5), day(5))]


def test_multi_active_history_adds_version_only_when_payload_set_changes(spark):
    landings = {1: [7, 8], 2: [8, 7, 7], 3: [7], 4: [7, 8]}
    rows = [
        {"product_id": 1, "supplier_id": supplier, "landed_at": day(n)}
        for n, suppliers in landings.items()
        for supplier in suppliers
    ]
    products = source(spark, shop.PRODUCTS, rows)
    history = timelines.multi_active_history(products, shop.SAT_PRODUCT_OFFERS)
    assert sorted(
        row_multiset(history, "version", "supplier_id", "valid_to").elements()
    ) == [
        (1, 7, day(3)),
        (1, 8, day(3)),
        (2, 7, day(4)),
        (3, 7, None),
        (3, 8, None),
    ]


def test_reverting_to_earlier_payload_makes_it_current_again(spark):
    customers = make_city_history(spark, (2, "a"), (4, "b"), (6, "a"))
    current = point_in_time.get_current_rows(customers, SATELLITE)
    assert list(row_multiset(current, "city", "last_landed_at", "satellite_rows")) == [
        ("a", day(6), 2)
    ]

    snapshot_dates = [date(2024, 1, n) for n in (1, 4, 7)]
    snapshots_df = point_in_time.build_snapshots(customers, SATELLITE, snapshot_dates)
    assert sorted(
        row_multiset(
            snapshots_df, "snapshot_date", "hashdiff", "first_landed_at"
        ).elements()
    ) == [
        (snapshot_dates[1], digest("|||b|"), day(4)),
        (snapshot_dates[2], digest("|||a|"), day(2)),
    ]


def test_every_fact_joins_dimension_row_valid_at_landing_time(spark):
    dimension = star.build_dimension(
        make_city_history(spark, (2, "a"), (4, "b")), SATELLITE
    )
    customer_by_order = {1: 1, 2: 1, 3: 1, 4: 1, 5: None, 6: 99}
    orders = [
        {"order_id": n, "customer_id": customer_by_order[n], "landed_at": day(n)}
        for n in customer_by_order
    ]
    facts = star.build_order_facts(source(spark, shop.ORDERS, orders), dimension)
    joined = facts.withColumnRenamed("customer_key", star.DIMENSION_KEY).join(
        dimension, star.DIMENSION_KEY
    )
    assert values(joined, "order_id") == list(customer_by_order)
    assert dict(joined.select("order_id", "city").dropna().collect()) == {
        2: "a",
        3: "a",
        4: "b",
    }


def test_effectivity_periods_are_tracked_per_supplier(spark):
    landings = {1: [7, 8], 2: [None], 3: [7, 7], 4: [8, 7]}
    rows = [
        {"product_id": 1, "supplier_id": supplier, "landed_at": day(n)}
        for n, suppliers in landings.items()
        for supplier in suppliers
    ]
    products = source(spark, shop.PRODUCTS, rows)
    periods = timelines.multi_active_effectivity(
        products, shop.LINK_PRODUCT_SUPPLIER, "product_id"
    )
    assert sorted(
        row_multiset(
            periods, "supplier_id", "effective_from", "effective_to"
        ).elements()
    ) == [
        (7, day(1), None),
        (8, day(1), day(3)),
        (8, day(4), None),
    ]


def test_every_supplier_link_in_sample_has_effectivity_period(spark, large_folder):
    links = read_table(spark, large_folder, shop.PRODUCTS).select(
        "product_id", "supplier_id"
    )
    periods = jobs.product_supplier_periods(spark, large_folder)
    assert (
        row_multiset(periods, *links.columns).keys()
        == row_multiset(links.dropna()).keys()
    )


def test_multi_active_history_distributes_skewed_join_across_tasks(
    spark, configure, large_plans
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    products = spark.range(4_000).selectExpr(
        "id % 2 * id AS product_id",
        "id AS supplier_id",
        "1.00 AS list_price",
        "TIMESTAMP_NTZ '2024-01-01' AS landed_at",
    )
    assert (
        busiest_task(timelines.multi_active_history(products, shop.SAT_PRODUCT_OFFERS))
        < 0.3
    )


def test_late_load_is_rejected_unless_it_replays_known_rows(spark, vault):
    def load(*states):
        rows = [
            {"order_id": 1, "order_state": state, "landed_at": day(n)}
            for n, state in states
        ]
        loads.append_versions(
            vault, "T", shop.SAT_ORDER_DETAILS, source(spark, shop.ORDERS, rows)
        )

    load((5, "PAID"), (8, "PAID"))
    for late_state in [(2, "PLACED"), (6, "ON_HOLD")]:
        with pytest.raises(loads.LateLoadError, match="order_id 1 changed at 2024-01"):
            load(late_state, (9, "SHIPPED"))
    load((5, "PAID"), (8, "PAID"), (9, "SHIPPED"))
    stored = row_multiset(vault.tables.read("T"), "version", "order_state", "load_ts")
    assert sorted(stored.elements()) == [(1, "PAID", day(5)), (2, "SHIPPED", day(9))]


def test_daily_snapshots_are_supported(spark):
    snapshot_dates = [day(n).date() for n in range(1, 1_001)]
    snapshots_df = point_in_time.build_snapshots(
        make_city_history(spark, (2, "a"), (12, "b")), SATELLITE, snapshot_dates
    )
    assert row_multiset(snapshots_df, "first_landed_at") == {
        (day(2),): 10,
        (day(12),): 989,
    }

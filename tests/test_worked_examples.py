"""Test jobs against hand-computed results for a small shop dataset with fictional customers."""

import json
from decimal import Decimal

import pytest

from strongroom.marts import jobs as marts
from strongroom.matching import jobs as matching
from strongroom.plans import shop
from strongroom.quality import jobs as quality
from strongroom.vault import jobs as vault
from tests.helpers import row_multiset, day, write_source_file, digest

TABLES = {
    shop.CUSTOMERS: [
        ("landed_at", "customer_id", "first_name", "customer_email", "city"),
        (day(1), 1, "Ann", "ann@example.test", "Old"),
        (day(2), 1, "Ann", "ann@example.test", "New"),
        (day(3), 2, "Anna", "ANN@example.test", None),
        (day(1), 3, "Bob", None, "Far"),
        (day(2), 3, "Rob", None, "Near"),
    ],
    shop.ORDERS: [
        ("landed_at", "order_id", "customer_id", "product_id", "order_state"),
        (day(1), 10, 1, 5, "PAID"),
        (day(1), 10, 1, 6, "PAID"),
        (day(1), 11, 1, None, "PLACED"),
        (day(1), 12, None, 5, "PLACED"),
        (day(5), 10, 2, 5, "PAID"),
        (day(5), 11, 1, 6, "PAID"),
    ],
    shop.PRODUCTS: [
        ("landed_at", "product_id", "supplier_id", "list_price"),
        (day(1), 5, 7, Decimal("1.00")),
        (day(2), 5, 7, Decimal("1.00")),
        (day(3), 5, 7, Decimal("2.00")),
        (day(1), 6, 7, None),
        (day(1), 6, None, None),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("tiny")
    for name, (columns, *rows) in TABLES.items():
        write_source_file(path, name, [dict(zip(columns, row)) for row in rows])
    return str(path)


def unique_multiset(*rows):
    return dict.fromkeys(rows, 1)


def test_golden_record_uses_latest_non_null_value_per_attribute(spark, folder):
    golden_df = matching.golden_customers(spark, folder)
    assert row_multiset(golden_df, "first_name", "city") == unique_multiset(
        ("Anna", "New"), ("Rob", "Near")
    )


def test_satellite_split_merges_versions_with_same_hashdiff(spark, folder):
    split_df = vault.split_customer_satellite(spark, folder).filter(
        f"hash_key = '{digest(1)}'"
    )
    assert row_multiset(split_df, "entity", "hashdiff", "old_rows") == unique_multiset(
        ("SAT_CUSTOMER_CONTACT", digest("Ann||ann@example.test"), 2),
        ("SAT_CUSTOMER_PLACE", digest("Old|"), 1),
        ("SAT_CUSTOMER_PLACE", digest("New|"), 1),
    )


def test_link_satellite_tracks_prices_per_product_supplier_pair(spark, folder):
    prices_df = vault.add_supplier_prices(spark, folder)
    assert row_multiset(
        prices_df, "hk_l_link_product_supplier", "hashdiff", "list_price"
    ) == unique_multiset(
        (digest(5, 7), digest("1.00"), 1),
        (digest(5, 7), digest("2.00"), 2),
        (digest(6, 7), digest(""), None),
    )


def test_payload_placement_assigns_order_state_to_order_key(spark, folder):
    placement_df = quality.payload_placement(spark, folder).filter(
        "column_name = 'order_state'"
    )
    assert row_multiset(
        placement_df, "business_key", "repeated_landings", "conflicts", "is_best"
    ) == unique_multiset(
        ("order_id", 1, 0, True),
        ("customer_id", 1, 1, False),
        ("product_id", 1, 1, False),
        ("store_key", 0, 0, False),
    )


def test_satellite_changes_are_counted_per_key(spark, folder):
    rates_df = quality.satellite_change_rates(spark, folder).filter("changed_keys > 0")
    assert row_multiset(rates_df.drop("entity")) == unique_multiset(
        ("first_name", 3, 1, 0),
        ("city", 3, 2, 1),
        ("order_state", 3, 1, 1),
        ("list_price", 2, 1, 1),
    )


def test_link_cardinality_is_computed_per_business_key(spark, folder):
    assert row_multiset(quality.link_cardinality(spark, folder)) == unique_multiset(
        ("LINK_ORDER_CUSTOMER", "order_id", 2, 1, 2, 3),
        ("LINK_ORDER_CUSTOMER", "customer_id", 2, 1, 2, 3),
        ("LINK_ORDER_PRODUCT", "order_id", 3, 1, 2, 4),
        ("LINK_ORDER_PRODUCT", "product_id", 2, 2, 2, 4),
        ("LINK_PRODUCT_SUPPLIER", "product_id", 2, 0, 1, 2),
        ("LINK_PRODUCT_SUPPLIER", "supplier_id", 1, 1, 2, 2),
    )


def test_bridge_update_joins_new_link_rows_to_existing_rows(spark, folder):
    bridge_df = marts.order_bridge_backfill(spark, folder, load_times=[day(3), day(6)])
    assert row_multiset(
        bridge_df, "order_id", "customer_id", "product_id"
    ) == unique_multiset(
        (10, 1, 5), (10, 1, 6), (10, 2, 5), (10, 2, 6), (11, 1, 6), (12, None, 5)
    )


def test_summary_reports_legacy_table_row_counts(spark, folder):
    assert row_multiset(vault.older_tables_summary(spark, folder)) == unique_multiset(
        ("SUMMARY", "HUB_CUSTOMERS", 3), ("SUMMARY", "SAT_CUSTOMERS_DETAILS", 5)
    )


def test_model_inferred_from_sample_data_matches_shop_model(spark, sample_folder):
    proposed_rows = vault.proposed_vault(spark, sample_folder).collect()
    descriptions = [json.loads(row.description) for row in proposed_rows]
    proposed_schemas = {
        (
            e["meta"]["source_table"].lower(),
            tuple(c["name"].lower() for c in e["columns"]),
        )
        for e in descriptions
    }
    expected_entities = [
        *shop.NEXT_RELEASE,
        shop.LINK_PRODUCT_SUPPLIER,
        shop.SAT_PRODUCT_DETAILS,
    ]
    assert proposed_schemas == {
        (entity.source, entity.attributes) for entity in expected_entities
    }
    assert all(row.row_count and row.tests for row in proposed_rows)
    failed_tests = {
        name for row in proposed_rows for name in row.failed_tests.split(",") if name
    }
    assert all(name.startswith("in_hub_LINK") for name in failed_tests)

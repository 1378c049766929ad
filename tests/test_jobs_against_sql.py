"""Compare each job that has an exact result with its reference query in DuckDB SQL."""

import pytest

from strongroom.history import jobs as history
from strongroom.history import sql as history_sql
from strongroom.marts import jobs as marts
from strongroom.marts import sql as marts_sql
from strongroom.matching import jobs as matching
from strongroom.matching import sql as matching_sql
from strongroom.quality import jobs as quality
from strongroom.quality import sql as quality_sql
from strongroom.session import run_concurrently
from strongroom.streaming import jobs as streaming
from strongroom.streaming import sql as streaming_sql
from strongroom.vault import jobs as vault
from strongroom.vault import sql as vault_sql
from tests.helpers import assert_matches_sql

# Jobs that change their query plan for large tables or hot keys.
ADAPTIVE_JOBS = {
    vault.insert_only_backfill: vault_sql.FIRST_LOADS,
    vault.load_order_feed: vault_sql.FEED_ADDITIONS,
    vault.merge_customer_changes: vault_sql.MERGED_CUSTOMER_DETAILS,
    vault.withdrawn_orders: vault_sql.WITHDRAWN_ORDER_ROWS,
    vault.erased_customers: vault_sql.ROWS_AFTER_ERASURE,
    vault.rekey_to_sha256: vault_sql.SHA256_KEY_MAP,
    history.customer_history: history_sql.CUSTOMER_HISTORY,
    history.order_customer_periods: history_sql.ORDER_CUSTOMER_PERIODS,
    history.product_supplier_periods: history_sql.PRODUCT_SUPPLIER_PERIODS,
    history.product_offers: history_sql.PRODUCT_OFFERS,
    history.order_versions: history_sql.ORDER_VERSIONS,
    history.customer_timeline: history_sql.CUSTOMER_TIMELINE,
    marts.order_bridge: marts_sql.ORDER_BRIDGE,
    marts.order_bridge_backfill: marts_sql.ORDER_BRIDGE,
    marts.customers_as_of_orders: marts_sql.CUSTOMERS_AS_OF_ORDERS,
    marts.order_star: marts_sql.ORDER_FACTS,
    matching.same_as_link: matching_sql.SAME_AS_LINK,
    streaming.current_customers: streaming_sql.CURRENT_CUSTOMERS,
    streaming.links_without_hub: streaming_sql.LINKS_WITHOUT_HUB,
}

JOBS = ADAPTIVE_JOBS | {
    vault.whole_vault: vault_sql.WHOLE_VAULT,
    vault.whole_vault_sha1: vault_sql.WHOLE_VAULT_SHA1,
    vault.tagged_runs: vault_sql.TAGGED_RUNS,
    vault.hub_customer: vault_sql.HUB_CUSTOMER,
    vault.hub_order: vault_sql.HUB_ORDER,
    vault.hub_product: vault_sql.HUB_PRODUCT,
    vault.hub_store: vault_sql.HUB_STORE,
    vault.hub_supplier: vault_sql.HUB_SUPPLIER,
    vault.hub_location: vault_sql.HUB_LOCATION,
    vault.hub_customer_all_sources: vault_sql.HUB_CUSTOMER_ALL_SOURCES,
    vault.sat_customer_details: vault_sql.SAT_CUSTOMER_DETAILS,
    vault.sat_order_details: vault_sql.SAT_ORDER_DETAILS,
    vault.link_order_customer: vault_sql.LINK_ORDER_CUSTOMER,
    vault.link_order_product: vault_sql.LINK_ORDER_PRODUCT,
    vault.link_order_line: vault_sql.LINK_ORDER_LINE,
    vault.add_supplier_link: vault_sql.LINK_PRODUCT_SUPPLIER,
    vault.add_product_satellite: vault_sql.SAT_PRODUCT_DETAILS,
    vault.add_supplier_prices: vault_sql.SAT_SUPPLIER_PRICE,
    vault.described_entities: vault_sql.DESCRIBED_ENTITIES,
    vault.extended_vault: vault_sql.EXTENDED_VAULT,
    vault.next_release: vault_sql.NEXT_RELEASE,
    vault.staged_orders: vault_sql.STAGED_ORDERS,
    vault.quarantine_null_keys: vault_sql.NULL_KEY_ROWS,
    vault.stored_entities: vault_sql.STORED_ENTITIES,
    vault.ingest_order_feed: vault_sql.TYPED_FEED_LINES,
    vault.older_setup: vault_sql.OLDER_SETUP_COUNTS,
    vault.older_hub: vault_sql.OLDER_HUB,
    vault.older_email_satellite: vault_sql.OLDER_EMAIL_SATELLITE,
    vault.older_satellite: vault_sql.OLDER_SATELLITE,
    vault.older_tables_summary: vault_sql.OLDER_TABLES_SUMMARY,
    vault.older_tables_listing: vault_sql.OLDER_TABLES_LISTING,
    vault.migrate_older_satellite: vault_sql.MIGRATED_SATELLITE,
    vault.split_customer_satellite: vault_sql.SPLIT_CUSTOMER_SATELLITE,
    marts.current_customers: marts_sql.CURRENT_CUSTOMERS,
    marts.customer_snapshots: marts_sql.CUSTOMER_SNAPSHOTS,
    marts.monthly_revenue: marts_sql.MONTHLY_REVENUE,
    matching.golden_customers: matching_sql.GOLDEN_CUSTOMERS,
    quality.vault_not_null: quality_sql.VAULT_NOT_NULL,
    quality.vault_strict_tests: quality_sql.STRICT_TESTS,
    quality.vault_integrity: quality_sql.VAULT_INTEGRITY,
    quality.source_not_null: quality_sql.SOURCE_NOT_NULL,
    quality.reconciliation: quality_sql.RECONCILIATION,
    quality.daily_growth: quality_sql.DAILY_GROWTH,
    quality.link_orphans: quality_sql.LINK_ORPHANS,
    quality.customer_collisions: quality_sql.CUSTOMER_COLLISIONS,
    quality.store_key_variants: quality_sql.STORE_KEY_VARIANTS,
    quality.customer_source_comparison: quality_sql.CUSTOMER_SOURCE_COMPARISON,
    quality.resent_order_files: quality_sql.RESENT_ORDER_FILES,
    quality.source_description: quality_sql.SOURCE_DESCRIPTION,
    quality.source_profile: quality_sql.SOURCE_PROFILE,
    quality.payload_placement: quality_sql.PAYLOAD_PLACEMENT,
    quality.satellite_change_rates: quality_sql.SATELLITE_CHANGE_RATES,
    quality.link_cardinality: quality_sql.LINK_CARDINALITY,
    streaming.hub_customer: vault_sql.HUB_CUSTOMER,
    streaming.sat_customer_details: vault_sql.SAT_CUSTOMER_DETAILS,
    streaming.order_feed_tallies: streaming_sql.ORDER_FEED_TALLIES,
    streaming.landing_monitor: streaming_sql.LANDING_WINDOWS,
}


def job_name(job):
    return f"{job.__module__.split('.')[1]}.{job.__name__}"


@pytest.mark.parametrize("job", JOBS, ids=job_name)
def test_job_matches_reference_sql(spark, sample_folder, odd_folder, empty_folder, job):
    def check(folder):
        assert_matches_sql(job(spark, folder), JOBS[job], folder)

    run_concurrently(spark, check, [sample_folder, odd_folder, empty_folder])


@pytest.mark.parametrize("job", ADAPTIVE_JOBS, ids=job_name)
def test_large_table_plan_matches_reference_sql(spark, odd_folder, large_plans, job):
    assert_matches_sql(job(spark, odd_folder), JOBS[job], odd_folder)

"""Tests for rekeying, migrating, repairing, compacting and auditing a persisted vault."""

import pytest

from strongroom import read_folder, run
from strongroom.plans import shop
from strongroom.quality import audits, jobs, sql
from tests.helpers import assert_matches_sql, values

HUB = shop.HUB_CUSTOMER
SATELLITE = shop.SAT_CUSTOMER_DETAILS
LINK = shop.LINK_ORDER_CUSTOMER


@pytest.fixture
def sources(spark, odd_folder):
    return read_folder(spark, odd_folder, shop.SOURCES)


def failures(results):
    return dict(
        results.filter("status = 'FAIL'").select("test_name", "failures").collect()
    )


def test_reconciliation_detects_missing_row(vault, sources):
    run(vault, [HUB, LINK], sources)
    vault.store(HUB, vault.read(HUB).filter("customer_id != 1"))
    report = audits.reconcile_row_counts(vault, [HUB, LINK], sources)
    assert values(report.filter("NOT balanced"), "entity") == [HUB.name]


def test_multi_source_hub_reconciles_against_all_sources(spark, vault, odd_folder):
    hub = shop.HUB_CUSTOMER_ALL_SOURCES
    sources = read_folder(spark, odd_folder, hub.sources)
    run(vault, [hub], sources)
    assert values(audits.reconcile_row_counts(vault, [hub], sources), "balanced") == [
        True
    ]


def test_finds_link_orphans_in_persisted_vault(spark, vault, sources, odd_folder):
    run(vault, shop.ENTITIES, sources)
    assert_matches_sql(
        jobs.link_orphans(spark, odd_folder, vault), sql.LINK_ORPHANS, odd_folder
    )

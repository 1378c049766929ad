"""Tests for changes to a stored vault: deployment, documentation, erasure and landing rollback."""

from dataclasses import replace

import pytest

from strongroom import SourceError, Vault, hub, run
from strongroom.plans import shop
from strongroom.session import make_unique_name
from strongroom.sinks.catalog import Schema
from strongroom.sources.tables import get_folder_relations
from strongroom.vault import jobs, staging
from strongroom.vault.removals import erase, roll_back_landings
from strongroom.vault.runs import deploy, split_backfill_loads
from strongroom.vault.store import DefinitionMismatchError
from tests.helpers import row_multiset, day, write_source_file, digest, source, values

HUB, SATELLITE = BOTH = [shop.HUB_CUSTOMER, shop.SAT_CUSTOMER_DETAILS]


def customers(spark, *rows):
    """Build the sources mapping from (customer ID, city, landing day) tuples."""
    versions = [
        {"customer_id": n, "city": city, "landed_at": day(day_number)}
        for n, city, day_number in rows
    ]
    return {shop.CUSTOMERS: source(spark, shop.CUSTOMERS, versions)}


def test_deploy_applies_minimal_changes_and_aborts_if_any_entity_is_invalid(
    spark, vault
):
    sources = customers(spark, (1, "a", 1))
    run(vault, BOTH, sources, load_ts=day(1))
    edited = [
        replace(HUB, target_lag="6 hours"),
        replace(SATELLITE, payload=("city",)),
        hub("HUB_CITY", shop.CUSTOMERS, ["city"]),
    ]
    with pytest.raises(SourceError):
        deploy(vault, [*edited, hub("HUB_LOST", shop.CUSTOMERS, ["lost"])], sources)
    with pytest.raises(DefinitionMismatchError, match=SATELLITE.name):
        deploy(vault, [hub(HUB.name, shop.CUSTOMERS, ["city"])], sources)
    assert vault.entities() == BOTH

    actions = deploy(vault, edited, sources, day(2))
    assert list(actions.values()) == ["altered", "rebuilt", "created"]
    assert set(deploy(vault, edited, sources, day(3)).values()) == {"unchanged"}
    assert [values(vault.read(e), "load_ts") for e in edited] == [
        [day(n)] for n in (1, 2, 2)
    ]
    assert vault.status(HUB.name).refreshed_at == day(1)


def test_table_and_column_documentation_is_written_to_catalog(spark, vault):
    def get_catalog_metadata():
        table = vault.tables.schema.qualified(HUB.name)
        properties = dict(spark.sql(f"SHOW TBLPROPERTIES {table}").collect())
        comments = [column.description for column in spark.catalog.listColumns(table)]
        return (
            spark.catalog.getTable(table).description,
            comments,
            properties["source_system"],
        )

    docs = {
        "description": "All",
        "column_descriptions": {"CUSTOMER_ID": "The shop's \\ id"},
    }
    documented = replace(HUB, source_system="CRM", **docs)
    sources = customers(spark, (1, "a", 1))
    run(vault, [HUB], sources)
    for operation in (deploy, run, Vault.append):
        operation(vault, [documented], sources)
        assert get_catalog_metadata() == (
            "All",
            [None, "The shop's \\ id", None, None],
            "CRM",
        )
    assert vault.entities() == [documented]


def test_data_dictionary_lists_all_columns_of_empty_tables(spark, empty_folder):
    entries = {
        row[:2]: row[2:] for row in jobs.data_dictionary(spark, empty_folder).collect()
    }
    link = "Link for LINK_ORDER_PRODUCT"
    satellite = "Satellite for SAT_ORDER_DETAILS"
    expected = {
        ("HUB_STORE", "STORE_KEY"): (2, "store_key", None, None, None),
        ("LINK_ORDER_PRODUCT", "HK_H_PRODUCT"): (
            3,
            "product_id",
            None,
            link,
            "UNKNOWN",
        ),
        ("LINK_ORDER_PRODUCT", "ORDER_ID"): (
            4,
            "order_id",
            "ORDER_ID column",
            link,
            "UNKNOWN",
        ),
        ("SAT_ORDER_DETAILS", "HK_H_HUB_ORDER"): (
            1,
            "order_id",
            None,
            satellite,
            "UNKNOWN",
        ),
        ("SAT_ORDER_DETAILS", "LOAD_TS"): (6, "", None, satellite, "UNKNOWN"),
    }
    assert len(entries) == 50 and expected.items() <= entries.items()
    assert (
        entries["SAT_ORDER_DETAILS", "HASHDIFF"][1]
        == "order_date,total_price,order_state"
    )


def test_published_views_reflect_source_changes_across_sessions(spark, tmp_path):
    schema = Schema(spark, make_unique_name("staging"), str(tmp_path / "staging"))
    relations = get_folder_relations(str(tmp_path), [shop.CUSTOMERS])
    write_source_file(tmp_path, shop.CUSTOMERS, [{"customer_id": 1}])
    assert staging.publish_views(schema, relations, BOTH) == ["stg_customers"]
    write_source_file(tmp_path, shop.CUSTOMERS, [{"customer_id": None}])
    view = spark.newSession().table(f"{schema.name}.stg_customers")
    assert values(view, "hk_h_customer") == [digest(1), digest("")]
    with pytest.raises(SourceError, match="record_source"):
        staging.publish_views(
            schema, {shop.CUSTOMERS: f"{schema.name}.stg_customers"}, BOTH
        )


def test_rollbacks_are_cumulative_and_idempotent(spark, vault):
    landings = [
        (1, "a", 1),
        (1, "a", 3),
        (2, "b", 3),
        (3, "c", 3),
        (3, "c", 12),
        (3, "d", 22),
    ]
    sources = customers(spark, *landings)
    load_times = [day(10), day(20), day(30)]
    for load_ts, load in split_backfill_loads(sources, load_times).items():
        vault.append(BOTH, load, load_ts)

    def roll_back_day(day_number):
        changes = roll_back_landings(
            vault, BOTH, sources, day(day_number), day(day_number + 1), load_times
        )
        return values(changes, "change_kind")

    assert roll_back_day(3) == ["removed", "removed", "restamped", "restamped"]
    assert roll_back_day(3) == []
    assert roll_back_day(12) == ["removed", "restamped"]
    assert set(row_multiset(vault.read(HUB), "customer_id", "load_ts")) == {
        (1, day(10)),
        (3, day(30)),
    }
    assert set(row_multiset(vault.read(SATELLITE), "city", "load_ts")) == {
        ("a", day(10)),
        ("d", day(30)),
    }

"""Batch jobs that load the shop's raw vault from a folder of source tables.

Each job writes to the given ``vault``, or to a new one in the session's shared folder, and
returns rows read back from the tables it wrote. ``load_ts`` defaults to the current time.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import datetime
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.functions.hashing import DEFAULT_ALGORITHM
from strongroom.operators.entity_rows import union_identities
from strongroom.operators.frames import count_table, create_local_frame, union_all
from strongroom.plans import shop
from strongroom.plans.entities import HASHDIFF, Entity
from strongroom.plans.specs import (
    resolve_specs,
    specs_from_document,
    specs_from_json,
    specs_from_table,
)
from strongroom.quality.checks import assert_passed, declared_tests, integrity_tests
from strongroom.quality.discovery import propose_vault
from strongroom.sources.schemas import ORDER_LINE
from strongroom.sources.tables import read_folder, read_table
from strongroom.vault import (
    catalog,
    deliveries,
    direct,
    maintenance,
    removals,
    runs,
    staging,
)
from strongroom.vault.reports import build_deployment_report
from strongroom.vault.runs import build_vault
from strongroom.vault.store import Vault

NULL_KEY_QUARANTINE = "NULL_KEY_QUARANTINE"


def _load_entity(
    entity: Entity,
    spark: SparkSession,
    folder: str,
    vault: Vault | None,
    load_ts: datetime | None,
) -> DataFrame:
    return build_vault(spark, folder, [entity], vault, load_ts).read(entity)


def whole_vault(
    spark: SparkSession,
    folder: str,
    vault: Vault | None = None,
    load_ts: datetime | None = None,
) -> DataFrame:
    """Build five hubs, two satellites and two links; return the hashes of every stored row.

    Each table is fully refreshed, so the vault mirrors the sources. The result has ``entity``,
    ``hash_key``, ``hashdiff`` (empty for hubs and links) and ``record_source``.
    """
    vault = build_vault(spark, folder, shop.ENTITIES, vault, load_ts)
    return union_identities(vault.read_all(shop.ENTITIES), "record_source")


def whole_vault_sha1(spark: SparkSession, folder: str) -> DataFrame:
    """Build the full vault with SHA-1 as the vault-wide hash algorithm."""
    return whole_vault(spark, folder, Vault.scratch(spark, algorithm="SHA1")).drop(
        "record_source"
    )


def tagged_runs(
    spark: SparkSession,
    folder: str,
    vault: Vault | None = None,
    tags: Sequence[str] = ("satellite", "raw_vault"),
) -> DataFrame:
    """Load the entities for each tag in sequence, and return the row counts for each run.

    Tags let parts of the vault run on separate schedules. The shop's links are untagged, so they
    are not built here.
    """
    vault = vault or Vault.scratch(spark)
    sources = read_folder(spark, folder, shop.SOURCES)
    reports = []
    for tag in tags:
        entities = runs.run(vault, shop.ENTITIES, sources, tags=[tag])
        reports.append(
            catalog.get_row_counts(vault, entities).select(F.lit(tag).alias("tag"), "*")
        )
    return union_all(reports)


def hub_customer(
    spark: SparkSession,
    folder: str,
    vault: Vault | None = None,
    load_ts: datetime | None = None,
) -> DataFrame:
    """Each customer id once, with its hash key."""
    return _load_entity(shop.HUB_CUSTOMER, spark, folder, vault, load_ts)


def hub_order(
    spark: SparkSession,
    folder: str,
    vault: Vault | None = None,
    load_ts: datetime | None = None,
) -> DataFrame:
    """Load the order hub, deduplicating order ids across order lines and deliveries."""
    return _load_entity(shop.HUB_ORDER, spark, folder, vault, load_ts)


def hub_product(
    spark: SparkSession,
    folder: str,
    vault: Vault | None = None,
    load_ts: datetime | None = None,
) -> DataFrame:
    """Each product id once, with its hash key."""
    return _load_entity(shop.HUB_PRODUCT, spark, folder, vault, load_ts)


def hub_store(
    spark: SparkSession,
    folder: str,
    vault: Vault | None = None,
    load_ts: datetime | None = None,
) -> DataFrame:
    """Load the store hub: one row per store key in the order source, without normalisation."""
    return _load_entity(shop.HUB_STORE, spark, folder, vault, load_ts)


def hub_supplier(
    spark: SparkSession,
    folder: str,
    vault: Vault | None = None,
    load_ts: datetime | None = None,
) -> DataFrame:
    """Load the supplier hub: one row per supplier id in the product source."""
    return _load_entity(shop.HUB_SUPPLIER, spark, folder, vault, load_ts)


def hub_location(
    spark: SparkSession,
    folder: str,
    vault: Vault | None = None,
    load_ts: datetime | None = None,
) -> DataFrame:
    """Load the location hub, which has a composite business key of city and country.

    Keys that differ only in the position of a ``|`` have the same hash and collapse into one row.
    """
    return _load_entity(shop.HUB_LOCATION, spark, folder, vault, load_ts)


def hub_customer_all_sources(
    spark: SparkSession,
    folder: str,
    vault: Vault | None = None,
    load_ts: datetime | None = None,
) -> DataFrame:
    """Load the customer hub from all sources, so that no link row is orphaned.

    The record source is the first source containing the id, in priority order: current customers,
    legacy customers, orders.
    """
    return _load_entity(shop.HUB_CUSTOMER_ALL_SOURCES, spark, folder, vault, load_ts)


def sat_customer_details(
    spark: SparkSession,
    folder: str,
    vault: Vault | None = None,
    load_ts: datetime | None = None,
) -> DataFrame:
    """Load the customer satellite: one row per distinct version of each customer's details."""
    return _load_entity(shop.SAT_CUSTOMER_DETAILS, spark, folder, vault, load_ts)


def sat_order_details(
    spark: SparkSession,
    folder: str,
    vault: Vault | None = None,
    load_ts: datetime | None = None,
) -> DataFrame:
    """Load the order satellite: one row per distinct date, total and state of each order."""
    return _load_entity(shop.SAT_ORDER_DETAILS, spark, folder, vault, load_ts)


def link_order_customer(
    spark: SparkSession,
    folder: str,
    vault: Vault | None = None,
    load_ts: datetime | None = None,
) -> DataFrame:
    """Load the order-customer link. Hub hash keys are computed rather than looked up."""
    return _load_entity(shop.LINK_ORDER_CUSTOMER, spark, folder, vault, load_ts)


def link_order_product(
    spark: SparkSession,
    folder: str,
    vault: Vault | None = None,
    load_ts: datetime | None = None,
) -> DataFrame:
    """Load the order-product link, the vault's largest table."""
    return _load_entity(shop.LINK_ORDER_PRODUCT, spark, folder, vault, load_ts)


def link_order_line(
    spark: SparkSession,
    folder: str,
    vault: Vault | None = None,
    load_ts: datetime | None = None,
) -> DataFrame:
    """Load the link that relates order, customer, product and store at order line grain."""
    return _load_entity(shop.LINK_ORDER_LINE, spark, folder, vault, load_ts)


def add_supplier_link(
    spark: SparkSession,
    folder: str,
    vault: Vault | None = None,
    load_ts: datetime | None = None,
) -> DataFrame:
    """Add and test the product-supplier link. Without a vault, its two hubs are built first."""
    vault = vault or build_vault(spark, folder, [shop.HUB_PRODUCT, shop.HUB_SUPPLIER])
    link_df = _load_entity(shop.LINK_PRODUCT_SUPPLIER, spark, folder, vault, load_ts)
    assert_passed(declared_tests(vault, [shop.LINK_PRODUCT_SUPPLIER]))
    return link_df


def add_product_satellite(
    spark: SparkSession,
    folder: str,
    vault: Vault | None = None,
    load_ts: datetime | None = None,
) -> DataFrame:
    """Add the product satellite. Without a vault, its parent hub is built first."""
    vault = vault or build_vault(spark, folder, [shop.HUB_PRODUCT])
    return _load_entity(shop.SAT_PRODUCT_DETAILS, spark, folder, vault, load_ts)


def add_supplier_prices(
    spark: SparkSession,
    folder: str,
    vault: Vault | None = None,
    load_ts: datetime | None = None,
) -> DataFrame:
    """Add a satellite to the product-supplier link. Without a vault, the link is built first."""
    vault = vault or build_vault(spark, folder, [shop.LINK_PRODUCT_SUPPLIER])
    return _load_entity(shop.SAT_SUPPLIER_PRICE, spark, folder, vault, load_ts)


def described_entities(
    spark: SparkSession,
    folder: str,
    vault: Vault | None = None,
    spec_file: str | None = None,
) -> DataFrame:
    """Build entities from a JSON spec file, or from the specs table if no file is given.

    Adding a hub, link or satellite this way needs no code. Invalid specs are logged and skipped;
    the result has the hashes of every row stored for the valid ones.
    """
    vault = vault or Vault.scratch(spark)
    sources = read_folder(spark, folder, shop.SOURCES)
    if spec_file:
        specs = specs_from_json(spec_file)
    else:
        specs = specs_from_table(read_table(spark, folder, shop.ENTITY_SPECS))
    entities = resolve_specs(specs, sources).entities
    if not entities:
        schema = "entity string, hash_key string, hashdiff string, record_source string"
        return create_local_frame(spark, [], schema)
    runs.run(vault, entities, sources)
    return union_identities(vault.read_all(entities), "record_source")


def extended_vault(
    spark: SparkSession,
    folder: str,
    vault: Vault | None = None,
    load_ts: datetime = datetime(2025, 1, 2),
) -> DataFrame:
    """Add the entities in ``shop_additions.json``, and return the hashes of every stored row.

    The new satellites take their keys from existing hubs, which are not modified. Without a vault,
    the customer, store and supplier hubs are built first.
    """
    hubs = [shop.HUB_CUSTOMER, shop.HUB_STORE, shop.HUB_SUPPLIER]
    vault = vault or build_vault(spark, folder, hubs, load_ts=shop.LOAD_TIMES[-1])
    with resources.as_file(
        resources.files("strongroom.plans") / "shop_additions.json"
    ) as spec_path:
        runs.extend(
            vault, str(spec_path), read_folder(spark, folder, shop.SOURCES), load_ts
        )
    return union_identities(vault.read_all(), "load_ts", "record_source")


def next_release(
    spark: SparkSession,
    folder: str,
    vault: Vault | None = None,
    now: datetime = datetime(2025, 1, 1, 1),
) -> DataFrame:
    """Deploy the shop's next release, and report each entity's ``action`` and resulting state.

    Only new and redefined entities are loaded. Without a vault, the current release is built first.
    """
    vault = vault or build_vault(
        spark, folder, shop.ENTITIES, load_ts=shop.LOAD_TIMES[-1]
    )
    actions = runs.deploy(
        vault, shop.NEXT_RELEASE, read_folder(spark, folder, shop.SOURCES), now
    )
    return build_deployment_report(vault, actions)


def proposed_vault(
    spark: SparkSession, folder: str, vault: Vault | None = None
) -> DataFrame:
    """Profile the sources, then build and test the inferred vault; no model is used.

    Returns one row per entity with its row count, number of ``tests``, names of ``failed_tests``
    and JSON spec in ``description``. The ``scan`` command prints all specs as one editable file.
    """
    vault = vault or Vault.scratch(spark)
    sources = read_folder(spark, folder, shop.SOURCES)
    proposal = propose_vault(sources)
    entities = resolve_specs(specs_from_document(proposal), sources).entities
    runs.deploy(vault, entities, sources)
    results_df = declared_tests(vault, entities).unionByName(
        integrity_tests(vault, entities)
    )
    failed_tests = F.sort_array(
        F.collect_list(F.expr("if(status = 'PASS', NULL, test_name)"))
    )
    summary_df = results_df.groupBy("entity").agg(
        F.count("*").alias("tests"),
        F.array_join(failed_tests, ",").alias("failed_tests"),
    )
    rows = [
        (e["name"], e["meta"]["dv_type"], json.dumps(e)) for e in proposal["entities"]
    ]
    specs_df = create_local_frame(
        spark, rows, "entity string, kind string, description string"
    )
    return specs_df.join(catalog.get_row_counts(vault, entities), "entity").join(
        summary_df, "entity"
    )


def insert_only_backfill(
    spark: SparkSession,
    folder: str,
    vault: Vault | None = None,
    load_times: Sequence[datetime] = shop.LOAD_TIMES,
) -> DataFrame:
    """Backfill the vault incrementally, and return every row's hashes and load timestamp.

    Each load reads only data that landed since the previous one, and appends only new rows.
    Unlike a full refresh, this preserves when each row was first seen.
    """
    vault = vault or Vault.scratch(spark)
    sources = read_folder(spark, folder, shop.SOURCES)
    for load_ts, batch_sources in runs.split_backfill_loads(
        sources, load_times
    ).items():
        vault.append(shop.ENTITIES, batch_sources, load_ts)
    return union_identities(vault.read_all(shop.ENTITIES), "load_ts")


def withdrawn_orders(
    spark: SparkSession,
    folder: str,
    vault: Vault | None = None,
    since: datetime = datetime(2024, 6, 17),
    before: datetime = datetime(2024, 7, 3),
    load_times: Sequence[datetime] = shop.LOAD_TIMES,
) -> DataFrame:
    """Roll back orders that landed in a time range; return rows deleted or given a later load time.

    Rows that also landed outside the range are retained. Without a vault, the five order entities
    are first loaded incrementally.
    """
    entities = shop.ORDER_ENTITIES
    sources = read_folder(spark, folder, [shop.ORDERS])
    if not vault:
        vault = Vault.scratch(spark)
        for load_ts, batch_sources in runs.split_backfill_loads(
            sources, load_times
        ).items():
            vault.append(entities, batch_sources, load_ts)
    return removals.roll_back_landings(
        vault, entities, sources, since, before, load_times
    )


def erased_customers(
    spark: SparkSession, folder: str, vault: Vault | None = None
) -> DataFrame:
    """Erase customers whose latest change is a delete, reload, and return all stored hashes.

    Their details are purged from the current and legacy satellites and excluded from reloads, even
    though the sources still contain them. Hub and link rows are retained. Without a vault, these
    four entities are built first.
    """
    entities = [
        shop.LINK_ORDER_CUSTOMER,
        *shop.CUSTOMER_ENTITIES,
        shop.LEGACY_SATELLITE,
    ]
    vault = vault or build_vault(spark, folder, entities)
    changes = read_table(spark, folder, shop.CUSTOMER_CHANGES)
    latest_df = changes.groupBy("customer_id").agg(
        F.max_by("op", "change_id").alias("op")
    )
    removals.erase(
        vault,
        latest_df.filter(F.col("op") == deliveries.DELETE_OP).select("customer_id"),
    )
    return union_identities(
        build_vault(spark, folder, entities, vault).read_all(entities)
    )


def staged_orders(
    spark: SparkSession, folder: str, algorithm: str = DEFAULT_ALGORITHM
) -> DataFrame:
    """Register the order source, with all its hash columns, as the staging view ``stg_orders``.

    Analysts can join it to any order entity without reimplementing the hashing rules.
    """
    orders = read_table(spark, folder, shop.ORDERS)
    return staging.stage(orders, shop.ORDER_ENTITIES, "stg_orders", algorithm)


def quarantine_null_keys(
    spark: SparkSession, folder: str, vault: Vault | None = None
) -> DataFrame:
    """Quarantine the order rows that each entity rejects for a null business key.

    A row is stored once for each ``entity`` that rejects it, with its ``missing_keys``, so that
    source owners can see which records were never loaded.
    """
    tables = (vault or Vault.scratch(spark)).tables
    orders = read_table(spark, folder, shop.ORDERS)
    tables.replace(
        NULL_KEY_QUARANTINE, staging.null_key_rows(orders, shop.ORDER_ENTITIES)
    )
    return tables.read(NULL_KEY_QUARANTINE)


def stored_entities(
    spark: SparkSession, folder: str, vault: Vault | None = None, pattern: str = "%"
) -> DataFrame:
    """List the entities of the given or a newly built vault, with last refresh and row count."""
    entities_df = catalog.list_entities(
        vault or build_vault(spark, folder, shop.ENTITIES), pattern
    )
    return entities_df.drop("algorithm", "description")


def data_dictionary(
    spark: SparkSession, folder: str, vault: Vault | None = None
) -> DataFrame:
    """List the columns of the given or a newly built vault, with lineage and documentation."""
    return catalog.build_data_dictionary(
        vault or build_vault(spark, folder, shop.DOCUMENTED_ENTITIES)
    )


def preview_rows(
    spark: SparkSession, folder: str, vault: Vault | None = None
) -> DataFrame:
    """Return ten sample rows each from a hub, a satellite and a link."""
    entities = [shop.HUB_CUSTOMER, shop.SAT_CUSTOMER_DETAILS, shop.LINK_ORDER_CUSTOMER]
    return catalog.preview(vault or build_vault(spark, folder, entities), entities)


def rekey_to_sha256(
    spark: SparkSession, folder: str, vault: Vault | None = None
) -> DataFrame:
    """Rehash the given or a newly built vault into a SHA-256 copy; return the old-to-new mapping.

    Rehashing does not read the sources. Downstream systems can use the mapping to migrate any
    old hashes they have stored.
    """
    target = Vault.scratch(spark, algorithm="SHA256")
    return maintenance.rekey(vault or build_vault(spark, folder, shop.ENTITIES), target)


def ingest_order_feed(
    spark: SparkSession, folder: str, vault: Vault | None = None
) -> DataFrame:
    """Store the valid order file lines, quarantine the invalid ones, and return all parsed lines.

    Each line's ``status`` is ``ok``, ``header``, ``bad_field_count`` or ``bad_value``. A malformed
    line never blocks the rest of its file.
    """
    lines = read_table(spark, folder, shop.ORDER_FEED)
    parsed_df = deliveries.ingest_feed(vault or Vault.scratch(spark), lines)
    return parsed_df.select("line_id", "file_name", "status", *ORDER_LINE.names)


def load_order_feed(
    spark: SparkSession, folder: str, vault: Vault | None = None
) -> DataFrame:
    """Append new rows from the order files to the order entities, and count the rows added.

    Files may overlap each other and the order source. Without a vault, the five order entities are
    first built from that source and bucketed, so that the append writes only the files' rows.
    """
    vault = vault or build_vault(spark, folder, shop.ORDER_ENTITIES, for_appends=True)
    before_dfs = vault.read_by_name(shop.ORDER_ENTITIES)
    deliveries.load_feed(vault, read_table(spark, folder, shop.ORDER_FEED))
    after_dfs = vault.read_by_name(shop.ORDER_ENTITIES)
    counts_df = count_table("entity", rows_before=before_dfs, rows_after=after_dfs)
    return counts_df.selectExpr(
        "entity", "rows_before", "rows_after - rows_before AS rows_added"
    )


def merge_customer_changes(
    spark: SparkSession, folder: str, vault: Vault | None = None
) -> DataFrame:
    """Apply the customer CDC log to the source copy, hub and satellite; return the satellite.

    A customer's latest change replaces all their versions, and a delete removes them from both the
    hub and the satellite. Without a vault, both are first built from the customer source.
    """
    vault = vault or build_vault(spark, folder, shop.CUSTOMER_ENTITIES)
    sources = read_folder(spark, folder, [shop.CUSTOMERS, shop.CUSTOMER_CHANGES])
    deliveries.copy_source(
        vault, shop.CUSTOMERS, sources[shop.CUSTOMERS], "customer_id"
    )
    changes = sources[shop.CUSTOMER_CHANGES]
    deliveries.merge_changes(vault, shop.CUSTOMER_ENTITIES, changes, "customer_id")
    return vault.read(shop.SAT_CUSTOMER_DETAILS).drop("load_ts")


def older_setup(
    spark: SparkSession, folder: str, vault: Vault | None = None
) -> DataFrame:
    """Inspect the legacy customer source, create its hub and satellite, and count rows in each."""
    sources = read_folder(spark, folder, [shop.LEGACY_CUSTOMERS])
    entities = [shop.LEGACY_HUB, shop.LEGACY_SATELLITE]
    return direct.set_up(vault or Vault.scratch(spark), entities, sources)


def older_hub(
    spark: SparkSession,
    folder: str,
    vault: Vault | None = None,
    load_ts: datetime | None = None,
) -> DataFrame:
    """Load the legacy customer hub, with two timestamp columns and a qualified record source."""
    return _load_entity(shop.LEGACY_HUB, spark, folder, vault, load_ts)


def older_email_satellite(
    spark: SparkSession,
    folder: str,
    vault: Vault | None = None,
    load_ts: datetime | None = None,
) -> DataFrame:
    """Load the legacy satellite from the legacy customers, with creation date in the payload."""
    return _load_entity(shop.LEGACY_SATELLITE, spark, folder, vault, load_ts)


def older_satellite(
    spark: SparkSession,
    folder: str,
    vault: Vault | None = None,
    load_ts: datetime | None = None,
) -> DataFrame:
    """Recreate the legacy customer satellite from the current source, and log its creation."""
    vault = vault or Vault.scratch(spark)
    sources = read_folder(spark, folder, [shop.CUSTOMERS])
    direct.create(vault, shop.OLDER_SATELLITE, sources, load_ts)
    return vault.read(shop.OLDER_SATELLITE)


def older_tables_summary(
    spark: SparkSession, folder: str, vault: Vault | None = None
) -> DataFrame:
    """Return the row counts of the legacy hub and satellite."""
    entities = [shop.OLDER_HUB, shop.OLDER_SATELLITE]
    return direct.summarize_tables(
        vault or build_vault(spark, folder, entities), entities
    )


def older_tables_listing(
    spark: SparkSession, folder: str, vault: Vault | None = None
) -> DataFrame:
    """Return the legacy hub's keys and its satellite's payload for manual verification."""
    hub, satellite = entities = [shop.OLDER_HUB, shop.OLDER_SATELLITE]
    combined_df = direct.verify(vault or build_vault(spark, folder, entities), entities)
    record_source = F.when(
        F.col("table_name") != satellite.name, F.col(hub.source_column)
    )
    return combined_df.withColumn(hub.source_column, record_source).select(
        "table_name",
        hub.hash_key,
        HASHDIFF,
        *hub.keys,
        hub.source_column,
        *shop.CUSTOMER_DETAILS,
    )


def migrate_older_satellite(
    spark: SparkSession, folder: str, vault: Vault | None = None
) -> DataFrame:
    """Migrate the stored legacy customer satellite to the current schema and hashdiff.

    The creation date is no longer in the payload, so versions that differed only by it are merged;
    ``old_rows`` is the number of legacy rows merged into each new row.
    """
    legacy = shop.LEGACY_SATELLITE
    target = shop.SAT_CUSTOMER_DETAILS
    vault = vault or build_vault(spark, folder, [legacy])
    migrated_df = maintenance.migrate_satellite(
        vault, legacy, target, shop.LEGACY_RENAMES
    )
    return migrated_df.select(
        *target.identity, *target.payload, "old_rows", target.source_column
    )


def split_customer_satellite(
    spark: SparkSession, folder: str, vault: Vault | None = None
) -> DataFrame:
    """Split the stored customer satellite into separate contact and location satellites."""
    original = shop.SAT_CUSTOMER_DETAILS
    targets = [shop.SAT_CUSTOMER_CONTACT, shop.SAT_CUSTOMER_PLACE]
    vault = vault or build_vault(spark, folder, [original])
    migrated_dfs = vault.each(
        lambda target: maintenance.migrate_satellite(vault, original, target), targets
    )
    return union_identities(dict(zip(targets, migrated_dfs)), "old_rows")

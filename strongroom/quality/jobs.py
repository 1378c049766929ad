"""Data quality tests, audits and profiling jobs for a folder of the shop's source tables.

Jobs that inspect stored tables accept a ``vault`` and build a new one if it is omitted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strongroom.functions.hashing import DEFAULT_ALGORITHM
from strongroom.operators.entity_rows import build_rows
from strongroom.operators.frames import union_all
from strongroom.plans import shop
from strongroom.quality import audits, checks, estimates, modelling, profiles
from strongroom.sources.tables import business_keys, read_folder, read_table
from strongroom.vault.runs import build_vault
from strongroom.vault.store import Vault

ID_COLUMNS = {
    shop.CUSTOMERS: ["customer_id"],
    shop.LEGACY_CUSTOMERS: ["customer_id"],
    shop.ORDERS: ["customer_id", "order_id", "product_id"],
    shop.PRODUCTS: ["product_id", "supplier_id"],
}


def vault_not_null(
    spark: SparkSession, folder: str, vault: Vault | None = None
) -> DataFrame:
    """Run the declared not-null tests on the stored hubs and links.

    Returns one row per test with its ``failures`` and ``status``. Failed tests do not raise;
    the ``test`` command reports them through its exit code.
    """
    tested_entities = [entity for entity in shop.ENTITIES if entity.not_null]
    return checks.declared_tests(
        vault or build_vault(spark, folder, tested_entities), tested_entities
    )


def vault_strict_tests(
    spark: SparkSession, folder: str, vault: Vault | None = None
) -> DataFrame:
    """Run all shop tests plus two stricter ones, regardless of how the vault was loaded.

    Tests on missing tables report ``ERROR``. If no vault is given, a partial one is built from
    the customer hub, the order-customer link and the order details satellite.
    """
    initial_entities = [
        shop.SAT_ORDER_DETAILS,
        shop.LINK_ORDER_CUSTOMER,
        shop.HUB_CUSTOMER,
    ]
    vault = vault or build_vault(spark, folder, initial_entities)
    return checks.declared_tests(vault, shop.STRICTLY_TESTED_ENTITIES)


def vault_integrity(
    spark: SparkSession, folder: str, vault: Vault | None = None
) -> DataFrame:
    """Check stored tables for key uniqueness, hash correctness and referential integrity."""
    return checks.integrity_tests(
        vault or build_vault(spark, folder, shop.ENTITIES), shop.ENTITIES
    )


def source_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Run a not-null test on every business key in the sources.

    Loads drop rows with null keys, so they are counted here but not by the vault tests.
    Use :func:`strongroom.quality.checks.failing_rows` to retrieve the rows that fail a test.
    """
    return checks.source_key_tests(
        read_folder(spark, folder, shop.SOURCES), shop.ENTITIES
    )


def reconciliation(
    spark: SparkSession, folder: str, vault: Vault | None = None
) -> DataFrame:
    """Reconcile each entity's source row count with its stored, dropped and deduplicated rows.

    An entity that is not ``balanced`` has missing or duplicate rows, or lags behind its source.
    """
    sources = read_folder(spark, folder, shop.SOURCES)
    return audits.reconcile_row_counts(
        vault or build_vault(spark, folder, shop.ENTITIES), shop.ENTITIES, sources
    )


def daily_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily row count growth for each entity.

    Rows are counted on the day they first landed. Use this for capacity planning and to detect
    missing deliveries.
    """
    return audits.compute_daily_growth(
        shop.ENTITIES, read_folder(spark, folder, shop.SOURCES)
    )


def link_orphans(
    spark: SparkSession, folder: str, vault: Vault | None = None
) -> DataFrame:
    """Find customer and product keys that are referenced by links but missing from hubs.

    An inner join from link to hub would silently drop their ``link_rows``. If no vault is given,
    the two hubs are built first and the links are derived from the order source.
    """
    links = [shop.LINK_ORDER_CUSTOMER, shop.LINK_ORDER_PRODUCT]
    hubs = [shop.HUB_CUSTOMER, shop.HUB_PRODUCT]
    if vault:
        return audits.find_link_orphans(vault, hubs, vault.read_all(links))
    sources = read_folder(spark, folder, [shop.ORDERS])
    link_dfs = {link: build_rows(link, sources) for link in links}
    return audits.find_link_orphans(build_vault(spark, folder, hubs), hubs, link_dfs)


def customer_collisions(
    spark: SparkSession, folder: str, algorithm: str = DEFAULT_ALGORITHM
) -> DataFrame:
    """Find distinct customer versions that the satellite merges because their hashdiffs collide.

    The ``cause`` is ``null_or_empty``, which is mostly harmless, or a ``separator`` within a value.
    """
    customers_df = read_table(spark, folder, shop.CUSTOMERS)
    return audits.find_hashdiff_collisions(
        customers_df, shop.SAT_CUSTOMER_DETAILS, algorithm
    )


def store_key_variants(
    spark: SparkSession, folder: str, algorithm: str = DEFAULT_ALGORITHM
) -> DataFrame:
    """Map store keys that differ only in case or padding to their most frequent variant.

    The hub treats each variant as a separate store; reports can group by ``master_key``.
    """
    return audits.find_key_variants(
        read_table(spark, folder, shop.ORDERS), shop.HUB_STORE, algorithm
    )


def customer_source_comparison(
    spark: SparkSession, folder: str, algorithm: str = DEFAULT_ALGORITHM
) -> DataFrame:
    """Check, per customer, whether the legacy source can be retired without losing a version.

    The ``status`` is ``covered`` or ``only_current`` if it can, otherwise ``differs`` or
    ``only_legacy``.
    """
    legacy_df, current_df = read_folder(
        spark, folder, [shop.LEGACY_CUSTOMERS, shop.CUSTOMERS]
    ).values()
    legacy_df = legacy_df.withColumnsRenamed(shop.LEGACY_RENAMES)
    return audits.compare_sources(
        legacy_df, current_df, shop.SAT_CUSTOMER_DETAILS, algorithm
    )


def resent_order_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate order files resent under a different name, which inflate line counts."""
    return audits.find_duplicate_files(read_table(spark, folder, shop.ORDER_FEED))


def source_description(spark: SparkSession, folder: str) -> DataFrame:
    """Return the columns, data types and row counts of the three sources.

    A column flagged ``reserved`` has the same name as a computed column, so loads would reject it.
    """
    return profiles.describe_sources(read_folder(spark, folder, shop.SOURCES))


def source_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the null count, distinct count and uniqueness of every source column."""
    return profiles.profile_columns(read_folder(spark, folder, shop.SOURCES))


def estimated_entity_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each entity's row count without building it."""
    return estimates.estimate_entity_sizes(
        shop.ENTITIES, read_folder(spark, folder, shop.SOURCES)
    )


def estimated_id_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate ID overlap between sources to identify candidate hubs and links."""
    return estimates.estimate_key_overlap(
        read_folder(spark, folder, ID_COLUMNS), ID_COLUMNS
    )


def dominant_order_keys(
    spark: SparkSession, folder: str, algorithm: str = DEFAULT_ALGORITHM
) -> DataFrame:
    """Find customer, product and store keys that appear in at least 1% of order rows.

    These are often placeholders, such as a guest account, and they skew joins on their column.
    """
    orders_df = read_table(spark, folder, shop.ORDERS)
    key_columns = ["customer_id", "product_id", "store_key"]
    return estimates.find_frequent_keys(orders_df, key_columns, algorithm=algorithm)


def store_landing_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate order landing delays per store, which set a lower bound on a useful target lag."""
    return estimates.estimate_landing_delays(read_table(spark, folder, shop.ORDERS))


def payload_placement(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the business key each descriptive column depends on, to guide satellite design."""
    return union_all(
        modelling.analyze_payload_placement(
            df, business_keys(shop.ENTITIES, table)
        ).selectExpr(f"'{table}' AS table_name", "*")
        for table, df in read_folder(spark, folder, shop.SOURCES).items()
    )


def satellite_change_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how often each customer, order and product payload column changes."""
    satellites = [
        shop.SAT_CUSTOMER_DETAILS,
        shop.SAT_ORDER_DETAILS,
        shop.SAT_PRODUCT_DETAILS,
    ]
    return modelling.compute_change_rates(
        satellites, read_folder(spark, folder, shop.SOURCES)
    )


def link_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cardinality of the order-customer, order-product and product-supplier links."""
    links = [
        shop.LINK_ORDER_CUSTOMER,
        shop.LINK_ORDER_PRODUCT,
        shop.LINK_PRODUCT_SUPPLIER,
    ]
    sources = read_folder(spark, folder, [shop.ORDERS, shop.PRODUCTS])
    return modelling.compute_link_cardinality(links, sources)

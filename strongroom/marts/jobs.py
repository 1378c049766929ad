"""Jobs that build the shop's query helpers and reports from a folder of source tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from strongroom.functions.hashing import DEFAULT_ALGORITHM
from strongroom.marts import point_in_time, revenue, star
from strongroom.marts.bridge import build_bridge, update_bridge
from strongroom.plans import shop
from strongroom.sources.tables import read_folder, read_table
from strongroom.vault.runs import build_vault, split_backfill_loads
from strongroom.vault.store import Vault

PIT_CUSTOMER = "PIT_CUSTOMER"
BRIDGE_ORDER = "BRIDGE_ORDER"
INCREMENTAL_BRIDGE = "BRIDGE_ORDER_INCREMENTAL"
DIM_CUSTOMER = "DIM_CUSTOMER"
FACT_ORDER = "FACT_ORDER"

ORDER_LINKS = (shop.LINK_ORDER_CUSTOMER, shop.LINK_ORDER_PRODUCT)


def current_customers(
    spark: SparkSession, folder: str, algorithm: str = DEFAULT_ALGORITHM
) -> DataFrame:
    """Return the latest details for each customer.

    All attributes come from the most recently landed version; nulls are not filled from older
    versions.
    """
    customers = read_table(spark, folder, shop.CUSTOMERS)
    return point_in_time.get_current_rows(
        customers, shop.SAT_CUSTOMER_DETAILS, algorithm
    )


def customer_snapshots(
    spark: SparkSession,
    folder: str,
    vault: Vault | None = None,
    snapshots: Sequence[date] = shop.SNAPSHOTS,
) -> DataFrame:
    """Write the point-in-time table that references each customer's satellite row per snapshot.

    Month-end reports can then equi-join to the satellite on hash key and hashdiff instead of
    scanning each customer's history.
    """
    vault = vault or Vault.scratch(spark)
    customers = read_table(spark, folder, shop.CUSTOMERS)
    satellite = shop.SAT_CUSTOMER_DETAILS
    pit_df = point_in_time.build_snapshots(
        customers, satellite, snapshots, vault.algorithm
    )
    vault.tables.replace(PIT_CUSTOMER, pit_df)
    return vault.tables.read(PIT_CUSTOMER)


def order_bridge(
    spark: SparkSession, folder: str, vault: Vault | None = None
) -> DataFrame:
    """Write the bridge table from each order to its customers and products.

    If no vault is given, the order hub and both links are built first.
    """
    vault = vault or build_vault(spark, folder, [*ORDER_LINKS, shop.HUB_ORDER])
    vault.tables.replace(BRIDGE_ORDER, build_bridge(vault, shop.HUB_ORDER, ORDER_LINKS))
    return vault.tables.read(BRIDGE_ORDER)


def order_bridge_backfill(
    spark: SparkSession,
    folder: str,
    vault: Vault | None = None,
    load_times: Sequence[datetime] = shop.LOAD_TIMES,
) -> DataFrame:
    """Load the order hub and links incrementally, updating the bridge table after each load."""
    vault = vault or Vault.scratch(spark)
    sources = read_folder(spark, folder, [shop.ORDERS])
    for load_ts, load in split_backfill_loads(sources, load_times).items():
        vault.append([*ORDER_LINKS, shop.HUB_ORDER], load, load_ts)
        update_bridge(vault, INCREMENTAL_BRIDGE, shop.HUB_ORDER, ORDER_LINKS, load_ts)
    return vault.tables.read(INCREMENTAL_BRIDGE)


def customers_as_of_orders(
    spark: SparkSession, folder: str, algorithm: str = DEFAULT_ALGORITHM
) -> DataFrame:
    """Join each order-customer link to the customer version in effect when the link first landed.

    The result reflects the data available at that time. If no customer record had landed yet,
    ``hashdiff`` is null.
    """
    orders, customers = read_folder(
        spark, folder, [shop.ORDERS, shop.CUSTOMERS]
    ).values()
    return point_in_time.join_satellite_as_of_link(
        orders,
        shop.LINK_ORDER_CUSTOMER,
        customers,
        shop.SAT_CUSTOMER_DETAILS,
        algorithm,
    )


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate orders, customers and revenue by month, customer country and order state.

    Every order line repeats the order total, so summing the source would overstate revenue. Each
    order is counted once, using its latest values and its customer's latest country.
    """
    orders, customers = read_folder(
        spark, folder, [shop.ORDERS, shop.CUSTOMERS]
    ).values()
    return revenue.revenue_by_country_month(orders, customers)


def order_star(
    spark: SparkSession, folder: str, vault: Vault | None = None
) -> DataFrame:
    """Write the SCD Type 2 customer dimension and the order fact table, and return the facts."""
    vault = vault or Vault.scratch(spark)
    tables, algorithm = vault.tables, vault.algorithm
    orders, customers = read_folder(
        spark, folder, [shop.ORDERS, shop.CUSTOMERS]
    ).values()
    dimension = star.build_dimension(customers, shop.SAT_CUSTOMER_DETAILS, algorithm)
    tables.replace(DIM_CUSTOMER, dimension)
    tables.replace(
        FACT_ORDER, star.build_order_facts(orders, tables.read(DIM_CUSTOMER), algorithm)
    )
    return tables.read(FACT_ORDER)

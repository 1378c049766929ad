"""Jobs that build the shop's history tables from a folder of source tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from strongroom.functions.hashing import DEFAULT_ALGORITHM
from strongroom.history import loads, timelines
from strongroom.plans import shop
from strongroom.sources.tables import (
    filter_by_landing_time,
    build_load_windows,
    read_table,
)
from strongroom.vault.store import Vault

ORDER_VERSIONS = "SAT_ORDER_VERSIONS"
CUSTOMER_TIMELINE = "SAT_CUSTOMER_TIMELINE"


def customer_history(
    spark: SparkSession, folder: str, algorithm: str = DEFAULT_ALGORITHM
) -> DataFrame:
    """Build SCD Type 2 customer history, including reversions to earlier values.

    The standard satellite cannot show where a customer lived on a given date, or that they moved
    back. Here each ``version`` is valid until the next one lands; ``is_current`` flags the latest.
    """
    customers = read_table(spark, folder, shop.CUSTOMERS)
    history = timelines.satellite_history(
        customers, shop.SAT_CUSTOMER_DETAILS, algorithm
    )
    return history.drop("customer_id")


def order_customer_periods(
    spark: SparkSession, folder: str, algorithm: str = DEFAULT_ALGORITHM
) -> DataFrame:
    """Build effectivity periods for the order-customer link.

    The link retains every customer an order has ever had. These periods identify the effective
    one, so a reassigned order is not double-counted.
    """
    orders = read_table(spark, folder, shop.ORDERS)
    return timelines.link_effectivity(
        orders, shop.LINK_ORDER_CUSTOMER, "order_id", algorithm
    )


def product_supplier_periods(
    spark: SparkSession, folder: str, algorithm: str = DEFAULT_ALGORITHM
) -> DataFrame:
    """Build effectivity periods for the product-supplier link, allowing concurrent suppliers."""
    products = read_table(spark, folder, shop.PRODUCTS)
    link = shop.LINK_PRODUCT_SUPPLIER
    return timelines.multi_active_effectivity(products, link, "product_id", algorithm)


def product_offers(
    spark: SparkSession, folder: str, algorithm: str = DEFAULT_ALGORITHM
) -> DataFrame:
    """Build the multi-active history of each product's suppliers and prices."""
    products = read_table(spark, folder, shop.PRODUCTS)
    return timelines.multi_active_history(products, shop.SAT_PRODUCT_OFFERS, algorithm)


def order_versions(
    spark: SparkSession,
    folder: str,
    vault: Vault | None = None,
    cuts: Sequence[datetime] = shop.LOAD_TIMES[:-1],
) -> DataFrame:
    """Backfill order versions batch by batch, including reversions to earlier states.

    An order that is paid, put on hold and paid again has three numbered versions. Each batch
    appends to the stored versions without modifying them.
    """
    vault = vault or Vault.scratch(spark)
    orders = read_table(spark, folder, shop.ORDERS)
    for window in build_load_windows(cuts):
        batch = filter_by_landing_time(orders, *window)
        loads.append_versions(vault, ORDER_VERSIONS, shop.SAT_ORDER_DETAILS, batch)
    return vault.tables.read(ORDER_VERSIONS).drop("order_id")


def customer_timeline(
    spark: SparkSession,
    folder: str,
    vault: Vault | None = None,
    cuts: Sequence[datetime] = shop.CHANGE_LOAD_TIMES[:-1],
) -> DataFrame:
    """Backfill the customer timeline from the CDC log, in landing order.

    Each change that modified or deleted a customer produces a row, valid until that customer's
    next change. Changes can arrive weeks late, in which case the adjacent rows are corrected.
    """
    vault = vault or Vault.scratch(spark)
    changes = read_table(spark, folder, shop.CUSTOMER_CHANGES)
    for window in build_load_windows(cuts):
        batch = filter_by_landing_time(changes, *window)
        loads.apply_changes(vault, CUSTOMER_TIMELINE, shop.SAT_CUSTOMER_DETAILS, batch)
    return vault.tables.read(CUSTOMER_TIMELINE).drop("customer_id")

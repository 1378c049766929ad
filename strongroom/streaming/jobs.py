"""Streaming jobs for the shop. Each processes all available data in a source folder, then stops.

Rerunning a job with the same ``vault`` resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strongroom.plans import shop
from strongroom.plans.entities import Entity
from strongroom.sources.streams import read_stream
from strongroom.streaming import loads, monitors
from strongroom.streaming.batches import run_to_end
from strongroom.vault.store import Vault

CURRENT_CUSTOMERS = "CURRENT_CUSTOMERS"
LANDING_MONITOR = "LANDING_MONITOR"
LINKS_WITHOUT_HUB = "LINKS_WITHOUT_HUB"


def _stream_entity(
    entity: Entity, spark: SparkSession, folder: str, vault: Vault | None
) -> DataFrame:
    vault = vault or Vault.scratch(spark)
    run_to_end(
        loads.entity_writer(vault, [entity], read_stream(spark, folder, entity.source))
    )
    return vault.read(entity)


def hub_customer(
    spark: SparkSession, folder: str, vault: Vault | None = None
) -> DataFrame:
    """Incrementally load the customer hub.

    Each micro-batch appends the ids not yet in the hub, using the batch time as the load timestamp.
    """
    return _stream_entity(shop.HUB_CUSTOMER, spark, folder, vault)


def sat_customer_details(
    spark: SparkSession, folder: str, vault: Vault | None = None
) -> DataFrame:
    """Incrementally load the customer satellite, appending each new version once."""
    return _stream_entity(shop.SAT_CUSTOMER_DETAILS, spark, folder, vault)


def order_feed_tallies(
    spark: SparkSession, folder: str, vault: Vault | None = None
) -> DataFrame:
    """Ingest order files as they arrive and return the line counts per file."""
    vault = vault or Vault.scratch(spark)
    run_to_end(
        loads.order_feed_writer(vault, read_stream(spark, folder, shop.ORDER_FEED))
    )
    return loads.read_tallies(vault)


def current_customers(
    spark: SparkSession, folder: str, vault: Vault | None = None
) -> DataFrame:
    """Maintain the latest record per customer from a CDC log with deletes and late arrivals."""
    vault = vault or Vault.scratch(spark)
    changes = read_stream(spark, folder, shop.CUSTOMER_CHANGES)
    satellite = shop.SAT_CUSTOMER_DETAILS
    run_to_end(loads.current_rows_writer(vault, CURRENT_CUSTOMERS, satellite, changes))
    return vault.tables.read(CURRENT_CUSTOMERS)


def landing_monitor(
    spark: SparkSession, folder: str, vault: Vault | None = None
) -> DataFrame:
    """Monitor the order stream for volume, null keys and late rows in six-hour windows.

    A row is late if it landed more than a week after its order date. Windows never expire, so
    late-arriving files still update the totals.
    """
    vault = vault or Vault.scratch(spark)
    orders = read_stream(spark, folder, shop.ORDERS)
    keys = shop.LINK_ORDER_LINE.keys
    run_to_end(monitors.landing_monitor_writer(vault, LANDING_MONITOR, orders, keys))
    return vault.tables.read(LANDING_MONITOR)


def links_without_hub(
    spark: SparkSession, folder: str, vault: Vault | None = None
) -> DataFrame:
    """Flag orders whose customer record had not landed within a day of the order.

    The ``status`` is ``missing`` until the customer lands, and then ``late``. The flag is removed
    if the customer turns out to have landed on time.
    """
    vault = vault or Vault.scratch(spark)
    writer = monitors.late_hub_writer(
        vault,
        LINKS_WITHOUT_HUB,
        shop.LINK_ORDER_CUSTOMER,
        read_stream(spark, folder, shop.ORDERS),
        shop.HUB_CUSTOMER,
        read_stream(spark, folder, shop.CUSTOMERS),
    )
    run_to_end(writer)
    return vault.tables.read(LINKS_WITHOUT_HUB)

"""Order reports that deduplicate line items and redelivered records to count each order once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_latest_orders(orders: DataFrame, measures: Sequence[Column] = ()) -> DataFrame:
    """Return each order with the values of its latest row and its latest non-null customer ID.

    ``measures`` are additional aggregates computed over all rows of the order.
    """
    latest = F.expr("max(struct(landed_at, total_price, order_date, order_state))")
    customer = F.expr(
        "max(struct(landed_at, customer_id)) FILTER (WHERE customer_id IS NOT NULL)"
    )
    return (
        orders.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            customer.customer_id.alias("customer_id"),
            latest.alias("_latest"),
            *measures,
        )
        .select("*", "_latest.*")
        .drop("_latest")
    )


def revenue_by_country_month(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate orders, distinct customers and revenue by month, country and order state.

    Unknown grouping values are reported as ``''``. Orders are pre-aggregated by customer before
    the country join, so even a guest account with a third of all orders has just one row per month
    and state, and a row count gives the distinct customer count.
    """
    customer_totals = (
        get_latest_orders(orders)
        .groupBy(
            "customer_id",
            F.expr("coalesce(date_format(order_date, 'yyyy-MM'), '') AS order_month"),
            F.expr("coalesce(order_state, '') AS order_state"),
        )
        .agg(F.count("*").alias("orders"), F.sum("total_price").alias("revenue"))
    )
    latest_countries = customers.groupBy("customer_id").agg(
        F.expr("max(struct(landed_at, country)).country AS country")
    )
    return (
        customer_totals.join(latest_countries, "customer_id", "left")
        .groupBy(
            "order_month", F.expr("coalesce(country, '') AS country"), "order_state"
        )
        .agg(
            F.sum("orders").alias("orders"),
            F.count("customer_id").alias("customers"),
            F.expr("cast(zeroifnull(sum(revenue)) AS decimal(22, 2)) AS revenue"),
        )
    )

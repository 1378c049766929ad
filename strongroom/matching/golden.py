"""Build one golden record per person by merging the accounts connected by the same-as link."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.sources.tables import LANDED_AT


def build_golden_records(
    customers: DataFrame, same_as: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Return each master customer with the latest value of each attribute across its accounts.

    Blank values are ignored, and ties on landing time go to the greatest value. An unlinked account
    is its own master. Accounts are aggregated to one row each before joining to the link.
    """
    latest_values = (
        F.expr(
            f"max(struct({LANDED_AT}, {name})) FILTER (WHERE trim({name}) != '') AS {name}"
        )
        for name in attributes
    )
    accounts = (
        customers.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(F.min("created_date").alias("created_date"), *latest_values)
    )
    return (
        accounts.join(
            same_as.select("customer_id", "master_customer_id"), "customer_id", "left"
        )
        .groupBy(
            F.coalesce("master_customer_id", "customer_id").alias("master_customer_id")
        )
        .agg(
            F.count("*").alias("accounts"),
            *(F.max(name)[name].alias(name) for name in attributes),
            F.min("created_date").alias("customer_since"),
        )
    )

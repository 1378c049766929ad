"""A star schema for reporting tools: an SCD Type 2 customer dimension and an order fact table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.functions.hashing import DEFAULT_ALGORITHM, hash_columns, zero_key
from strongroom.functions.text import normal_key
from strongroom.history.timelines import satellite_history
from strongroom.marts.revenue import get_latest_orders
from strongroom.operators.frames import union_all
from strongroom.operators.sequences import as_of_join
from strongroom.operators.skew import find_hot_keys
from strongroom.plans.entities import Entity
from strongroom.session import materialize
from strongroom.sources.tables import LANDED_AT

DIMENSION_KEY = "dimension_key"
MILESTONES = ("PLACED", "PAID", "SHIPPED", "DELIVERED", "RETURNED", "CANCELLED")


def build_dimension(
    source: DataFrame, satellite: Entity, algorithm: str = DEFAULT_ALGORITHM
) -> DataFrame:
    """Build an SCD Type 2 dimension with one row and surrogate ``dimension_key`` per version.

    Versions with a zero-length validity period are excluded. An unknown member row, with the
    all-zero key and null attributes, lets inner joins keep facts that have no matching version.
    """
    effective_versions = (
        satellite_history(source, satellite, algorithm)
        .filter("valid_to IS NULL OR valid_to > valid_from")
        .select(
            hash_columns([*satellite.keys, "version"], algorithm).alias(DIMENSION_KEY),
            *satellite.inputs,
            "valid_from",
            "valid_to",
            "is_current",
        )
    )
    unknown_member = source.sparkSession.range(1, numPartitions=1).select(
        zero_key(algorithm)
    )
    return union_all(
        [effective_versions, unknown_member.toDF(DIMENSION_KEY)], fill=True
    )


def build_order_facts(
    orders: DataFrame,
    customer_dim: DataFrame,
    algorithm: str = DEFAULT_ALGORITHM,
    milestones: Sequence[str] = MILESTONES,
) -> DataFrame:
    """Return each order's latest values and the time it first reached each normalized state.

    ``customer_key`` references the ``customer_dim`` row in effect when the order first landed, so
    historical revenue is not reattributed when a customer moves.
    """
    state = normal_key("order_state")
    times = {
        f"{name.lower()}_at": F.when(state == name, F.col(LANDED_AT))
        for name in milestones
    }
    times = {"first_landed_at": F.col(LANDED_AT), **times}
    earliest_times = [F.min(time).alias(name) for name, time in times.items()]
    facts = materialize(get_latest_orders(orders, earliest_times))
    versions = customer_dim.select("customer_id", "valid_from", DIMENSION_KEY).dropna()
    hot_keys = find_hot_keys(
        facts.select("customer_id").union(versions.select("customer_id")), "customer_id"
    )
    with_customer = facts.filter("customer_id IS NOT NULL")
    joined = as_of_join(
        with_customer,
        versions,
        "customer_id",
        "first_landed_at",
        ["valid_from"],
        hot_keys,
    )
    return union_all([joined, facts.filter("customer_id IS NULL")], fill=True).select(
        "order_id",
        "customer_id",
        F.coalesce(DIMENSION_KEY, zero_key(algorithm)).alias("customer_key"),
        "order_date",
        "total_price",
        "order_state",
        *times,
    )

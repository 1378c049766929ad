"""Build same-as links that map each customer in a group of two or more to its smallest id."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strongroom import settings
from strongroom.functions.hashing import DEFAULT_ALGORITHM, hash_columns
from strongroom.functions.text import normalize_email
from strongroom.operators.components import connected_components
from strongroom.operators.skew import find_hot_keys, is_hot, salted_join
from strongroom.session import materialize

log = logging.getLogger(__name__)

MAX_CUSTOMERS_PER_ADDRESS = 20


def build_same_as_link(
    customers_df: DataFrame,
    algorithm: str = DEFAULT_ALGORITHM,
    max_customers: int = MAX_CUSTOMERS_PER_ADDRESS,
) -> DataFrame:
    """Link customers that share an email address, directly or transitively.

    Addresses used by more than ``max_customers`` customers are ignored as placeholders.
    """
    return _build_link_rows(
        connected_components(_build_email_edges(customers_df, max_customers)), algorithm
    )


def build_reviewed_same_as_link(
    scored_df: DataFrame, algorithm: str = DEFAULT_ALGORITHM
) -> DataFrame:
    """Link customers whose scored pairs match, directly or transitively.

    Review verdicts take precedence: a pair matches if all of its verdicts are positive, and the
    model's prediction is used only for unreviewed pairs. If a group contains a rejected pair, all
    of its predicted edges are dropped. A warning is logged if confirmed edges alone still connect
    the pair.
    """
    verdicts_df = scored_df.groupBy(
        F.least("customer_id_a", "customer_id_b").alias("a"),
        F.greatest("customer_id_a", "customer_id_b").alias("b"),
    ).agg(
        F.every("same_person").alias("verdict"), F.every("predicted").alias("predicted")
    )
    pairs_df = materialize(verdicts_df.filter("a != b"))
    edges_df = pairs_df.filter("coalesce(verdict, predicted)")
    rejected_df = pairs_df.filter("NOT verdict")
    components_df = connected_components(edges_df)
    conflicts_df = _find_groups_containing_pairs(rejected_df, components_df)
    if not conflicts_df.isEmpty():
        predicted_df = _with_group(
            edges_df.filter("verdict IS NULL"), "a", components_df
        )
        conflict_free_df = salted_join(
            predicted_df, conflicts_df, "group_a", "anti"
        ).drop("group_a")
        components_df = connected_components(
            edges_df.filter("verdict").unionByName(conflict_free_df)
        )
        if num_conflicts := _find_groups_containing_pairs(
            rejected_df, components_df
        ).count():
            log.warning(
                "the verdicts contradict each other in %d groups", num_conflicts
            )
    return _build_link_rows(components_df, algorithm)


def _with_group(
    pairs_df: DataFrame, endpoint: str, components_df: DataFrame
) -> DataFrame:
    return salted_join(
        pairs_df, components_df.toDF(endpoint, f"group_{endpoint}"), endpoint, "inner"
    )


def _find_groups_containing_pairs(
    pairs_df: DataFrame, components_df: DataFrame
) -> DataFrame:
    pair_groups_df = _with_group(
        _with_group(pairs_df, "a", components_df), "b", components_df
    )
    return materialize(
        pair_groups_df.filter("group_a = group_b").select("group_a").distinct()
    )


def _build_link_rows(components_df: DataFrame, algorithm: str) -> DataFrame:
    members_df = components_df.withColumnRenamed("node", "customer_id")
    groups_df = members_df.groupBy("component").agg(
        F.min("customer_id").alias("master_customer_id"),
        F.count("*").alias("group_size"),
    )
    joined_df = salted_join(members_df, groups_df, "component", "inner")
    return joined_df.select(
        hash_columns(["customer_id", "master_customer_id"], algorithm).alias(
            "hk_l_same_as"
        ),
        hash_columns(["customer_id"], algorithm).alias("hk_h_customer"),
        hash_columns(["master_customer_id"], algorithm).alias("hk_h_master"),
        "customer_id",
        "master_customer_id",
        "group_size",
    )


def _build_email_edges(customers_df: DataFrame, max_customers: int) -> DataFrame:
    """Connect each address's customers to the smallest id, giving n - 1 edges, not all pairs."""
    emails_df = customers_df.select(
        normalize_email("customer_email").alias("address"), "customer_id"
    )
    emails_df = materialize(emails_df.dropna().distinct())
    # Hot addresses are placeholders anyway; filtering them out keeps window partitions small.
    hot_threshold = max(
        max_customers, settings.HOT_KEY_ROWS.get(customers_df.sparkSession)
    )
    address_window = Window.partitionBy("address")
    return (
        emails_df.filter(
            ~is_hot("address", find_hot_keys(emails_df, "address", hot_threshold))
        )
        .select(
            F.min("customer_id").over(address_window).alias("a"),
            F.col("customer_id").alias("b"),
            F.count("*").over(address_window).alias("customers"),
        )
        .filter(f"a != b AND customers <= {max_customers}")
    )

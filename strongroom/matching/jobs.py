"""Jobs that run the shop's customer matching on a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strongroom.matching.golden import build_golden_records
from strongroom.matching.model import score_reviews
from strongroom.matching.same_as import build_reviewed_same_as_link, build_same_as_link
from strongroom.plans import shop
from strongroom.sources.tables import read_folder, read_table
from strongroom.vault.store import Vault

LINK_SAME_AS = "LINK_SAME_AS_CUSTOMER"
LINK_SAME_AS_JUDGED = "LINK_SAME_AS_CUSTOMER_JUDGED"
GOLDEN_CUSTOMER = "GOLDEN_CUSTOMER"


def same_as_link(
    spark: SparkSession, folder: str, vault: Vault | None = None
) -> DataFrame:
    """Write the same-as link that maps customers sharing email addresses to one master customer.

    The hub keeps every source account. Group by the master customer to count people instead.
    """
    vault = vault or Vault.scratch(spark)
    customers = read_table(spark, folder, shop.CUSTOMERS)
    vault.tables.replace(LINK_SAME_AS, build_same_as_link(customers, vault.algorithm))
    return vault.tables.read(LINK_SAME_AS)


def golden_customers(
    spark: SparkSession, folder: str, vault: Vault | None = None
) -> DataFrame:
    """Rebuild the same-as link and write one golden record per person."""
    vault = vault or Vault.scratch(spark)
    customers = read_table(spark, folder, shop.CUSTOMERS)
    records = build_golden_records(
        customers, same_as_link(spark, folder, vault), shop.CUSTOMER_DETAILS
    )
    vault.tables.replace(GOLDEN_CUSTOMER, records)
    return vault.tables.read(GOLDEN_CUSTOMER)


def match_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the match probability of every customer pair submitted for review.

    Matching on email alone misses secondary accounts and merges households, so the model also uses
    names and locations. ``split`` marks each pair as training data, test data or not yet labeled.
    """
    reviews, customers = read_folder(
        spark, folder, [shop.MATCH_REVIEWS, shop.CUSTOMERS]
    ).values()
    return score_reviews(reviews, customers).select(
        "review_id", "split", "score", "predicted"
    )


def judged_same_as_link(
    spark: SparkSession, folder: str, vault: Vault | None = None
) -> DataFrame:
    """Write a same-as link from review labels, using model predictions for unlabeled pairs."""
    vault = vault or Vault.scratch(spark)
    reviews, customers = read_folder(
        spark, folder, [shop.MATCH_REVIEWS, shop.CUSTOMERS]
    ).values()
    link_df = build_reviewed_same_as_link(
        score_reviews(reviews, customers), vault.algorithm
    )
    vault.tables.replace(LINK_SAME_AS_JUDGED, link_df)
    return vault.tables.read(LINK_SAME_AS_JUDGED)

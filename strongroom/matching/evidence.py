"""Compute match features for customer pairs across all versions of both customers.

Versions are never compared pairwise. Each customer is reduced to a set of attribute tokens, such
as one per historical city, and the smaller set in a pair is looked up in the larger one. A pair's
cost thus depends only on its smaller side, even against a guest account with millions of versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.functions.text import normalize_email, normalize_name, typo_variants
from strongroom.operators.skew import (
    HotKeys,
    find_hot_keys,
    is_hot,
    salted_join,
    salted_join_on,
)
from strongroom.session import materialize

EXACT_ATTRIBUTES = (
    "email",
    "address",
    "first_name",
    "last_name",
    "city",
    "country",
    "created_date",
)
FUZZY_ATTRIBUTES = {"like_first_name": "first_name", "like_last_name": "last_name"}
MATCH_ATTRIBUTES = (*EXACT_ATTRIBUTES, *FUZZY_ATTRIBUTES)

_PAIR_KEYS = ["customer_id_a", "customer_id_b"]
_ATTRIBUTE_BITS = {attr: 1 << index for index, attr in enumerate(MATCH_ATTRIBUTES)}


def compare_customers(pairs: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``same_<attr>`` and ``other_<attr>`` flags to ``(customer_id_a, customer_id_b)`` pairs.

    ``same_<attr>`` is true if any versions match on the attribute. ``other_<attr>`` is true if both
    customers have values for it but none match. Both are false if either customer is unknown or
    lacks the attribute. The order within a pair does not matter.
    """
    ids = pairs.selectExpr(
        "explode(array(customer_id_a, customer_id_b)) AS customer_id"
    )
    hot_keys = find_hot_keys(customers, "customer_id")
    paired_customers = salted_join(
        customers, ids.distinct(), "customer_id", "semi", hot_keys
    )
    tokens = materialize(_tokenize_attributes(paired_customers))
    measures = F.count("*").alias("tokens"), F.bit_or("trait").alias("traits")
    token_stats = materialize(tokens.groupBy("customer_id").agg(*measures))
    pair_stats = pairs
    for side in "ab":
        side_stats = token_stats.toDF(
            f"customer_id_{side}", f"_tokens_{side}", f"_traits_{side}"
        )
        key = f"customer_id_{side}"
        pair_stats = salted_join(
            pair_stats, side_stats, key, "left", find_hot_keys(pairs, key)
        )

    pair_stats = materialize(pair_stats)
    compared = salted_join_on(
        pair_stats,
        _find_matching_attributes(pair_stats, tokens, hot_keys),
        _PAIR_KEYS,
        "left",
    )
    return compared.fillna(0, ["_shared", "_traits_a", "_traits_b"]).selectExpr(
        *pairs.columns,
        *(
            f"_shared & {bit} > 0 AS same_{attr}"
            for attr, bit in _ATTRIBUTE_BITS.items()
        ),
        *(
            f"_traits_a & _traits_b & ~_shared & {bit} > 0 AS other_{attr}"
            for attr, bit in _ATTRIBUTE_BITS.items()
        ),
    )


def _find_matching_attributes(
    pair_stats: DataFrame, tokens: DataFrame, hot: HotKeys
) -> DataFrame:
    """Return a bitmask of the attributes on which each distinct pair shares a token."""
    lookups = (
        pair_stats.filter("_tokens_a > 0 AND _tokens_b > 0")
        .selectExpr(
            *_PAIR_KEYS,
            "if(_tokens_a <= _tokens_b, customer_id_a, customer_id_b) AS customer_id",
            "if(_tokens_a <= _tokens_b, customer_id_b, customer_id_a) AS larger_id",
        )
        .distinct()
    )
    # A customer may have very many pairs or very many tokens, so salt whichever side is skewed.
    key = "customer_id"
    is_hot_key = is_hot("customer_id", hot)
    probes = salted_join(
        lookups.filter(~is_hot_key), tokens.filter(~is_hot_key), key, "inner"
    ).unionByName(
        salted_join(
            tokens.filter(is_hot_key), lookups.filter(is_hot_key), key, "inner", hot
        )
    )
    probes = materialize(
        probes.selectExpr(*_PAIR_KEYS, "larger_id AS customer_id", "trait", "token")
    )
    shared_tokens = salted_join_on(probes, tokens, [key, "trait", "token"], "semi")
    return shared_tokens.groupBy(*_PAIR_KEYS).agg(F.bit_or("trait").alias("_shared"))


def _tokenize_attributes(customers: DataFrame) -> DataFrame:
    """Return distinct ``(customer_id, trait, token)`` rows; each token hashes a whole value."""
    attributes = customers.select(
        "customer_id",
        F.expr("nullif(customer_email, '') AS email"),
        normalize_email("customer_email").alias("address"),
        *(
            normalize_name(name).alias(name)
            for name in ("first_name", "last_name", "city", "country")
        ),
        F.col("created_date").cast("string"),
    )
    tokens = {
        attr: F.when(F.isnotnull(attr), F.array(F.xxhash64(attr)))
        for attr in EXACT_ATTRIBUTES
    }
    tokens |= {attr: typo_variants(name) for attr, name in FUZZY_ATTRIBUTES.items()}
    token_map = F.map_from_arrays(
        F.lit([_ATTRIBUTE_BITS[attr] for attr in tokens]), F.array(*tokens.values())
    )
    return (
        attributes.select("customer_id", F.explode(token_map).alias("trait", "forms"))
        .selectExpr("customer_id", "trait", "explode(forms) AS token")
        .distinct()
    )

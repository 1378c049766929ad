"""Train a model on labelled customer pairs to predict the probability that a pair is a match."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.matching.evidence import MATCH_ATTRIBUTES, compare_customers
from strongroom.session import materialize

log = logging.getLogger(__name__)

HOLDOUT_INTERVAL = 5
REGULARISATION = 1e-3

# Interaction features separate true matches from household members, who share everything but
# the first name, and from unrelated people who share only a name.
_FUZZY_NAME_MATCH = "same_like_first_name AND same_like_last_name"
FEATURES = {
    **{
        f"{prefix}_{attr}": f"{prefix}_{attr}"
        for prefix in ("same", "other")
        for attr in MATCH_ATTRIBUTES
    },
    "like_name": _FUZZY_NAME_MATCH,
    "like_name_and_city": f"{_FUZZY_NAME_MATCH} AND same_city",
    "like_name_and_country": f"{_FUZZY_NAME_MATCH} AND same_country",
    "like_first_name_and_address": "same_like_first_name AND same_address",
}


@dataclass(frozen=True)
class MatchModel:
    """A logistic regression model over ``FEATURES``. With no weights, all pairs score the same."""

    intercept: float = 0.0
    weights: Mapping[str, float] = field(default_factory=dict)

    def score(self) -> Column:
        """Return an expression for the match probability of a compared pair."""
        terms = [
            f"if({FEATURES[name]}, {weight!r}D, 0D)"
            for name, weight in self.weights.items()
        ]
        log_odds = " + ".join([f"{self.intercept!r}D", *terms])
        return F.expr(f"1 / (1 + exp(-({log_odds})))")


def train(comparisons_df: DataFrame) -> MatchModel:
    """Fit the model on pair comparisons labelled with ``same_person``.

    Pairs with identical features and label are first aggregated into one weighted row, so the
    cost of each training iteration does not depend on the number of pairs.
    """
    feature_exprs = [
        f"double({condition}) AS {name}" for name, condition in FEATURES.items()
    ]
    examples_df = comparisons_df.selectExpr(
        *feature_exprs, "double(same_person) AS label"
    )
    weighted_df = materialize(examples_df.groupBy(*examples_df.columns).count())
    labels = [label for (label,) in weighted_df.select("label").distinct().collect()]
    if len(labels) < 2:
        return MatchModel(intercept=1.0 if labels == [1.0] else -1.0)
    regression = GeneralizedLinearRegression(
        family="binomial", weightCol="count", regParam=REGULARISATION, tol=1e-6
    )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = regression.fit(assembler.transform(weighted_df))
    return MatchModel(
        model.intercept, dict(zip(FEATURES, map(float, model.coefficients)))
    )


def score_reviews(reviews_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Score each review's customer pair with a model fitted only on the ``train`` split.

    Every fifth labelled review is held out as the ``test`` split, and its accuracy is logged.
    """
    split = F.expr(f"""CASE WHEN same_person IS NULL THEN 'unreviewed'
                 WHEN review_id % {HOLDOUT_INTERVAL} = 0 THEN 'test'
                 ELSE 'train' END""")
    comparisons_df = materialize(
        compare_customers(reviews_df, customers_df).withColumn("split", split)
    )
    model = train(comparisons_df.filter("split = 'train'"))
    scored_df = comparisons_df.select(
        *reviews_df.columns, "split", model.score().alias("score")
    )
    scored_df = scored_df.withColumn("predicted", F.col("score") >= 0.5)
    log.info("accuracy on held-out reviews: %s", held_out_accuracy(scored_df))
    return scored_df


def held_out_accuracy(scored_df: DataFrame) -> float | None:
    """Return the accuracy on the ``test`` split, or None if it is empty."""
    test_df = scored_df.filter("split = 'test'")
    return test_df.selectExpr("avg(double(predicted = same_person))").first()[0]

"""Run rejection rules as a short-circuit cascade, ordered by rejections per unit of cost.

Uses the greedy ordering of Babu et al., "Adaptive ordering of pipelined stream filters"
(SIGMOD 2004): each rule is scored only on documents that no earlier rule has rejected.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.llm.columns import let, text_or_empty
from strongroom.llm.measures import split_words

SAMPLE_ROWS = 2_000


@dataclass(frozen=True)
class Rule:
    """A named rejection predicate on a document's text and its array of words."""

    name: str
    rejects: Callable[[Column, Column], Column]


@dataclass(frozen=True)
class Profile:
    """Sample statistics: runtime per rule, and document count per set of rejecting rules."""

    nanoseconds: Mapping[str, int]
    outcomes: Mapping[frozenset[str], int]


def profile_rules(
    docs: DataFrame, rules: Sequence[Rule], sample_size: int = SAMPLE_ROWS
) -> Profile:
    """Run and time every rule on about ``sample_size`` documents sampled from the whole table."""
    if len({rule.name for rule in rules}) < len(rules):
        raise ValueError("rules must have different names")
    if not rules:
        return Profile({}, {})
    text = text_or_empty()

    def time_rule(rule: Rule, words: Column) -> Column:
        # Struct fields are evaluated in order, so the two timestamps measure only this rule.
        rejection = F.when(rule.rejects(text, words), rule.name)
        return F.struct(
            _nano_time().alias("began"),
            rejection.alias("rule"),
            _nano_time().alias("ended"),
        )

    sample = docs.select("text").sample(
        min(1.0, sample_size / max(docs.count(), 1)), seed=0
    )
    trials = let(
        split_words(text), lambda words: F.array(*(time_rule(r, words) for r in rules))
    )
    durations = [
        F.expr(f"sum(trials[{i}].ended - trials[{i}].began)") for i in range(len(rules))
    ]
    outcomes = (
        sample.select(trials.alias("trials"))
        .groupBy(F.array_compact("trials.rule").alias("rules"))
        .agg(F.count("*").alias("docs"), F.array(*durations).alias("times"))
        .collect()
    )
    return Profile(
        {
            rule.name: sum(row.times[i] for row in outcomes)
            for i, rule in enumerate(rules)
        },
        {frozenset(row.rules): row.docs for row in outcomes},
    )


def order_rules(rules: Sequence[Rule], profile: Profile) -> list[Rule]:
    """Order rules by marginal rejections per unit cost. Rules with none go last, cheapest first."""
    remaining_rules, ordered, remaining_outcomes = (
        list(rules),
        [],
        dict(profile.outcomes),
    )

    def score_rule(rule: Rule) -> tuple[float, int]:
        cost = max(profile.nanoseconds[rule.name], 1)
        return (
            sum(
                count
                for names, count in remaining_outcomes.items()
                if rule.name in names
            )
            / cost,
            -cost,
        )

    while remaining_rules:
        best = max(remaining_rules, key=score_rule)
        remaining_rules.remove(best)
        ordered.append(best)
        remaining_outcomes = {
            names: count
            for names, count in remaining_outcomes.items()
            if best.name not in names
        }
    return ordered


def first_rejection(rules: Sequence[Rule], text: Column, words: Column) -> Column:
    """Return the name of the first rejecting rule, or null. Later rules are not evaluated."""
    rejections = (F.when(rule.rejects(text, words), rule.name) for rule in rules)
    return F.coalesce(*rejections, F.lit(None).cast("string"))


def _nano_time() -> Column:
    return F.java_method(F.lit("java.lang.System"), F.lit("nanoTime")).cast("bigint")

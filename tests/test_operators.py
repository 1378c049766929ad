"""Check sequence, salted join and graph operators against plain Python, with and without skew."""

from collections import Counter
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from strongroom import settings
from strongroom.operators.components import connected_components
from strongroom.operators.dedup import greatest_per_key, least_per_key
from strongroom.operators.frames import count_table, create_local_frame
from strongroom.operators.sequences import as_of_join, build_versions
from strongroom.operators.skew import find_hot_keys, salted_join
from tests.helpers import row_multiset, busiest_task

HOT_KEY_CASES = [[], [0], [0, 1, 2, 99]]


def make_skewed_rows(seed, count=300):
    """Generate (key, time, value) rows with duplicates and ties. About half have key 0."""
    rng = Random(seed)
    return [
        (rng.choice([0, rng.randrange(20)]), rng.randrange(60), rng.choice("AAAB"))
        for _ in range(count)
    ]


@pytest.mark.parametrize("hot", HOT_KEY_CASES)
def test_build_versions(spark, configure, hot):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows, expected = make_skewed_rows(1), Counter()
    for _, key_rows in groupby(sorted(rows), lambda row: row[0]):
        start_rows = [next(run) for _, run in groupby(key_rows, lambda row: row[2])]
        end_times = [time for _, time, _ in start_rows[1:]] + [None]
        expected.update(
            (*row, n, end) for n, (row, end) in enumerate(zip(start_rows, end_times), 1)
        )

    df = create_local_frame(spark, rows, "key int, time int, value string")
    assert (
        row_multiset(build_versions(df, "key", ["time", "value"], "value", "time", hot))
        == expected
    )


def test_version_can_span_multiple_hot_key_slices(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(1_000).selectExpr("0 AS key", "id AS time", "id = 998 AS value")
    versions_df = build_versions(df, "key", ["time"], "value", "time", hot=[0])
    assert row_multiset(versions_df, "time", "version", "valid_to") == Counter(
        [(0, 1, 998), (998, 2, 999), (999, 3, None)]
    )


@pytest.mark.parametrize("hot", HOT_KEY_CASES)
def test_as_of_join(spark, configure, hot):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    events = make_skewed_rows(2)
    states = make_skewed_rows(3, count=20)
    expected = Counter()
    for key, time, label in events:
        candidates = [
            (since, state)
            for state_key, since, state in states
            if state_key == key and since <= time
        ]
        expected[(key, time, label, *max(candidates, default=(None, None)))] += 1

    joined_df = as_of_join(
        create_local_frame(spark, events, "key int, time int, label string"),
        create_local_frame(spark, states, "key int, since int, state string"),
        "key",
        "time",
        ["since", "state"],
        hot,
    )
    assert row_multiset(joined_df) == expected


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = create_local_frame(
        spark, [*make_skewed_rows(4), (None, 0, "A")], "key int, time int, value string"
    )
    lookup_df = spark.range(10).selectExpr("int(id) AS key", "-id AS found")
    joined_df = salted_join(df, lookup_df, "key", how, hot={0: 150, 1: 1, 15: 8})
    assert row_multiset(joined_df) == row_multiset(df.join(lookup_df, "key", how))


def test_hot_key_rows_are_spread_across_tasks(spark, configure, large_plans):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.shuffle.partitions", 32)
    df = spark.range(6_000).selectExpr(
        "id % 2 * id AS key", "id AS time", "id AS value"
    )
    states = df.groupBy("key").agg(F.min("time").alias("since"))
    hot_keys = find_hot_keys(df, "key")
    assert hot_keys == {0: 3_000}
    assert busiest_task(build_versions(df, "key", ["time"], "value", "time")) > 0.5
    assert (
        busiest_task(build_versions(df, "key", ["time"], "value", "time", hot_keys))
        < 0.15
    )
    assert busiest_task(salted_join(df, states, "key", "inner", hot_keys)) < 0.15
    assert (
        busiest_task(as_of_join(df, states, "key", "time", ["since"], hot_keys)) < 0.15
    )


@pytest.mark.parametrize(
    "remaining_edges, hot_from", [(0, 10_000), (10_000, 10_000), (100, 10)]
)
def test_components_of_chains_stars_and_self_loops(
    spark, configure, remaining_edges, hot_from
):
    configure(settings.REMAINING_EDGES.name, remaining_edges)
    configure(settings.HOT_KEY_ROWS.name, hot_from)
    chain = Random(5).sample(range(-500, 500), 300)
    star = list(range(1_000, 1_050))
    edges = [
        *zip(chain, chain[1:]),
        *((star[7], leaf) for leaf in star),
        (2**62, 2**62),
    ]
    components_df = connected_components(
        create_local_frame(spark, edges, "a bigint, b bigint")
    )
    groups = (
        components_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .collect()
    )
    assert sorted(nodes for _, nodes in groups) == [sorted(chain), star, [2**62]]


def test_deduplication_sorts_nulls_lowest_and_breaks_ties(spark):
    df = create_local_frame(
        spark, [(1, "z", None), (1, "a", 5), (1, "b", 5)], "k int, v string, t int"
    )
    assert list(row_multiset(greatest_per_key(df, ["k"], ["t"], [F.count("*")]))) == [
        (1, "b", 5, 3)
    ]
    assert list(row_multiset(least_per_key(df, ["k"], ["t"]))) == [(1, "z", None)]


def test_count_table_includes_empty_dataframes(spark):
    old = {"a": spark.range(2), "b": spark.range(0)}
    new = {"a": spark.range(3)}
    assert set(row_multiset(count_table("name", old=old, new=new))) == {
        ("a", 2, 3),
        ("b", 0, 0),
    }

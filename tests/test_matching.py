"""Tests for the same-as link and the matching model. All people and addresses are fictional."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from strongroom import read_folder
from strongroom.matching import evidence
from strongroom.matching.evidence import compare_customers
from strongroom.matching.jobs import judged_same_as_link, match_scores
from strongroom.matching.model import held_out_accuracy, score_reviews
from strongroom.matching.same_as import build_reviewed_same_as_link, build_same_as_link
from strongroom.matching.sql import SAME_ADDRESS_ACCURACY
from strongroom.operators.frames import create_local_frame
from strongroom.plans import shop
from tests.helpers import (
    row_multiset,
    busiest_task,
    connect_duckdb,
    write_source_file,
    record_calls,
    source,
    values,
)


def accounts(spark, pairs):
    rows = [
        {"customer_id": customer_id, "customer_email": email}
        for customer_id, email in pairs
    ]
    return source(spark, shop.CUSTOMERS, rows)


def test_long_chain_of_shared_emails_forms_one_group(spark):
    pairs = [(n, f"{n + offset}@example.test") for n in range(200) for offset in (0, 1)]
    groups = row_multiset(
        build_same_as_link(accounts(spark, pairs)), "master_customer_id", "group_size"
    )
    assert groups == {(0, 200): 200}


def test_ignores_email_shared_by_more_than_twenty_customers(spark):
    shared = [(n, "family@example.test") for n in range(20)] * 2
    placeholders = [(n, "none@example.test") for n in range(19, 40)] + [
        (50, "-"),
        (51, "-"),
    ]
    link_df = build_same_as_link(accounts(spark, shared + placeholders))
    assert values(link_df, "customer_id") == list(range(20))


def test_match_features_use_all_customer_versions(spark):
    versions = [
        {"customer_id": 1, "first_name": "Anna", "city": "Old", "country": "X"},
        {"customer_id": 1, "first_name": "Anna", "city": "New", "last_name": "Roe"},
        {"customer_id": 2, "first_name": "Ana", "city": " OLD", "country": "Y"},
    ]
    ddl = "pair int, customer_id_a bigint, customer_id_b bigint"
    pairs = create_local_frame(spark, [(1, 1, 2), (2, 2, 1), (3, 1, 99)], ddl)
    features_df = compare_customers(pairs, source(spark, shop.CUSTOMERS, versions))
    true_features = {
        row.pair: {name for name, value in row.asDict().items() if value is True}
        for row in features_df.collect()
    }
    expected = {
        "same_city",
        "same_like_first_name",
        "other_first_name",
        "other_country",
    }
    assert true_features == {1: expected, 2: expected, 3: set()}


def test_hot_key_plans_produce_same_match_features(spark, odd_folder, request):
    tables = read_folder(spark, odd_folder, [shop.MATCH_REVIEWS, shop.CUSTOMERS])
    baseline = row_multiset(compare_customers(*tables.values()))
    request.getfixturevalue("large_plans")
    assert row_multiset(compare_customers(*tables.values())) == baseline


def test_held_out_accuracy_meets_same_address_baseline(spark, large_folder):
    tables = read_folder(spark, large_folder, [shop.MATCH_REVIEWS, shop.CUSTOMERS])
    ((baseline,),) = (
        connect_duckdb(large_folder).execute(SAME_ADDRESS_ACCURACY).fetchall()
    )
    assert held_out_accuracy(score_reviews(*tables.values())) >= max(baseline, 0.8)


def test_scores_ignore_held_out_labels_and_order_within_pair(spark, sample_folder):
    tables = read_folder(spark, sample_folder, [shop.MATCH_REVIEWS, shop.CUSTOMERS])
    reviews, customers = tables.values()
    modified_reviews = reviews.withColumns(
        {
            "customer_id_a": F.col("customer_id_b"),
            "customer_id_b": F.col("customer_id_a"),
            "same_person": F.expr("same_person != (review_id % 5 = 0)"),
        }
    )
    original_scores, modified_scores = (
        dict(score_reviews(pairs, customers).select("review_id", "score").collect())
        for pairs in (reviews, modified_reviews)
    )
    assert original_scores == pytest.approx(modified_scores, abs=1e-9)


@pytest.mark.parametrize("verdict", ["true", "false", "boolean(NULL)"])
def test_score_is_constant_without_both_label_classes(spark, odd_folder, verdict):
    tables = read_folder(spark, odd_folder, [shop.MATCH_REVIEWS, shop.CUSTOMERS])
    reviews, customers = tables.values()
    scored_df = score_reviews(
        reviews.withColumn("same_person", F.expr(verdict)), customers
    )
    assert list(row_multiset(scored_df, "score").values()) == [reviews.count()]


@pytest.mark.parametrize("tables, pairs", [("odd_folder", 400), ("empty_folder", 0)])
def test_every_pair_gets_valid_score(spark, request, tables, pairs):
    scored_df = match_scores(spark, request.getfixturevalue(tables))
    valid_df = scored_df.filter("score BETWEEN 0 AND 1 AND predicted = (score >= 0.5)")
    assert values(valid_df, "review_id") == list(range(pairs))


def test_review_label_overrides_model_prediction(spark):
    ddl = "customer_id_a bigint, customer_id_b bigint, same_person boolean, predicted boolean"
    matches = [(2, 1, True, False), (2, 3, None, True)]
    excluded = [
        (3, 4, False, True),
        (5, 6, True, True),
        (6, 5, False, True),
        (7, 7, True, True),
    ]
    link_df = build_reviewed_same_as_link(
        create_local_frame(spark, matches + excluded, ddl)
    )
    assert sorted(row_multiset(link_df, "customer_id", "master_customer_id")) == [
        (1, 1),
        (2, 1),
        (3, 1),
    ]


def test_model_distinguishes_duplicate_accounts_from_relatives_and_namesakes(
    spark, tmp_path
):
    customers, reviews = [], []
    for base_id in range(0, 400, 4):
        person = {
            "first_name": f"Ann{base_id}",
            "last_name": f"Roe{base_id}",
            "city": f"Town{base_id}",
        }
        variants = [
            {},
            {"last_name": f"Ro{base_id} "},
            {"first_name": "Bob"},
            {"city": "Far"},
        ]
        for customer_id, overrides in enumerate(variants, base_id):
            customers.append(person | overrides | {"customer_id": customer_id})
        for candidate_id in (base_id + 1, base_id + 2, base_id + 3, -1):
            label = candidate_id == base_id + 1 if base_id < 200 else None
            pair = {
                "customer_id_a": candidate_id,
                "customer_id_b": base_id,
                "same_person": label,
            }
            reviews.append({"review_id": len(reviews), **pair})
    write_source_file(
        tmp_path,
        shop.CUSTOMERS,
        [*customers, {"customer_id": None}, {"customer_id": 0}],
    )
    pq.write_table(
        pa.Table.from_pylist(reviews), tmp_path / f"{shop.MATCH_REVIEWS}.parquet"
    )

    link_df = judged_same_as_link(spark, str(tmp_path))
    expected = {
        base_id + offset: base_id for base_id in range(0, 400, 4) for offset in (0, 1)
    }
    assert (
        dict(link_df.select("customer_id", "master_customer_id").collect()) == expected
    )


def test_transitive_predictions_do_not_link_rejected_pair(spark):
    ddl = "customer_id_a bigint, customer_id_b bigint, same_person boolean, predicted boolean"
    conflicting = [
        (1, 2, False, True),
        (1, 3, None, True),
        (2, 3, None, True),
        (3, 4, True, False),
    ]
    link_df = build_reviewed_same_as_link(
        create_local_frame(spark, [*conflicting, (5, 6, None, True)], ddl)
    )
    assert set(row_multiset(link_df, "customer_id", "master_customer_id")) == {
        (3, 3),
        (4, 3),
        (5, 5),
        (6, 5),
    }


@pytest.mark.parametrize("name", ["a", "has the longest name"])
def test_joins_spread_hot_customer_key_across_tasks(
    spark, configure, large_plans, monkeypatch, name
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    names = enumerate([name, *["abc"] * 599])
    rows = [
        {"customer_id": n, "first_name": first_name, "country": "X"}
        for n, first_name in names
    ]
    customers = source(spark, shop.CUSTOMERS, rows)
    pairs = spark.range(1, 600).selectExpr("0L AS customer_id_a", "id AS customer_id_b")
    join_calls = [
        record_calls(monkeypatch, evidence, join_name)
        for join_name in ("salted_join", "salted_join_on")
    ]
    assert compare_customers(pairs, customers).count() == 599
    joined_dfs = [df for calls in join_calls for _, df in calls if not df.isEmpty()]
    assert len(joined_dfs) == 6 and max(map(busiest_task, joined_dfs)) < 0.35

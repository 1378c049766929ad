import pytest
from pyspark.sql import functions as F

from strongroom.llm.key_filter import (
    FILTER_WORDS,
    MAX_KEYS_PER_WORD,
    split_by_bloom_filter,
)
from strongroom.llm.lookups import join_sparse_lookup
from strongroom.operators.frames import create_local_frame
from tests.helpers import row_multiset, find_shuffled_scans


def make_keys_df(spark, *bounds):
    return spark.range(*bounds).toDF("key")


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("words", [1_000, 4, 1], ids=["roomy", "crowded", "overfull"])
def test_bloom_filtered_join_matches_plain_join(
    spark, large_plans, configure, how, words
):
    configure(FILTER_WORDS.name, words)
    keys = [*range(300), *[7] * 100, *[8] * 100, None, None]
    left_df = create_local_frame(
        spark, [(key, "row") for key in keys], "key bigint, own string"
    )
    entries = [
        *((key, "first") for key in range(0, 400, 7)),
        (7, "second"),
        (None, "no key"),
    ]
    lookup_df = create_local_frame(spark, entries, "key bigint, found string")
    for right_df in (lookup_df, lookup_df.limit(0)):
        actual = join_sparse_lookup(left_df, right_df, "key", how, right_df.count())
        expected = left_df.join(right_df, "key", how)
        assert actual.dtypes == expected.dtypes and row_multiset(
            actual
        ) == row_multiset(expected)


@pytest.mark.parametrize(
    ("words", "share"), [(10_000, 0.01), (8_000 // MAX_KEYS_PER_WORD, 0.25)]
)
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, configure, words, share
):
    configure(FILTER_WORDS.name, words)
    candidates_df, rejected_df = split_by_bloom_filter(
        make_keys_df(spark, 108_000), make_keys_df(spark, 8_000), 8_000
    )
    is_present = F.col("key") < 8_000
    true_positives, false_positives = candidates_df.agg(
        F.count_if(is_present), F.count_if(~is_present)
    ).first()
    assert (
        true_positives == 8_000
        and false_positives < share * 100_000
        and rejected_df.count() == 100_000 - false_positives
    )


def test_unmatched_rows_are_not_shuffled(spark, large_plans):
    left_df = make_keys_df(spark, 5_000)
    lookup_df = make_keys_df(spark, 40).withColumn("found", F.lit(True))
    shuffled_scans = find_shuffled_scans(
        join_sparse_lookup(left_df, lookup_df, "key", "left", 40)
    )
    assert any("Range (0, 40," in scan for scan in shuffled_scans)
    assert not any("Range (0, 5000," in scan for scan in shuffled_scans)

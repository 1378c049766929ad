"""Tests for hub, link and satellite rows: brute-force comparison and physical plan checks."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strongroom import SourceError, build_rows, hub, link, read_folder, satellite
from strongroom.operators.frames import create_local_frame
from strongroom.plans import shop
from tests.helpers import row_multiset, day, digest, get_physical_plan, values

NUMBERS = st.sampled_from([None, 1, 11, -1])
TEXTS = st.sampled_from([None, "", "|", "1", "1|", "|1", "x", "X", " x"])
DDL = "m bigint, n bigint, s string, t string"

ENTITY_VARIANTS = [
    hub("NUMBER", "rows", ["m"]),
    hub("TEXT", "rows", ["s"]),
    hub("TWO_TEXTS", "rows", ["s", "t"]),
    link("TEXT_BETWEEN_NUMBERS", "rows", ["m", "s", "n"]),
    satellite("ONE_TEXT", hub("H", "rows", ["m"]), ["n", "s"]),
    satellite("TEXTS", hub("H", "rows", ["m"]), ["s", "t"]),
    satellite("TEXT_KEYS", hub("H", "rows", ["s", "t"]), ["n"]),
    satellite("KEY_IN_PAYLOAD", hub("H", "rows", ["s"]), ["t", "s"]),
]


@pytest.mark.parametrize("entity", ENTITY_VARIANTS, ids=lambda entity: entity.name)
@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    rows=st.lists(st.tuples(NUMBERS, NUMBERS, TEXTS, TEXTS), min_size=60, max_size=120)
)
def test_deduplicates_to_one_source_row_per_identity(spark, entity, rows):
    candidates = {}
    for row in (dict(zip("mnst", row)) for row in rows):
        if all(row[key] is not None for key in entity.keys):
            hashes = {
                name: digest(*map(row.get, inputs))
                for name, inputs in entity.hashes.items()
            }
            candidate = (
                *hashes.values(),
                *map(row.get, entity.attributes),
                day(1),
                "ROWS",
            )
            candidates.setdefault(tuple(map(hashes.get, entity.identity)), set()).add(
                candidate
            )

    for row in build_rows(
        entity, {"rows": create_local_frame(spark, rows, DDL)}, day(1)
    ).collect():
        assert tuple(row) in candidates.pop(
            tuple(row[name] for name in entity.identity)
        )
    assert not candidates


def test_positive_and_negative_zero_are_distinct_versions(spark):
    source_df = create_local_frame(
        spark, [(1, 0.0), (1, -0.0), (1, 0.0)], "id bigint, price double"
    )
    satellite_df = build_rows(
        satellite("S", hub("H", "rows", ["id"]), ["price"]), {"rows": source_df}
    )
    assert values(satellite_df, "hashdiff") == sorted([digest("0.0"), digest("-0.0")])


def test_case_insensitive_collation_does_not_merge_keys(spark):
    source_df = create_local_frame(spark, [["x"], ["X"]], "a string").selectExpr(
        "a COLLATE UTF8_LCASE AS a"
    )
    assert values(build_rows(hub("H", "rows", ["a"]), {"rows": source_df}), "a") == [
        "X",
        "x",
    ]


def test_record_source_is_first_source_containing_key(spark):
    ids = {"a": [1, None], "b": [1, 2], "c": [3, 2]}
    sources = {
        name: create_local_frame(spark, zip(ids[name]), "id bigint") for name in ids
    }
    hub_df = build_rows(hub("H", "a", ["id"], further_sources=["b", "c"]), sources)
    assert set(row_multiset(hub_df, "id", "record_source")) == {
        (1, "A"),
        (2, "B"),
        (3, "C"),
    }


@pytest.mark.parametrize(
    "columns, problem",
    [
        (["id", "id AS LOAD_TS"], "has the technical column load_ts"),
        (["id", "id AS record_source"], "has the technical column record_source"),
        (["id AS other"], "lacks the column id"),
        (["array(id) AS id"], "nested column id"),
        (["timestamp_seconds(id) AS id"], "needs a session in UTC"),
    ],
)
def test_invalid_sources_are_rejected(spark, columns, problem):
    with pytest.raises(SourceError, match=problem):
        build_rows(
            hub("H", "rows", ["id"]), {"rows": spark.range(1).selectExpr(*columns)}
        )


@pytest.mark.parametrize("entity", shop.ENTITIES, ids=lambda entity: entity.name)
def test_load_uses_one_pruned_scan_and_one_shuffle(
    spark, configure, sample_folder, entity
):
    configure("spark.sql.maxMetadataStringLength", 1_000)
    plan = get_physical_plan(
        build_rows(entity, read_folder(spark, sample_folder, [entity.source]))
    )
    assert plan.count("Exchange") == 1
    assert not any(token in plan for token in ("Join", "Window", "Python", "landed_at"))
    assert all(f"IsNotNull({key})" in plan for key in entity.keys)


def test_deduplication_is_independent_of_row_order(spark, odd_folder):
    customers = read_folder(spark, odd_folder, [shop.CUSTOMERS])[shop.CUSTOMERS]
    first, second = (
        row_multiset(
            build_rows(shop.SAT_CUSTOMER_DETAILS, {shop.CUSTOMERS: df}, day(1))
        )
        for df in (customers, customers.orderBy(F.rand(1)))
    )
    assert first == second

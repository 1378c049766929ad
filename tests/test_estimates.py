"""Tests that approximate statistics match exact values within their error bounds."""

from collections import Counter

import pytest

from strongroom.quality import jobs, sql
from tests.helpers import connect_duckdb, digest


@pytest.fixture(params=["large_folder", "odd_folder", "empty_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def column_values(connection, qualified_name):
    table, column = qualified_name.split(".")
    return [
        value
        for (value,) in connection.execute(f"SELECT {column} FROM {table}").fetchall()
    ]


def test_entity_sizes(spark, folder):
    estimates = {
        row.entity: row for row in jobs.estimated_entity_sizes(spark, folder).collect()
    }
    for entity, source_rows, size in (
        connect_duckdb(folder).execute(sql.EXACT_ENTITY_SIZES).fetchall()
    ):
        estimate = estimates.pop(entity)
        assert estimate.source_rows == source_rows
        assert estimate.estimated_rows == pytest.approx(
            size, rel=0.05, abs=min(size, 2)
        )
    assert not estimates


def test_key_overlap(spark, folder):
    pairs = jobs.estimated_id_overlap(spark, folder).collect()
    connection = connect_duckdb(folder)
    names = {name for pair in pairs for name in pair[:2]}
    ids = {name: set(column_values(connection, name)) - {None} for name in names}
    assert len({pair[:2] for pair in pairs}) == len(pairs) == 17
    for pair in pairs:
        a, b = ids[pair.column_a], ids[pair.column_b]
        assert pair.distinct_a == pytest.approx(len(a), rel=0.05, abs=2)
        assert pair.distinct_b == pytest.approx(len(b), rel=0.05, abs=2)
        assert abs(pair.shared_values - len(a & b)) <= max(2, 0.05 * len(a | b))
        assert 0 <= pair.shared_values <= min(pair.distinct_a, pair.distinct_b)


def test_heavy_hitter_keys(spark, folder):
    estimates = jobs.dominant_order_keys(spark, folder).collect()
    for column in ("customer_id", "product_id", "store_key"):
        values = column_values(connect_duckdb(folder), f"raw_orders.{column}")
        counts, total = Counter(
            str(value) for value in values if value is not None
        ), len(values)
        heavy_hitters = {
            row.key_text: row for row in estimates if row.column_name == column
        }
        assert {
            key for key in counts if counts[key] >= 0.01 * total
        } <= heavy_hitters.keys()
        for key, row in heavy_hitters.items():
            assert counts[key] >= 0.005 * total
            assert abs(row.estimated_rows - counts[key]) <= 0.005 * total
            assert (row.hash_key, row.source_rows) == (digest(key), total)


def test_landing_delay_percentiles(spark, folder):
    delays = dict(connect_duckdb(folder).execute(sql.SORTED_LANDING_DELAYS).fetchall())
    for row in jobs.store_landing_delays(spark, folder).collect():
        hours = delays.pop(row.store_key)
        assert row.orders == len(hours)
        assert row.p50_hours <= row.p90_hours <= row.p99_hours
        for percentile in (50, 90, 99):
            ranks = [
                n
                for n, value in enumerate(hours, 1)
                if value == row[f"p{percentile}_hours"]
            ]
            assert (
                min(abs(n - percentile / 100 * row.orders) for n in ranks)
                <= 0.01 * row.orders + 1
            )
    assert not delays

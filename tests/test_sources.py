"""Tests for locating sources and parsing order feed lines into typed columns."""

from datetime import date
from decimal import Decimal

import pytest

from strongroom import SourceError, read_catalog, read_folder
from strongroom.operators.frames import create_local_frame
from strongroom.plans import shop
from strongroom.quality.audits import find_duplicate_files
from strongroom.session import make_unique_name
from strongroom.sources.order_feed import parse_lines
from strongroom.sources.tables import filter_by_landing_time, build_load_windows
from tests.helpers import day, source, values

# The malformed lines are synthetic test data.
EXPECTED_STATUS_BY_LINE = {
    ",,,,,,": "ok",
    f"{'9' * 18},,,\"a,1900-01-01,-{'9' * 10}.99,b\"": "ok",
    "ORDER_ID,": "header",
    "": "bad_field_count",
    ",,,,,,,": "bad_field_count",
    "1;2;3;a;2024-01-01;1;b": "bad_field_count",
    "order_id,,,,,,": "bad_value",
    f"{'1' * 19},,,,,,": "bad_value",
    "+1,,,,,,": "bad_value",
    "1 ,,,,,,": "bad_value",
    "1\n,,,,,,": "bad_value",
    "１,,,,,,": "bad_value",
    ",,,,2023-02-29,,": "bad_value",
    ",,,,1899-12-31,,": "bad_value",
    ",,,,2024-1-01,,": "bad_value",
    ",,,,,1.005,": "bad_value",
    ",,,,,1.,": "bad_value",
}


def test_parse_lines_assigns_first_matching_status(spark):
    parsed_df = parse_lines(
        create_local_frame(spark, zip(EXPECTED_STATUS_BY_LINE), "line_text string")
    )
    assert (
        dict(parsed_df.select("line_text", "status").collect())
        == EXPECTED_STATUS_BY_LINE
    )


def test_only_valid_lines_populate_typed_columns(spark):
    lines = [["007,,3, web,2024-02-29,1.5,"], ["007,,3, web,2024-02-30,1.5,"]]
    valid_row, invalid_row = parse_lines(
        create_local_frame(spark, lines, "line_text string")
    ).collect()
    assert valid_row[2:] == (
        7,
        None,
        3,
        " web",
        date(2024, 2, 29),
        Decimal("1.50"),
        None,
    )
    assert set(invalid_row[2:]) == {None}


def test_duplicate_files_require_same_multiset_of_lines(spark):
    files = {
        "first": "aab",
        "reordered": "aba",
        "other": "abb",
        "shorter": "ab",
        "again": "aab",
    }
    lines = [
        {"file_name": name, "line_text": text, "landed_at": day(day_number)}
        for day_number, name in enumerate(files, 1)
        for text in files[name]
    ]
    duplicates_df = find_duplicate_files(source(spark, shop.ORDER_FEED, lines))
    originals = dict(duplicates_df.select("file_name", "original_file").collect())
    assert originals == {"reordered": "first", "again": "first"}


def test_missing_source_error_includes_source_name(spark, tmp_path):
    with pytest.raises(SourceError, match="raw_orders"):
        read_folder(spark, str(tmp_path), [shop.ORDERS])
    with pytest.raises(SourceError, match="raw_orders"):
        read_catalog(spark, "default", [shop.ORDERS])


def test_read_catalog_accepts_any_format_and_lowercases_column_names(spark):
    name = make_unique_name("raw")
    spark.range(2).toDF("ORDER_ID").write.format("orc").saveAsTable(name)
    assert read_catalog(spark, "default", [name])[name].columns == ["order_id"]


def test_load_windows_cover_each_row_once(spark):
    orders = source(
        spark, shop.ORDERS, [{"order_id": n, "landed_at": day(n)} for n in range(1, 6)]
    )
    ids_by_window = [
        values(filter_by_landing_time(orders, *window), "order_id")
        for window in build_load_windows([day(4), day(2)])
    ]
    assert ids_by_window == [[1], [2, 3], [4, 5]]

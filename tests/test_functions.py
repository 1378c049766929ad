"""Tests for hashing, text normalization and time functions."""

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest

from strongroom.functions.hashing import (
    hash_columns,
    hash_set,
    resolve_algorithm,
    zero_key,
)
from strongroom.functions.text import normalize_email, normal_key, typo_variants
from strongroom.functions.times import hours_since_midnight, parse_lag, timestamp, utc
from strongroom.operators.frames import create_local_frame
from tests.helpers import digest


def evaluate(spark, column, ddl, *rows):
    return [
        value
        for (value,) in create_local_frame(spark, rows, ddl).select(column).collect()
    ]


def test_known_digests(spark):
    assert evaluate(spark, hash_columns(["a"]), "a bigint", [1], [None]) == [
        "c4ca4238a0b923820dcc509a6f75849b",
        "d41d8cd98f00b204e9800998ecf8427e",
    ]


@pytest.mark.parametrize("algorithm", ["md5", "sha1", "sha256"])
def test_values_are_hashed_as_strings_and_nulls_keep_separator(spark, algorithm):
    row = [date(2024, 3, 7), None, Decimal("-0.5"), " É "]
    ddl = "a date, b bigint, c decimal(12, 2), d string"
    hashed = evaluate(spark, hash_columns(list("abcd"), algorithm), ddl, row)
    assert hashed == [digest("2024-03-07||-0.50| É ", algorithm=algorithm)]
    assert evaluate(spark, zero_key(algorithm), ddl, row) == ["0" * len(hashed[0])]


def test_algorithm_names():
    assert list(map(resolve_algorithm, ["md5", "SHA-1", "sha2"])) == [
        "MD5",
        "SHA1",
        "SHA256",
    ]
    with pytest.raises(ValueError, match="crc32"):
        resolve_algorithm("crc32")


@pytest.mark.parametrize("columns", [[], "customer_id"])
def test_hash_columns_requires_non_empty_column_list(columns):
    with pytest.raises(ValueError):
        hash_columns(columns)


def test_set_hash_depends_on_members_but_not_order(spark):
    sets = ["abc", "cba", "ab", "abd"]
    members = [(name, digest(member)) for name in sets for member in name]
    df = create_local_frame(spark, members, "name string, member string")
    hashes = dict(df.groupBy("name").agg(hash_set("member")).collect())
    assert hashes["abc"] == hashes["cba"]
    assert len(set(hashes.values())) == 3


def test_normalization_changes_only_ascii_letters_and_spaces(spark):
    keys = evaluate(spark, normal_key("a"), "a string", [" web-é "], ["\tß"], [" "])
    assert keys == ["WEB-é", "\tß", ""]
    emails = evaluate(
        spark, normalize_email("a"), "a string", [" A@É "], ["none"], [None]
    )
    assert emails == ["a@É", None, None]


def test_names_with_one_typo_share_a_variant(spark):
    names = ["miller", "miler", "milller", "mliler", "muller", "smith", None]
    correct, *typos, unrelated, missing = evaluate(
        spark, typo_variants("a"), "a string", *zip(names)
    )
    assert all(set(correct) & set(typo) for typo in typos)
    assert not set(correct) & set(unrelated)
    assert missing == []


@pytest.mark.parametrize("length", [2, 65, 2_000])
def test_variants_match_one_typo_but_not_two_at_any_length(spark, length):
    name = ("abcdefg" * 300)[:length]
    names = [name, f"{name[:-1]}x", f"x{name[1:-1]}x"]
    correct, one_typo, two_typos = map(
        set, evaluate(spark, typo_variants("a"), "a string", *zip(names))
    )
    assert correct & one_typo and not correct & two_typos


def test_timestamps_are_utc_regardless_of_session_timezone(spark):
    ts = datetime(2024, 9, 29, 4, 30, tzinfo=timezone(timedelta(hours=2)))
    assert utc(ts) == datetime(2024, 9, 29, 2, 30)
    assert evaluate(spark, timestamp(ts), "a int", [0]) == [utc(ts)]


def test_hours_since_midnight_floors_positive_and_negative_offsets(spark):
    timestamps = [
        datetime(2024, 3, 6, 23, 59),
        datetime(2024, 3, 7),
        datetime(2024, 3, 8, 1, 59),
    ]
    rows = [(date(2024, 3, 7), ts) for ts in timestamps]
    hours = evaluate(
        spark, hours_since_midnight("a", "b"), "a date, b timestamp_ntz", *rows
    )
    assert hours == [-1, 0, 25]


def test_parse_lag():
    assert parse_lag("1 day") == parse_lag("24 Hours") == timedelta(days=1)
    with pytest.raises(ValueError, match="soon"):
        parse_lag("soon")

"""Generate small source tables of edge-case values with frequent nulls, ties and collisions.

All names, addresses and malformed lines are synthetic. ID columns are skewed: one hot key
accounts for about a third of the rows.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from strongroom.plans import shop
from tests.helpers import write_source_file, source_table

TEXTS = [None, "", " ", "a", "A", "a|", "|a", "é", "é", "～", "\U0001f600"]
STORES = [None, "", " ", "web", "WEB", " web ", "web\t", "a|b", "ß", "SS", "ı", "I"]
STATES = [None, "", "PAID", "paid", "ON_HOLD", "SHIPPED"]
DATES = [
    None,
    date(1900, 1, 1),
    date(2024, 3, 7),
    date(2024, 6, 24),
    date(2099, 12, 31),
]
PRICES = [None, *map(Decimal, ["0.00", "0.50", "-12.00", "9999999999.99"])]

# Cutoff timestamps for loads, snapshots and windows, plus one microsecond on either side.
CUTOFFS = [
    (2024, 2, 1),
    (2024, 7, 1),
    (2024, 7, 2),
    (2024, 9, 29, 2),
    (2024, 12, 1),
    (2025, 3, 1),
]
BOUNDARY_TIMES = [
    datetime(*cutoff) + timedelta(microseconds=offset)
    for cutoff in CUTOFFS
    for offset in (-1, 0, 1)
]

ID_FIELDS = ["", "1", "007", "7", "9" * 18] * 6 + ["9" * 19, "-1", " 1", "1.0", "١"]
DATE_FIELDS = ["", "2024-02-29", "1900-01-01"] * 6 + [
    "2023-02-29",
    "1899-12-31",
    "2024-3-7",
]
PRICE_FIELDS = ["", "1.5", "-0", "0.50", "9" * 10] * 6 + [
    "9" * 11,
    "1.",
    ".5",
    "1.005",
    "1e3",
]
MALFORMED_LINES = [
    "",
    "ORDER_ID,CUSTOMER_ID",
    "order_id,a,b,c,d,e,f",
    "1;2;3",
    ",,,,,,,",
    "1,2",
]

# Entity name, type, source table, parent hub and columns; a leading asterisk marks a business key.
SPECS = [
    ("SAT_PLACE", "satellite", "raw_customers", "HUB_PLACE", ["CITY", "created_date"]),
    (
        "HUB_PLACE",
        "hub",
        "lake.landing.RAW_CUSTOMERS",
        None,
        ["*country", "first_name", "*City"],
    ),
    (
        "LINK_SALE",
        "link",
        "raw_orders",
        None,
        ["*total_price", "*order_date", "*store_key"],
    ),
    ("HUB_BUYER", "hub", "raw_orders", None, ["*customer_id"]),
    ("SAT_BUYER", "satellite", "raw_customers", "HUB_BUYER", ["*last_name"]),
    ("1_SELECT", "hub", "raw_products", None, ["*description"]),
    ("hub_lower", "hub", "raw_orders", None, ["*order_id"]),
    ("HUB_LANDING", "hub", "raw_orders", None, ["*landed_at"]),
    ("HUB_TWICE", "hub", "raw_orders", None, ["*order_id", "ORDER_ID"]),
    ("SAT_SALE", "satellite", "raw_orders", "LINK_SALE", ["order_state"]),
    ("SAT_STRANGER", "satellite", "raw_products", "HUB_BUYER", ["category"]),
    ("HUB_NOWHERE", None, None, None, []),
]


def write(folder, rows_each):
    """Write all tables, the larger ones as two files, and return the folder."""
    rng = Random(7)
    row_indices = range(rows_each)
    changes = [_make_change(rng, index) for index in row_indices]
    tables = {
        shop.ORDERS: [_make_order(rng) for _ in row_indices],
        shop.CUSTOMERS: [_make_customer(rng) for _ in row_indices],
        shop.PRODUCTS: [_make_product(rng) for _ in row_indices],
        shop.CUSTOMER_CHANGES: changes,
    }
    for name, rows in tables.items():
        write_source_file(folder, name, rows)
        write_source_file(folder, name, rows[::5])
    write_source_file(
        folder, shop.ORDER_FEED, [_make_feed_line(rng, index) for index in row_indices]
    )

    legacy = source_table(
        shop.CUSTOMERS, [_make_customer(rng) for _ in row_indices[::4]]
    )
    legacy = legacy.drop_columns("landed_at").rename_columns(
        {"customer_email": "email"}
    )
    pq.write_table(legacy, folder / f"{shop.LEGACY_CUSTOMERS}.parquet")
    pq.write_table(
        _make_reviews(rng, row_indices), folder / f"{shop.MATCH_REVIEWS}.parquet"
    )
    pq.write_table(_make_specs(), folder / f"{shop.ENTITY_SPECS}.parquet")
    return str(folder)


def _id(rng, upper_bound=60):
    if rng.random() < 1 / 3:
        return 1
    return rng.choice([None] * 4 + [0, -5, 2**62, *range(2, upper_bound)])


def _make_order(rng):
    return {
        "order_id": _id(rng),
        "customer_id": _id(rng, 80),
        "product_id": _id(rng, 80),
        "store_key": rng.choice(STORES),
        "order_date": rng.choice(DATES),
        "total_price": rng.choice(PRICES),
        "order_state": rng.choice(STATES),
        "landed_at": rng.choice(BOUNDARY_TIMES),
    }


def _make_customer(rng):
    email = f"p{rng.randrange(150)}@example.test"
    first_name, last_name = rng.choice(
        [("a|", "b"), ("a", "|b"), (None, ""), ("", None)]
    )
    return {
        "customer_id": _id(rng),
        "first_name": first_name,
        "last_name": last_name,
        "customer_email": rng.choice(
            [None, "", "none@example.test", email, f" {email.upper()}"]
        ),
        "city": rng.choice(["a", "a", "a|", rng.choice(TEXTS)]),
        "country": rng.choice(["a", "a", "|a", rng.choice(TEXTS)]),
        "created_date": rng.choice(DATES),
        "landed_at": rng.choice(BOUNDARY_TIMES),
    }


def _make_product(rng):
    return {
        "product_id": _id(rng),
        "supplier_id": _id(rng, 4),
        "product_name": rng.choice(TEXTS),
        "category": rng.choice([None, ""]),
        "list_price": rng.choice(PRICES[:2]),
        "description": rng.choice(
            [None, "", *("line\n" * 5_000 + suffix for suffix in "ab")]
        ),
        "landed_at": rng.choice(BOUNDARY_TIMES),
    }


def _make_change(rng, change_id):
    cdc_metadata = {"change_id": change_id, "changed_at": rng.choice(BOUNDARY_TIMES)}
    return _make_customer(rng) | cdc_metadata | {"op": rng.choice("IUUD")}


def _make_feed_line(rng, line_id):
    field_choices = [
        *[ID_FIELDS] * 3,
        ["", "web", '"a'],
        DATE_FIELDS,
        PRICE_FIELDS,
        ["", "PAID\n"],
    ]
    text = ",".join(map(rng.choice, field_choices))
    return {
        "line_id": line_id,
        "file_name": f"orders_{line_id % 3}.csv",
        "line_text": text if rng.random() < 0.9 else rng.choice(MALFORMED_LINES),
    }


def _make_reviews(rng, row_indices):
    customer_ids = [
        pa.array([rng.randrange(70) for _ in row_indices], pa.int64()) for _ in "ab"
    ]
    match_labels = pa.array(
        [rng.choice([None, True, False]) for _ in row_indices], pa.bool_()
    )
    column_names = ["review_id", "customer_id_a", "customer_id_b", "same_person"]
    return pa.table(
        [pa.array(row_indices, pa.int64()), *customer_ids, match_labels], column_names
    )


def _make_specs():
    def parse_column_spec(text):
        return {
            "name": text.lstrip("*"),
            "is_business_key": text.startswith("*") or None,
        }

    column_names = [
        "entity_name",
        "dv_type",
        "source_table",
        "parent_hub",
        "entity_columns",
    ]
    rows = [(*spec, list(map(parse_column_spec, columns))) for *spec, columns in SPECS]
    return pa.Table.from_pylist([dict(zip(column_names, row)) for row in rows])

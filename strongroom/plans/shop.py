"""Data Vault model for the shop: customers, orders, products, stores and suppliers."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime

from strongroom.plans.entities import (
    hub,
    link,
    satellite,
    with_placeholder_documentation,
)

CUSTOMERS = "raw_customers"
ORDERS = "raw_orders"
PRODUCTS = "raw_products"
LEGACY_CUSTOMERS = "raw_customers_legacy"
CUSTOMER_CHANGES = "customer_changes"
ORDER_FEED = "order_feed"
MATCH_REVIEWS = "match_reviews"
ENTITY_SPECS = "entity_specs"
SOURCES = (CUSTOMERS, ORDERS, PRODUCTS)

# Assumed load timestamps for the 2024 extracts and the early 2025 change log, respectively.
LOAD_TIMES = (datetime(2024, 7, 1), datetime(2024, 12, 1), datetime(2025, 1, 1))
CHANGE_LOAD_TIMES = (datetime(2025, 2, 1), datetime(2025, 3, 1), datetime(2025, 4, 1))

# Month-end snapshots for 2024, each dated the first day of the following month.
SNAPSHOTS = tuple(date(2024 + month // 12, month % 12 + 1, 1) for month in range(1, 13))

CUSTOMER_DETAILS = ("first_name", "last_name", "customer_email", "city", "country")
ORDER_DETAILS = ("order_date", "total_price", "order_state")

HUB_CUSTOMER = hub(
    "HUB_CUSTOMER",
    CUSTOMERS,
    ["customer_id"],
    not_null=["customer_id"],
    description="Every customer id",
)
HUB_ORDER = hub(
    "HUB_ORDER",
    ORDERS,
    ["order_id"],
    not_null=["order_id"],
    description="Every order id",
)
HUB_PRODUCT = hub(
    "HUB_PRODUCT",
    PRODUCTS,
    ["product_id"],
    not_null=["product_id"],
    description="Every product id",
)
HUB_STORE = hub(
    "HUB_STORE", ORDERS, ["store_key"], description="Every store key, as spelled"
)
HUB_SUPPLIER = hub(
    "HUB_SUPPLIER", PRODUCTS, ["supplier_id"], description="Every supplier id"
)

SAT_CUSTOMER_DETAILS = satellite(
    "SAT_CUSTOMER_DETAILS",
    HUB_CUSTOMER,
    CUSTOMER_DETAILS,
    description="Each version of a customer's name, e-mail address and place",
)
SAT_ORDER_DETAILS = satellite(
    "SAT_ORDER_DETAILS",
    HUB_ORDER,
    ORDER_DETAILS,
    description="Each version of an order's date, total and state",
)

LINK_ORDER_CUSTOMER = link(
    "LINK_ORDER_CUSTOMER",
    ORDERS,
    ["order_id", "customer_id"],
    not_null=["order_id", "customer_id"],
    description="Who placed which order",
)
LINK_ORDER_PRODUCT = link(
    "LINK_ORDER_PRODUCT",
    ORDERS,
    ["order_id", "product_id"],
    not_null=["order_id", "product_id"],
    description="Which order has which product",
)

# Ordered largest first, so smaller entities use the idle capacity in a concurrent run.
ENTITIES = (
    LINK_ORDER_PRODUCT,
    SAT_ORDER_DETAILS,
    LINK_ORDER_CUSTOMER,
    SAT_CUSTOMER_DETAILS,
    HUB_ORDER,
    HUB_CUSTOMER,
    HUB_STORE,
    HUB_PRODUCT,
    HUB_SUPPLIER,
)
ORDER_ENTITIES = tuple(entity for entity in ENTITIES if entity.source == ORDERS)
CUSTOMER_ENTITIES = tuple(entity for entity in ENTITIES if entity.source == CUSTOMERS)

# Entities with placeholder documentation. The store and supplier hubs are still undocumented.
DOCUMENTED_ENTITIES = tuple(
    (
        replace(entity, description="")
        if entity in (HUB_STORE, HUB_SUPPLIER)
        else with_placeholder_documentation(entity)
    )
    for entity in ENTITIES
)

# Entities with additional not-null tests on the order satellite's date and total.
_STRICT_TEST_OVERRIDES = {
    SAT_ORDER_DETAILS: {"not_null": ("order_date", "total_price")}
}
STRICTLY_TESTED_ENTITIES = tuple(
    replace(e, **_STRICT_TEST_OVERRIDES.get(e, {})) for e in ENTITIES
)

# The next release adds a customer attribute, a shorter order hub lag and an order-store link.
_NEXT_RELEASE_OVERRIDES = {
    SAT_CUSTOMER_DETAILS: {"payload": (*CUSTOMER_DETAILS, "created_date")},
    HUB_ORDER: {"target_lag": "6 hours"},
}
NEXT_RELEASE = (
    *(
        replace(entity, **_NEXT_RELEASE_OVERRIDES.get(entity, {}))
        for entity in ENTITIES
    ),
    link(
        "LINK_ORDER_STORE",
        ORDERS,
        ["order_id", "store_key"],
        description="Who sold which order",
    ),
)

# Optional entities, built only when explicitly requested.
HUB_LOCATION = hub(
    "HUB_LOCATION",
    CUSTOMERS,
    ["city", "country"],
    description="Every city within its country",
)
HUB_CUSTOMER_ALL_SOURCES = replace(
    HUB_CUSTOMER, further_sources=(LEGACY_CUSTOMERS, ORDERS)
)
LINK_ORDER_LINE = link(
    "LINK_ORDER_LINE",
    ORDERS,
    ["order_id", "customer_id", "product_id", "store_key"],
    description="The order, customer, product and store that one order line named together",
)
LINK_PRODUCT_SUPPLIER = link(
    "LINK_PRODUCT_SUPPLIER",
    PRODUCTS,
    ["product_id", "supplier_id"],
    not_null=["product_id", "supplier_id"],
    description="Who supplies which product",
)
SAT_PRODUCT_DETAILS = satellite(
    "SAT_PRODUCT_DETAILS",
    HUB_PRODUCT,
    ["product_name", "category", "list_price", "description"],
    description="Each version of a product's name, category, price and description",
)
SAT_PRODUCT_OFFERS = satellite(
    "SAT_PRODUCT_OFFERS",
    HUB_PRODUCT,
    ["supplier_id", "list_price"],
    description="Each supplier and price of a product, of which it can have several at once",
)
SAT_SUPPLIER_PRICE = satellite(
    "SAT_SUPPLIER_PRICE",
    LINK_PRODUCT_SUPPLIER,
    ["list_price"],
    description="Each price at which a supplier has listed a product",
)

# Customer attributes are split across two satellites so that access to PII can be restricted.
SAT_CUSTOMER_CONTACT = satellite(
    "SAT_CUSTOMER_CONTACT",
    HUB_CUSTOMER,
    ["first_name", "last_name", "customer_email"],
    description="Each version of a customer's name and e-mail address",
)
SAT_CUSTOMER_PLACE = satellite(
    "SAT_CUSTOMER_PLACE",
    HUB_CUSTOMER,
    ["city", "country"],
    description="Each city and country that a customer has lived in",
)

OPTIONAL_ENTITIES = (
    HUB_LOCATION,
    LINK_ORDER_LINE,
    LINK_PRODUCT_SUPPLIER,
    SAT_PRODUCT_DETAILS,
    SAT_PRODUCT_OFFERS,
    SAT_SUPPLIER_PRICE,
    SAT_CUSTOMER_CONTACT,
    SAT_CUSTOMER_PLACE,
)

# Technical columns and record source of the older, directly created customer tables.
OLDER_LAYOUT = {
    "time_columns": ("effective_ts", "dwh_valid_ts"),
    "source_column": "dss_record_source",
    "record_source": "DEMO_DB.DBT_DEV.RAW_CUSTOMERS",
}

OLDER_HUB = hub(
    "HUB_CUSTOMERS",
    CUSTOMERS,
    ["customer_id"],
    hash_key="hk_h_customers",
    **OLDER_LAYOUT,
)
OLDER_SATELLITE = satellite(
    "SAT_CUSTOMERS_DETAILS",
    OLDER_HUB,
    [*CUSTOMER_DETAILS, "created_date"],
    **OLDER_LAYOUT,
)

# The same two tables loaded from the pre-2024 source, where `customer_email` is named `email`.
LEGACY_HUB = replace(OLDER_HUB, source=LEGACY_CUSTOMERS)
LEGACY_SATELLITE = satellite(
    "SAT_CUSTOMERS_DETAILS",
    LEGACY_HUB,
    ["first_name", "last_name", "email", "city", "country", "created_date"],
    **OLDER_LAYOUT,
)
LEGACY_RENAMES = {"email": "customer_email"}

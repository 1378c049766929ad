"""DuckDB reference queries for the raw vault jobs. Run timestamp columns are omitted."""

from __future__ import annotations

from strongroom.plans.shop_sql import (
    CUSTOMER_DETAILS,
    ORDER_DETAILS,
    PARSED_FEED,
    WITH_VAULT,
    desc_nulls_last,
    md5,
    text,
)

_OLDER_SOURCE = "'DEMO_DB.DBT_DEV.RAW_CUSTOMERS' AS dss_record_source"


def _entity_sql(
    source: str, keys: str, columns: str, record_source_expr: str = "", **hashes: str
) -> str:
    """Build a query that hashes rows with no null keys and deduplicates on hash key and hashdiff."""
    identity = [
        name for index, name in enumerate(hashes) if index == 0 or name == "hashdiff"
    ]
    return f"""
SELECT {", ".join(f"{md5(inputs)} AS {name}" for name, inputs in hashes.items())},
       {columns}, {record_source_expr or f"'{source.upper()}' AS record_source"}
FROM {source}
WHERE {" AND ".join(f"{key} IS NOT NULL" for key in keys.split(", "))}
QUALIFY row_number() OVER (
    PARTITION BY {", ".join(identity)} ORDER BY {desc_nulls_last(columns)}) = 1
"""


def _hub_sql(
    source: str, keys: str, hash_key: str, record_source_expr: str = ""
) -> str:
    return _entity_sql(source, keys, keys, record_source_expr, **{hash_key: keys})


def _satellite_sql(
    source: str, key: str, hash_key: str, payload: str, record_source_expr: str = ""
) -> str:
    return _entity_sql(
        source, key, payload, record_source_expr, **{hash_key: key}, hashdiff=payload
    )


def _link_sql(source: str, hash_key: str, **hub_keys: str) -> str:
    keys = ", ".join(hub_keys.values())
    return _entity_sql(source, keys, keys, **{hash_key: keys}, **hub_keys)


HUB_CUSTOMER = _hub_sql("raw_customers", "customer_id", "hk_h_hub_customer")
HUB_ORDER = _hub_sql("raw_orders", "order_id", "hk_h_hub_order")
HUB_PRODUCT = _hub_sql("raw_products", "product_id", "hk_h_hub_product")
HUB_STORE = _hub_sql("raw_orders", "store_key", "hk_h_hub_store")
HUB_SUPPLIER = _hub_sql("raw_products", "supplier_id", "hk_h_hub_supplier")
HUB_LOCATION = _hub_sql("raw_customers", "city, country", "hk_h_hub_location")

SAT_CUSTOMER_DETAILS = _satellite_sql(
    "raw_customers", "customer_id", "hk_h_hub_customer", CUSTOMER_DETAILS
)
SAT_ORDER_DETAILS = _satellite_sql(
    "raw_orders", "order_id", "hk_h_hub_order", ORDER_DETAILS
)
SAT_PRODUCT_DETAILS = _satellite_sql(
    "raw_products",
    "product_id",
    "hk_h_hub_product",
    "product_name, category, list_price, description",
)
SAT_SUPPLIER_PRICE = _satellite_sql(
    "raw_products",
    "product_id, supplier_id",
    "hk_l_link_product_supplier",
    "list_price",
)

LINK_ORDER_CUSTOMER = _link_sql(
    "raw_orders",
    "hk_l_link_order_customer",
    hk_h_order="order_id",
    hk_h_customer="customer_id",
)
LINK_ORDER_PRODUCT = _link_sql(
    "raw_orders",
    "hk_l_link_order_product",
    hk_h_order="order_id",
    hk_h_product="product_id",
)
LINK_ORDER_LINE = _link_sql(
    "raw_orders",
    "hk_l_link_order_line",
    hk_h_order="order_id",
    hk_h_customer="customer_id",
    hk_h_product="product_id",
    hk_h_store="store_key",
)
LINK_PRODUCT_SUPPLIER = _link_sql(
    "raw_products",
    "hk_l_link_product_supplier",
    hk_h_product="product_id",
    hk_h_supplier="supplier_id",
)

HUB_CUSTOMER_ALL_SOURCES = """
SELECT md5(customer_id::varchar) AS hk_h_hub_customer, customer_id,
       arg_min(record_source, precedence) AS record_source
FROM (
    SELECT customer_id, 1 AS precedence, 'RAW_CUSTOMERS' AS record_source FROM raw_customers
    UNION ALL SELECT customer_id, 2, 'RAW_CUSTOMERS_LEGACY' FROM raw_customers_legacy
    UNION ALL SELECT customer_id, 3, 'RAW_ORDERS' FROM raw_orders
)
WHERE customer_id IS NOT NULL
GROUP BY customer_id
"""

WHOLE_VAULT = (
    f"{WITH_VAULT} SELECT entity, hash_key, hashdiff, record_source FROM vault"
)

WHOLE_VAULT_SHA1 = f"""{WITH_VAULT}
SELECT entity, sha1(key_text) AS hash_key, coalesce(sha1(payload_text), '') AS hashdiff FROM vault
"""

TAGGED_RUNS = f"""{WITH_VAULT}, tags(tag, kind) AS (
    VALUES ('satellite', 'satellite'), ('raw_vault', 'satellite'), ('raw_vault', 'hub')
)
SELECT tag, entity, count(hash_key) AS row_count
FROM tags JOIN entities USING (kind) LEFT JOIN vault USING (entity)
GROUP BY ALL
"""

SHA256_KEY_MAP = f"""{WITH_VAULT}
SELECT entity, hash_key, hashdiff, sha256(key_text) AS new_hash_key,
       coalesce(sha256(payload_text), '') AS new_hashdiff
FROM vault
"""

FIRST_LOADS = f"""{WITH_VAULT}
SELECT entity, hash_key, hashdiff,
       CASE WHEN first_landed_at < '2024-07-01' THEN TIMESTAMP '2024-07-01'
            WHEN first_landed_at < '2024-12-01' THEN TIMESTAMP '2024-12-01'
            ELSE TIMESTAMP '2025-01-01' END AS load_ts
FROM vault
"""

STORED_ENTITIES = f"""{WITH_VAULT}
SELECT entity, kind, source_table, '1 day' AS target_lag, count(hash_key) AS row_count
FROM entities LEFT JOIN vault USING (entity)
GROUP BY ALL
"""

# Convert each source row to a map of strings, so entity specs can look up columns by name.
DESCRIBED_ENTITIES = r"""
WITH source_rows AS (
    SELECT 'raw_customers' AS source, MAP {
        'customer_id': customer_id::varchar, 'first_name': first_name, 'last_name': last_name,
        'customer_email': customer_email, 'city': city, 'country': country,
        'created_date': created_date::varchar} AS texts
    FROM raw_customers
    UNION ALL SELECT 'raw_orders', MAP {
        'order_id': order_id::varchar, 'customer_id': customer_id::varchar,
        'product_id': product_id::varchar, 'store_key': store_key,
        'order_date': order_date::varchar, 'total_price': total_price::varchar,
        'order_state': order_state}
    FROM raw_orders
    UNION ALL SELECT 'raw_products', MAP {
        'product_id': product_id::varchar, 'supplier_id': supplier_id::varchar,
        'product_name': product_name, 'category': category, 'list_price': list_price::varchar,
        'description': description}
    FROM raw_products
), specs AS (
    SELECT entity_name, dv_type, parent_hub, lower(string_split(source_table, '.')[-1]) AS source,
           [coalesce(lower(c.name), '') FOR c IN entity_columns] AS listed,
           [lower(c.name) FOR c IN entity_columns IF c.is_business_key] AS keys
    FROM entity_specs
    WHERE regexp_full_match(entity_name, '[A-Z0-9_]+')
), well_formed AS (
    SELECT *
    FROM specs
    JOIN (SELECT DISTINCT source, map_keys(texts) AS usable FROM source_rows) USING (source)
    WHERE len(listed) > 0 AND list_unique(listed) = len(listed) AND list_has_all(usable, listed)
), keyed AS (
    SELECT * FROM well_formed
    WHERE dv_type = 'hub' AND len(keys) >= 1 OR dv_type = 'link' AND len(keys) >= 2
), sound AS (
    SELECT entity_name, source, keys, NULL::varchar[] AS payload FROM keyed
    UNION ALL
    SELECT child.entity_name, child.source, parent.keys, child.listed
    FROM well_formed child JOIN keyed parent ON child.parent_hub = parent.entity_name
    WHERE child.dv_type = 'satellite' AND parent.dv_type = 'hub'
      AND list_has_all(child.usable, parent.keys)
)
SELECT DISTINCT entity_name AS entity,
       md5(array_to_string([texts[c] FOR c IN keys], '|')) AS hash_key,
       if(payload IS NULL, '',
          md5(array_to_string([coalesce(texts[c], '') FOR c IN payload], '|'))) AS hashdiff,
       upper(source) AS record_source
FROM sound JOIN source_rows USING (source)
WHERE list_count([texts[c] FOR c IN keys]) = len(keys)
"""

STAGED_ORDERS = f"""
SELECT *, {md5("order_id")} AS hk_h_order, {md5("customer_id")} AS hk_h_customer,
       {md5("product_id")} AS hk_h_product, {md5("store_key")} AS hk_h_store,
       {md5("order_id, customer_id")} AS hk_l_link_order_customer,
       {md5("order_id, product_id")} AS hk_l_link_order_product,
       {md5(ORDER_DETAILS)} AS hashdiff, 'RAW_ORDERS' AS record_source
FROM raw_orders
"""

NULL_KEY_ROWS = """
SELECT 'HUB_ORDER' AS entity, 'order_id' AS missing_keys, * FROM raw_orders WHERE order_id IS NULL
UNION ALL
SELECT 'SAT_ORDER_DETAILS', 'order_id', * FROM raw_orders WHERE order_id IS NULL
UNION ALL
SELECT 'HUB_STORE', 'store_key', * FROM raw_orders WHERE store_key IS NULL
UNION ALL
SELECT 'LINK_ORDER_CUSTOMER', concat_ws(',', if(order_id IS NULL, 'order_id', NULL),
                                        if(customer_id IS NULL, 'customer_id', NULL)), *
FROM raw_orders WHERE order_id IS NULL OR customer_id IS NULL
UNION ALL
SELECT 'LINK_ORDER_PRODUCT', concat_ws(',', if(order_id IS NULL, 'order_id', NULL),
                                       if(product_id IS NULL, 'product_id', NULL)), *
FROM raw_orders WHERE order_id IS NULL OR product_id IS NULL
"""

TYPED_FEED_LINES = PARSED_FEED

FEED_ADDITIONS = f"""
WITH orders AS (
    SELECT *, true AS stored FROM raw_orders
    UNION ALL BY NAME SELECT *, false AS stored FROM ({PARSED_FEED}) WHERE status = 'ok'
), identities AS (
    SELECT stored, order_id::varchar AS HUB_ORDER, store_key AS HUB_STORE,
           order_id || '|' || customer_id AS LINK_ORDER_CUSTOMER,
           order_id || '|' || product_id AS LINK_ORDER_PRODUCT,
           order_id || '|' || {text(ORDER_DETAILS)} AS SAT_ORDER_DETAILS
    FROM orders
), earlier AS (
    UNPIVOT (SELECT count(DISTINCT COLUMNS(* EXCLUDE stored)) FROM identities WHERE stored)
    ON COLUMNS(*) INTO NAME entity VALUE rows_before
), later AS (
    UNPIVOT (SELECT count(DISTINCT COLUMNS(* EXCLUDE stored)) FROM identities)
    ON COLUMNS(*) INTO NAME entity VALUE rows_after
)
SELECT entity, rows_before, rows_after - rows_before AS rows_added
FROM earlier JOIN later USING (entity)
"""

MERGED_CUSTOMER_DETAILS = f"""
WITH last_changes AS (
    SELECT * FROM customer_changes
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY change_id DESC) = 1
), merged AS (
    SELECT * FROM raw_customers ANTI JOIN last_changes USING (customer_id)
    UNION ALL BY NAME SELECT * FROM last_changes WHERE op != 'D'
)
""" + _satellite_sql(
    "merged",
    "customer_id",
    "hk_h_hub_customer",
    CUSTOMER_DETAILS,
    "'RAW_CUSTOMERS' AS record_source",
)

OLDER_HUB = _hub_sql(
    "raw_customers_legacy", "customer_id", "hk_h_customers", _OLDER_SOURCE
)
OLDER_EMAIL_SATELLITE = _satellite_sql(
    "raw_customers_legacy",
    "customer_id",
    "hk_h_customers",
    "first_name, last_name, email, city, country, created_date",
    _OLDER_SOURCE,
)
OLDER_SATELLITE = _satellite_sql(
    "raw_customers",
    "customer_id",
    "hk_h_customers",
    f"{CUSTOMER_DETAILS}, created_date",
    _OLDER_SOURCE,
)

OLDER_SETUP_COUNTS = f"""
SELECT 'RAW_CUSTOMERS row count' AS label, count(*) AS row_count FROM raw_customers_legacy
UNION ALL SELECT 'HUB_CUSTOMERS', count(*) FROM ({OLDER_HUB})
UNION ALL SELECT 'SAT_CUSTOMERS_DETAILS', count(*) FROM ({OLDER_EMAIL_SATELLITE})
"""

OLDER_TABLES_SUMMARY = f"""
SELECT 'SUMMARY' AS report, 'HUB_CUSTOMERS' AS table_name, count(DISTINCT customer_id) AS row_count
FROM raw_customers
UNION ALL SELECT 'SUMMARY', 'SAT_CUSTOMERS_DETAILS', count(*) FROM ({OLDER_SATELLITE})
"""

OLDER_TABLES_LISTING = f"""
SELECT 'HUB_CUSTOMERS' AS table_name, hk_h_customers, '' AS hashdiff, customer_id, dss_record_source
FROM ({_hub_sql("raw_customers", "customer_id", "hk_h_customers", _OLDER_SOURCE)})
UNION ALL BY NAME
SELECT 'SAT_CUSTOMERS_DETAILS' AS table_name, hk_h_customers, hashdiff, {CUSTOMER_DETAILS}
FROM ({OLDER_SATELLITE})
"""

MIGRATED_SATELLITE = f"""
WITH renamed AS (
    SELECT hk_h_customers AS hk_h_hub_customer, first_name, last_name, email AS customer_email,
           city, country
    FROM ({OLDER_EMAIL_SATELLITE})
), rehashed AS (
    SELECT hk_h_hub_customer, {md5(CUSTOMER_DETAILS)} AS hashdiff, {CUSTOMER_DETAILS} FROM renamed
)
SELECT *, count(*) OVER merged AS old_rows, 'RAW_CUSTOMERS' AS record_source
FROM rehashed
WINDOW merged AS (PARTITION BY hk_h_hub_customer, hashdiff)
QUALIFY row_number() OVER (merged ORDER BY {desc_nulls_last(CUSTOMER_DETAILS)}) = 1
"""

SPLIT_CUSTOMER_SATELLITE = "UNION ALL".join(
    f"""
SELECT '{name}' AS entity, hk_h_hub_customer AS hash_key, {md5(payload)} AS hashdiff,
       count(*) AS old_rows
FROM ({SAT_CUSTOMER_DETAILS})
GROUP BY 1, 2, 3
"""
    for name, payload in [
        ("SAT_CUSTOMER_CONTACT", "first_name, last_name, customer_email"),
        ("SAT_CUSTOMER_PLACE", "city, country"),
    ]
)

EXTENDED_VAULT = "UNION".join(
    f"""
SELECT '{name}' AS entity, {md5(keys)} AS hash_key, {md5(payload) if payload else "''"} AS hashdiff,
       TIMESTAMP '2025-01-0{day}' AS load_ts, '{source}' AS record_source
FROM {source} WHERE {" AND ".join(f"{key} IS NOT NULL" for key in keys.split(", "))}
"""
    for name, day, source, keys, payload in [
        ("HUB_CUSTOMER", 1, "RAW_CUSTOMERS", "customer_id", None),
        ("HUB_STORE", 1, "RAW_ORDERS", "store_key", None),
        ("HUB_SUPPLIER", 1, "RAW_PRODUCTS", "supplier_id", None),
        ("LINK_CUSTOMER_STORE", 2, "RAW_ORDERS", "customer_id, store_key", None),
        (
            "SAT_CUSTOMER_ACCOUNT",
            2,
            "RAW_CUSTOMERS",
            "customer_id",
            "customer_email, created_date",
        ),
        ("SAT_SUPPLIER_RANGE", 2, "RAW_PRODUCTS", "supplier_id", "category"),
    ]
)

NEXT_RELEASE = f"""{WITH_VAULT}, sizes AS (
    SELECT entity, if(entity = 'HUB_ORDER', 'altered', 'unchanged') AS action,
           count(hash_key) AS row_count
    FROM entities LEFT JOIN vault USING (entity) WHERE entity != 'SAT_CUSTOMER_DETAILS' GROUP BY ALL
    UNION ALL
    SELECT 'SAT_CUSTOMER_DETAILS', 'rebuilt',
           count(DISTINCT {md5(f"customer_id, {CUSTOMER_DETAILS}, created_date")})
    FROM raw_customers WHERE customer_id IS NOT NULL
    UNION ALL
    SELECT 'LINK_ORDER_STORE', 'created', count(DISTINCT order_id || '|' || store_key)
    FROM raw_orders
)
SELECT *, if(action = 'altered', '6 hours', '1 day') AS target_lag,
       CASE WHEN row_count = 0 THEN NULL
            WHEN action IN ('rebuilt', 'created') THEN TIMESTAMP '2025-01-01 01:00'
            ELSE TIMESTAMP '2025-01-01' END AS newest_load_ts
FROM sizes
"""

WITHDRAWN_ORDER_ROWS = f"""{WITH_VAULT}, loaded AS (
    SELECT *, CASE WHEN landed_at < '2024-07-01' THEN TIMESTAMP '2024-07-01'
                   WHEN landed_at < '2024-12-01' THEN TIMESTAMP '2024-12-01'
                   ELSE TIMESTAMP '2025-01-01' END AS load_ts
    FROM accepted WHERE record_source = 'RAW_ORDERS'
), firsts AS (
    SELECT entity, hash_key, hashdiff, min(load_ts) AS old_load_ts,
           min(load_ts) FILTER (landed_at::date NOT BETWEEN '2024-06-17' AND '2024-07-02')
               AS new_load_ts
    FROM loaded GROUP BY ALL
)
SELECT *, if(new_load_ts IS NULL, 'removed', 'restamped') AS change_kind
FROM firsts WHERE new_load_ts IS DISTINCT FROM old_load_ts
"""

ROWS_AFTER_ERASURE = f"""{WITH_VAULT}, stored AS (
    SELECT entity, hash_key, hashdiff FROM vault WHERE entity LIKE '%CUSTOMER%'
    UNION
    SELECT 'SAT_CUSTOMERS_DETAILS', md5(customer_id::varchar),
           {md5("first_name, last_name, email, city, country, created_date")}
    FROM raw_customers_legacy WHERE customer_id IS NOT NULL
)
FROM stored WHERE hashdiff = '' OR hash_key NOT IN (
    SELECT md5(customer_id::varchar) FROM customer_changes WHERE customer_id IS NOT NULL
    GROUP BY customer_id HAVING arg_max(op, change_id) = 'D'
)
"""

"""DuckDB reference queries for the expected results of the data quality jobs."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from strongroom.plans.shop_sql import (
    CUSTOMER_DETAILS,
    HASHED_CUSTOMERS,
    ORDER_DETAILS,
    WITH_VAULT,
    text,
)

_SOURCES = ("raw_customers", "raw_orders", "raw_products")
_SOURCE_KEYS = {
    "RAW_CUSTOMERS": ["CUSTOMER_ID"],
    "RAW_ORDERS": ["ORDER_ID", "CUSTOMER_ID", "PRODUCT_ID", "STORE_KEY"],
    "RAW_PRODUCTS": ["PRODUCT_ID", "SUPPLIER_ID"],
}
_DETAILS = {
    "RAW_CUSTOMERS": CUSTOMER_DETAILS.split(", "),
    "RAW_ORDERS": ORDER_DETAILS.split(", "),
    "RAW_PRODUCTS": ["product_name", "category", "list_price", "description"],
}

VAULT_NOT_NULL = f"""{WITH_VAULT}, tests(entity, column_name) AS (
    VALUES ('HUB_CUSTOMER', 'CUSTOMER_ID'), ('HUB_ORDER', 'ORDER_ID'),
           ('HUB_PRODUCT', 'PRODUCT_ID'),
           ('LINK_ORDER_CUSTOMER', 'ORDER_ID'), ('LINK_ORDER_CUSTOMER', 'CUSTOMER_ID'),
           ('LINK_ORDER_PRODUCT', 'ORDER_ID'), ('LINK_ORDER_PRODUCT', 'PRODUCT_ID')
)
SELECT 'not_null_' || entity || '_' || column_name AS test_name, entity, column_name,
       count(hash_key) AS rows_checked, 0::bigint AS failures, 'PASS' AS status
FROM tests LEFT JOIN vault USING (entity)
GROUP BY ALL
"""

SOURCE_NOT_NULL = "UNION ALL".join(f"""
SELECT '{table}' AS source_table, '{key}' AS column_name, count(*) AS rows_checked,
       count(*) - count({key}) AS failures, if(failures = 0, 'PASS', 'FAIL') AS status
FROM {table}
""" for table, keys in _SOURCE_KEYS.items() for key in keys)

RECONCILIATION = f"""{WITH_VAULT}, sources AS (
    SELECT entity, count(has_keys) AS source_rows, count(*) FILTER (NOT has_keys) AS null_key_rows
    FROM entities LEFT JOIN offered USING (entity) GROUP BY entity
), stored AS (
    SELECT entity, count(hash_key) AS vault_rows
    FROM entities LEFT JOIN vault USING (entity) GROUP BY entity
)
SELECT sources.*, source_rows - null_key_rows - vault_rows AS repeated_rows, vault_rows,
       true AS balanced
FROM sources JOIN stored USING (entity)
"""

DAILY_GROWTH = f"""{WITH_VAULT}, days AS (
    SELECT entity, first_landed_at::date AS landing_day, count(*) AS new_rows
    FROM vault GROUP BY ALL
)
SELECT *, sum(new_rows) OVER (PARTITION BY entity ORDER BY landing_day)::bigint AS total_rows
FROM days
"""

LINK_ORPHANS = "UNION ALL".join(f"""
SELECT 'LINK_ORDER_{hub}' AS link, 'HUB_{hub}' AS hub, md5({hub}_id::varchar) AS hash_key,
       {hub}_id AS business_key, count(DISTINCT order_id) AS link_rows
FROM raw_orders ANTI JOIN raw_{hub}s USING ({hub}_id)
WHERE order_id IS NOT NULL AND {hub}_id IS NOT NULL
GROUP BY {hub}_id
""" for hub in ("CUSTOMER", "PRODUCT"))

VAULT_INTEGRITY = f"""{WITH_VAULT}, tested(entity, hash_key_name, own_hashes, hub_keys) AS (
    SELECT entity, 'HK_H_' || entity, ['HK_H_' || entity], []::varchar[]
    FROM entities WHERE kind = 'hub'
    UNION ALL VALUES
    ('SAT_CUSTOMER_DETAILS', 'HK_H_HUB_CUSTOMER', ['HASHDIFF'], ['HK_H_HUB_CUSTOMER']),
    ('SAT_ORDER_DETAILS', 'HK_H_HUB_ORDER', ['HASHDIFF'], ['HK_H_HUB_ORDER']),
    ('LINK_ORDER_CUSTOMER', 'HK_L_LINK_ORDER_CUSTOMER',
     ['HK_L_LINK_ORDER_CUSTOMER', 'HK_H_ORDER', 'HK_H_CUSTOMER'], ['HK_H_ORDER', 'HK_H_CUSTOMER']),
    ('LINK_ORDER_PRODUCT', 'HK_L_LINK_ORDER_PRODUCT',
     ['HK_L_LINK_ORDER_PRODUCT', 'HK_H_ORDER', 'HK_H_PRODUCT'], ['HK_H_ORDER', 'HK_H_PRODUCT'])
), tests AS (
    SELECT 'unique' AS test, entity, hash_key_name AS column_name FROM tested
    UNION ALL SELECT 'hash', entity, unnest(own_hashes) FROM tested
    UNION ALL SELECT 'in_hub', entity, unnest(hub_keys) FROM tested
), orphans AS (
    SELECT 'in_hub' AS test, link AS entity, replace(hub, 'HUB', 'HK_H') AS column_name,
           sum(link_rows)::bigint AS orphan_rows
    FROM ({LINK_ORPHANS}) GROUP BY ALL
)
SELECT concat_ws('_', test, entity, column_name) AS test_name, entity, column_name,
       (SELECT count(*) FROM vault WHERE vault.entity = tests.entity) AS rows_checked,
       coalesce(orphan_rows, 0) AS failures, if(failures = 0, 'PASS', 'FAIL') AS status
FROM tests LEFT JOIN orphans USING (test, entity, column_name)
"""

CUSTOMER_COLLISIONS = f"""
SELECT hk_h_hub_customer, hashdiff, count(DISTINCT [{CUSTOMER_DETAILS}]) AS payloads,
       count(*) AS source_rows,
       if(count(DISTINCT [coalesce(detail, '') FOR detail IN [{CUSTOMER_DETAILS}]]) = 1,
          'null_or_empty', 'separator') AS cause
FROM ({HASHED_CUSTOMERS})
GROUP BY hk_h_hub_customer, hashdiff
HAVING payloads > 1
"""

STORE_KEY_VARIANTS = f"""
WITH spellings AS (
    SELECT store_key, md5(store_key) AS hk_h_hub_store,
           translate(trim(store_key, ' '), '{ascii_lowercase}', '{ascii_uppercase}') AS normal_key,
           count(*) AS source_rows
    FROM raw_orders WHERE store_key IS NOT NULL GROUP BY store_key
)
SELECT *, first(store_key) OVER (variants ORDER BY source_rows DESC, store_key) AS master_key,
       md5(master_key) AS hk_h_master
FROM spellings
WINDOW variants AS (PARTITION BY normal_key)
QUALIFY count(*) OVER variants > 1
"""

CUSTOMER_SOURCE_COMPARISON = f"""
WITH legacy AS (
    SELECT DISTINCT customer_id, {text("first_name, last_name, email, city, country")} AS version
    FROM raw_customers_legacy WHERE customer_id IS NOT NULL
), present AS (
    SELECT DISTINCT customer_id, {text(CUSTOMER_DETAILS)} AS version
    FROM raw_customers WHERE customer_id IS NOT NULL
), counts AS (
    SELECT customer_id, count(legacy.version) AS legacy_versions,
           count(present.version) AS current_versions,
           count(legacy.version || present.version) AS shared_versions
    FROM legacy FULL JOIN present USING (customer_id, version) GROUP BY ALL
)
SELECT md5(customer_id::varchar) AS hk_h_hub_customer, *,
       CASE WHEN current_versions = 0 THEN 'only_legacy'
            WHEN legacy_versions = 0 THEN 'only_current'
            WHEN shared_versions < legacy_versions THEN 'differs'
            ELSE 'covered' END AS status
FROM counts
"""

RESENT_ORDER_FILES = """
WITH files AS (
    SELECT file_name, min(landed_at) AS landed_at, list(line_text ORDER BY line_text) AS texts
    FROM order_feed GROUP BY file_name
)
SELECT file_name, landed_at, len(texts) AS lines, first(file_name) OVER alike AS original_file,
       first(landed_at) OVER alike AS original_landed_at
FROM files
WINDOW alike AS (PARTITION BY texts ORDER BY landed_at, file_name)
QUALIFY file_name != original_file
"""

SOURCE_DESCRIPTION = "UNION ALL".join(f"""
SELECT '{table}' AS table_name, lower(name) AS column_name, (cid + 1)::int AS column_no,
       CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                 ELSE lower(type) END AS data_type,
       lower(name) IN ('load_ts', 'record_source') AS reserved,
       (SELECT count(*) FROM {table}) AS row_count
FROM pragma_table_info('{table}')
""" for table in _SOURCES)

SOURCE_PROFILE = "UNION ALL".join(f"""
SELECT '{table}' AS table_name, name AS column_name, (SELECT count(*) FROM {table}) AS row_count,
       coalesce(sum(n) FILTER (cell IS NULL), 0)::bigint AS null_rows,
       count(cell) AS distinct_values,
       coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_value_rows,
       null_rows = 0 AND top_value_rows = 1 AS is_unique
FROM pragma_table_info('{table}') LEFT JOIN (
    SELECT name, cell, count(*) AS n
    FROM (SELECT COLUMNS(*)::varchar FROM {table})
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    GROUP BY ALL
) USING (name)
GROUP BY name
""" for table in _SOURCES)

_CONFLICTS = "UNION ALL".join(
    f"""
SELECT '{table.lower()}' AS table_name, '{column}' AS column_name, '{key.lower()}' AS business_key,
       count(*) AS repeated_landings, count(*) FILTER (texts > 1) AS conflicts
FROM (SELECT count(DISTINCT {text(column)}) AS texts FROM {table} WHERE {key} IS NOT NULL
      GROUP BY {key}, landed_at HAVING count(*) > 1)
"""
    for table, keys in _SOURCE_KEYS.items()
    for key in keys
    for column in _DETAILS[table]
    + (["created_date"] if table == "RAW_CUSTOMERS" else [])
)

PAYLOAD_PLACEMENT = f"""
SELECT *, 1 = row_number() OVER (
    PARTITION BY table_name, column_name
    ORDER BY conflicts / nullif(repeated_landings, 0) NULLS LAST, business_key) AS is_best
FROM ({_CONFLICTS})
"""

SATELLITE_CHANGE_RATES = "UNION ALL".join(f"""
SELECT 'SAT_{hub}_DETAILS' AS entity, '{column}' AS column_name, count(*) AS parent_keys,
       count(*) FILTER (changed) AS changed_keys,
       count(*) FILTER (changed AND other_values = 1) AS changed_alone
FROM (
    SELECT count(DISTINCT {text(column)}) > 1 AS changed,
           count(DISTINCT [{", ".join(text(c) for c in _DETAILS[f"RAW_{hub}S"] if c != column)}])
               AS other_values
    FROM RAW_{hub}S WHERE {hub}_ID IS NOT NULL GROUP BY {hub}_ID
)
""" for hub in ("CUSTOMER", "ORDER", "PRODUCT") for column in _DETAILS[f"RAW_{hub}S"])

LINK_CARDINALITY = "UNION ALL".join(
    f"""
SELECT upper('link_{left}_{right}') AS link, '{key}_id' AS business_key, count(*) AS key_values,
       count(*) FILTER (partners > 1) AS values_with_several,
       coalesce(max(partners), 0) AS most_partners, coalesce(sum(partners), 0)::bigint AS link_rows
FROM (SELECT count(DISTINCT {other_key}_id) AS partners FROM raw_{left}s
      WHERE {left}_id IS NOT NULL AND {right}_id IS NOT NULL GROUP BY {key}_id)
"""
    for left, right in [
        ("order", "customer"),
        ("order", "product"),
        ("product", "supplier"),
    ]
    for key, other_key in [(left, right), (right, left)]
)

# Exact values used to validate the estimates.
EXACT_ENTITY_SIZES = f"""{WITH_VAULT}
SELECT entity, count(hash_key), count(DISTINCT hash_key || hashdiff)
FROM entities LEFT JOIN accepted USING (entity) GROUP BY entity
"""

SORTED_LANDING_DELAYS = """
SELECT store_key, list(hours ORDER BY hours) FROM (
    SELECT store_key, order_id, min(24 * (landed_at::date - order_date) + hour(landed_at)) AS hours
    FROM raw_orders
    WHERE store_key IS NOT NULL AND order_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL
) GROUP BY store_key
"""

STRICT_TESTS = f"""
WITH details AS (
    SELECT DISTINCT order_id, order_date, total_price, coalesce(order_state, '')
    FROM raw_orders WHERE order_id IS NOT NULL
), counted AS (
    SELECT entity, column_name, if(entity LIKE '%CUSTOMER', rows_checked, NULL) AS rows_checked,
           if(entity LIKE '%CUSTOMER', failures, NULL) AS failures
    FROM ({VAULT_NOT_NULL})
    UNION ALL
    SELECT 'SAT_ORDER_DETAILS', 'ORDER_DATE', count(*), count(*) - count(order_date) FROM details
    UNION ALL
    SELECT 'SAT_ORDER_DETAILS', 'TOTAL_PRICE', count(*), count(*) - count(total_price) FROM details
)
SELECT concat_ws('_', 'not_null', entity, column_name) AS test_name, *,
       if(failures IS NULL, 'ERROR', if(failures = 0, 'PASS', 'FAIL')) AS status
FROM counted
"""

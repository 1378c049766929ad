"""DuckDB SQL fragments for the shop's entities, shared by each package's ``sql`` module.

Those modules are simple reference implementations of each job. They do not depend on the entity
definitions or any other library code, so tests can use them to verify the jobs independently.
"""

from __future__ import annotations


def text(columns: str) -> str:
    """Return the SQL expression that builds the hash input for comma-separated columns."""
    return " || '|' || ".join(
        f"coalesce({name}::varchar, '')" for name in columns.split(", ")
    )


def md5(columns: str) -> str:
    """Return the SQL expression for the MD5 hash of comma-separated columns."""
    return f"md5({text(columns)})"


def desc_nulls_last(columns: str) -> str:
    """Return an ORDER BY list that sorts each column descending with nulls last."""
    return ", ".join(f"{name} DESC NULLS LAST" for name in columns.split(", "))


CUSTOMER_DETAILS = "first_name, last_name, customer_email, city, country"
ORDER_DETAILS = "order_date, total_price, order_state"

# Name, kind, source, keys and payload of the nine entities.
_ENTITIES = [
    ("HUB_CUSTOMER", "hub", "RAW_CUSTOMERS", "customer_id", None),
    ("HUB_ORDER", "hub", "RAW_ORDERS", "order_id", None),
    ("HUB_PRODUCT", "hub", "RAW_PRODUCTS", "product_id", None),
    ("HUB_STORE", "hub", "RAW_ORDERS", "store_key", None),
    ("HUB_SUPPLIER", "hub", "RAW_PRODUCTS", "supplier_id", None),
    (
        "SAT_CUSTOMER_DETAILS",
        "satellite",
        "RAW_CUSTOMERS",
        "customer_id",
        CUSTOMER_DETAILS,
    ),
    ("SAT_ORDER_DETAILS", "satellite", "RAW_ORDERS", "order_id", ORDER_DETAILS),
    ("LINK_ORDER_CUSTOMER", "link", "RAW_ORDERS", "order_id, customer_id", None),
    ("LINK_ORDER_PRODUCT", "link", "RAW_ORDERS", "order_id, product_id", None),
]

_CANDIDATE_ROWS = "\n    UNION ALL ".join(
    f"""SELECT '{name}' AS entity, '{source}' AS record_source, landed_at,
        {" AND ".join(f"{key} IS NOT NULL" for key in keys.split(", "))} AS has_keys,
        {text(keys)} AS key_text, {text(payload) if payload else "NULL::varchar"} AS payload_text
    FROM {source}""" for name, _, source, keys, payload in _ENTITIES
)

# CTEs: `entities` lists the nine entities, `offered` has each source row once per entity that
# reads it, `accepted` drops rows with a null key, and `vault` deduplicates the rest.
WITH_VAULT = f"""
WITH entities(entity, kind, source_table) AS (
    VALUES {", ".join(str(entity[:3]) for entity in _ENTITIES)}
), offered AS (
    {_CANDIDATE_ROWS}
), accepted AS (
    SELECT *, md5(key_text) AS hash_key, coalesce(md5(payload_text), '') AS hashdiff
    FROM offered WHERE has_keys
), vault AS (
    SELECT entity, record_source, key_text, payload_text, hash_key, hashdiff,
           min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
    FROM accepted GROUP BY ALL
)"""

HASHED_CUSTOMERS = f"""
SELECT *, md5(customer_id::varchar) AS hk_h_hub_customer, {md5(CUSTOMER_DETAILS)} AS hashdiff
FROM raw_customers WHERE customer_id IS NOT NULL
"""

PARSED_FEED = r"""
WITH split AS (
    SELECT *, string_split(line_text, ',') AS f FROM order_feed
), judged AS (
    SELECT *, CASE
        WHEN starts_with(line_text, 'ORDER_ID,') THEN 'header'
        WHEN len(f) != 7 THEN 'bad_field_count'
        WHEN regexp_full_match(f[1], '[0-9]{0,18}')
         AND regexp_full_match(f[2], '[0-9]{0,18}')
         AND regexp_full_match(f[3], '[0-9]{0,18}')
         AND (f[5] = '' OR regexp_full_match(f[5], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                           AND try_cast(f[5] AS date) >= DATE '1900-01-01')
         AND regexp_full_match(f[6], '(-?[0-9]{1,10}(\.[0-9]{1,2})?)?') THEN 'ok'
        ELSE 'bad_value' END AS status
    FROM split
)
SELECT line_id, file_name, status,
       if(status = 'ok', try_cast(f[1] AS bigint), NULL) AS order_id,
       if(status = 'ok', try_cast(f[2] AS bigint), NULL) AS customer_id,
       if(status = 'ok', try_cast(f[3] AS bigint), NULL) AS product_id,
       if(status = 'ok', nullif(f[4], ''), NULL) AS store_key,
       if(status = 'ok', try_cast(f[5] AS date), NULL) AS order_date,
       if(status = 'ok', try_cast(f[6] AS decimal(12, 2)), NULL) AS total_price,
       if(status = 'ok', nullif(f[7], ''), NULL) AS order_state
FROM judged
"""

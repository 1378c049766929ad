"""DuckDB reference queries for the expected output of the history jobs."""

from __future__ import annotations

from strongroom.plans.shop_sql import (
    CUSTOMER_DETAILS,
    HASHED_CUSTOMERS,
    ORDER_DETAILS,
    md5,
)

ORDER_CUSTOMER_PERIODS = f"""
WITH landings AS (
    SELECT order_id, landed_at, max(customer_id) AS customer_id FROM raw_orders
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL
), starts AS (
    SELECT * FROM landings
    QUALIFY customer_id IS DISTINCT FROM
            lag(customer_id) OVER (PARTITION BY order_id ORDER BY landed_at)
)
SELECT {md5("order_id, customer_id")} AS hk_l_link_order_customer, order_id, customer_id,
       landed_at AS effective_from,
       lead(landed_at) OVER (PARTITION BY order_id ORDER BY landed_at) AS effective_to
FROM starts
"""

PRODUCT_SUPPLIER_PERIODS = f"""
WITH landings AS (
    SELECT product_id, landed_at, list(DISTINCT supplier_id) AS suppliers FROM raw_products
    WHERE product_id IS NOT NULL AND supplier_id IS NOT NULL GROUP BY ALL
), listed AS (
    SELECT product_id, landed_at, unnest(suppliers) AS supplier_id FROM landings
), ended AS (
    SELECT listed.*, min(later.landed_at) FILTER (NOT list_contains(suppliers, supplier_id)) AS ends
    FROM listed LEFT JOIN landings later
      ON later.product_id = listed.product_id AND later.landed_at > listed.landed_at
    GROUP BY ALL
)
SELECT {md5("product_id, supplier_id")} AS hk_l_link_product_supplier, product_id, supplier_id,
       min(landed_at) AS effective_from, ends AS effective_to
FROM ended GROUP BY product_id, supplier_id, ends
"""

CUSTOMER_HISTORY = f"""
WITH starts AS (
    SELECT * FROM ({HASHED_CUSTOMERS})
    QUALIFY hashdiff IS DISTINCT FROM lag(hashdiff) OVER (
        PARTITION BY customer_id
        ORDER BY landed_at, hashdiff, first_name NULLS FIRST, last_name NULLS FIRST,
                 customer_email NULLS FIRST, city NULLS FIRST, country NULLS FIRST)
)
SELECT hk_h_hub_customer, row_number() OVER customer AS version, hashdiff, {CUSTOMER_DETAILS},
       landed_at AS valid_from, lead(landed_at) OVER customer AS valid_to,
       valid_to IS NULL AS is_current
FROM starts
WINDOW customer AS (PARTITION BY customer_id ORDER BY landed_at, hashdiff)
"""

PRODUCT_OFFERS = f"""
WITH offers AS (
    SELECT DISTINCT product_id, landed_at, {md5("supplier_id, list_price")} AS hashdiff,
           supplier_id, list_price
    FROM raw_products WHERE product_id IS NOT NULL
), landings AS (
    SELECT product_id, landed_at, list(hashdiff ORDER BY hashdiff) AS members,
           md5(concat_ws('|', count(*), bit_xor(('0x' || hashdiff[1:15])::bigint),
                         bit_xor(('0x' || hashdiff[16:30])::bigint))) AS set_hashdiff
    FROM offers GROUP BY product_id, landed_at
), starts AS (
    SELECT * FROM landings
    QUALIFY members IS DISTINCT FROM lag(members) OVER (PARTITION BY product_id ORDER BY landed_at)
), versions AS (
    SELECT *, row_number() OVER product AS version, lead(landed_at) OVER product AS valid_to
    FROM starts WINDOW product AS (PARTITION BY product_id ORDER BY landed_at)
)
SELECT md5(product_id::varchar) AS hk_h_hub_product, version, set_hashdiff, hashdiff, supplier_id,
       list_price, landed_at AS valid_from, valid_to
FROM versions JOIN offers USING (product_id, landed_at)
"""

ORDER_VERSIONS = f"""
WITH landings AS (
    SELECT md5(order_id::varchar) AS hk_h_hub_order, {md5(ORDER_DETAILS)} AS hashdiff, landed_at,
           order_date, total_price, max(order_state) AS order_state
    FROM raw_orders WHERE order_id IS NOT NULL GROUP BY ALL
), starts AS (
    SELECT * FROM landings
    QUALIFY hashdiff IS DISTINCT FROM
            lag(hashdiff) OVER (PARTITION BY hk_h_hub_order ORDER BY landed_at, hashdiff)
)
SELECT hk_h_hub_order,
       row_number() OVER (PARTITION BY hk_h_hub_order ORDER BY landed_at, hashdiff) AS version,
       hashdiff, {ORDER_DETAILS}, landed_at AS load_ts
FROM starts
"""

CUSTOMER_TIMELINE = f"""
WITH changes AS (
    SELECT DISTINCT change_id, customer_id, op = 'D' AS deleted, changed_at,
           if(op = 'D', '', {md5(CUSTOMER_DETAILS)}) AS hashdiff
    FROM customer_changes WHERE customer_id IS NOT NULL
), starts AS (
    SELECT * FROM changes
    QUALIFY hashdiff IS DISTINCT FROM
            lag(hashdiff) OVER (PARTITION BY customer_id ORDER BY change_id)
)
SELECT change_id, md5(customer_id::varchar) AS hk_h_hub_customer, hashdiff, deleted,
       changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY customer_id ORDER BY change_id) AS valid_to
FROM starts
"""

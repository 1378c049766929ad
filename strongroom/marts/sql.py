"""DuckDB reference queries for the results of the mart jobs."""

from __future__ import annotations

from strongroom.history.sql import CUSTOMER_HISTORY
from strongroom.plans.shop_sql import (
    CUSTOMER_DETAILS,
    HASHED_CUSTOMERS,
    desc_nulls_last,
    md5,
)

CURRENT_CUSTOMERS = f"""
WITH customers AS ({HASHED_CUSTOMERS}), latest AS (
    SELECT customer_id, max(landed_at) AS last_landed_at,
           last(hashdiff ORDER BY landed_at, hashdiff) AS hashdiff,
           count(DISTINCT hashdiff) AS satellite_rows
    FROM customers GROUP BY customer_id
)
SELECT hk_h_hub_customer, customer_id, hashdiff, {CUSTOMER_DETAILS}, last_landed_at, satellite_rows
FROM latest JOIN customers USING (customer_id, hashdiff)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY {desc_nulls_last(CUSTOMER_DETAILS)}) = 1
"""

CUSTOMER_SNAPSHOTS = f"""
WITH customers AS (
    SELECT *, min(landed_at) OVER (PARTITION BY customer_id, hashdiff) AS first_landed_at
    FROM ({HASHED_CUSTOMERS})
)
SELECT snapshot::date AS snapshot_date, hk_h_hub_customer, hashdiff, first_landed_at
FROM generate_series(DATE '2024-02-01', DATE '2025-01-01', INTERVAL 1 MONTH) AS s(snapshot)
JOIN customers ON landed_at <= snapshot
QUALIFY row_number() OVER (
    PARTITION BY snapshot, customer_id ORDER BY landed_at DESC, hashdiff DESC) = 1
"""

ORDER_BRIDGE = """
SELECT md5(order_id::varchar) AS hk_h_order,
       coalesce(md5(customer_id::varchar), repeat('0', 32)) AS hk_h_customer,
       coalesce(md5(product_id::varchar), repeat('0', 32)) AS hk_h_product,
       order_id, customer_id, product_id
FROM (SELECT DISTINCT order_id FROM raw_orders WHERE order_id IS NOT NULL)
LEFT JOIN (SELECT DISTINCT order_id, customer_id FROM raw_orders WHERE customer_id IS NOT NULL)
    USING (order_id)
LEFT JOIN (SELECT DISTINCT order_id, product_id FROM raw_orders WHERE product_id IS NOT NULL)
    USING (order_id)
"""

CUSTOMERS_AS_OF_ORDERS = f"""
WITH links AS (
    SELECT {md5("order_id, customer_id")} AS hk_l_link_order_customer, order_id, customer_id,
           min(landed_at) AS linked_at
    FROM raw_orders WHERE order_id IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL
), landings AS (
    SELECT customer_id, landed_at, max(hashdiff) AS hashdiff FROM ({HASHED_CUSTOMERS}) GROUP BY ALL
)
SELECT links.*, hashdiff, landed_at AS details_landed_at
FROM links ASOF LEFT JOIN landings
    ON links.customer_id = landings.customer_id AND linked_at >= landed_at
"""

MONTHLY_REVENUE = f"""
WITH latest AS (
    SELECT order_id, order_date, total_price, order_state FROM raw_orders WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY {desc_nulls_last("landed_at, total_price, order_date, order_state")}) = 1
), buyers AS (
    SELECT order_id, customer_id FROM raw_orders WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC, customer_id DESC) = 1
), countries AS (
    SELECT customer_id, country FROM raw_customers
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY {desc_nulls_last("landed_at, country")}) = 1
)
SELECT coalesce(strftime(order_date, '%Y-%m'), '') AS order_month,
       coalesce(country, '') AS country, coalesce(order_state, '') AS order_state,
       count(*) AS orders, count(DISTINCT customer_id) AS customers,
       coalesce(sum(total_price), 0)::decimal(22, 2) AS revenue
FROM latest LEFT JOIN buyers USING (order_id) LEFT JOIN countries USING (customer_id)
GROUP BY ALL
"""

_MILESTONES = ", ".join(
    f"min(landed_at) FILTER (upper(trim(order_state, ' ')) = '{state.upper()}') AS {state}_at"
    for state in ("placed", "paid", "shipped", "delivered", "returned", "cancelled")
)

ORDER_FACTS = f"""
WITH orders AS (
    SELECT order_id, min(landed_at) AS first_landed_at, {_MILESTONES},
           last(customer_id ORDER BY landed_at, customer_id)
               FILTER (customer_id IS NOT NULL) AS customer_id
    FROM raw_orders WHERE order_id IS NOT NULL GROUP BY order_id
), latest AS (
    SELECT order_id, order_date, total_price, order_state FROM raw_orders
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY {desc_nulls_last("landed_at, total_price, order_date, order_state")}) = 1
), versions AS (
    SELECT hk_h_hub_customer, valid_from, max(version) AS version
    FROM ({CUSTOMER_HISTORY}) GROUP BY ALL
)
SELECT orders.*, order_date, total_price, order_state,
       coalesce(md5(customer_id || '|' || version), repeat('0', 32)) AS customer_key
FROM orders JOIN latest USING (order_id)
ASOF LEFT JOIN versions
    ON md5(customer_id::varchar) = hk_h_hub_customer AND first_landed_at >= valid_from
"""

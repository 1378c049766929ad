"""DuckDB reference queries for the final output of the streaming jobs."""

from __future__ import annotations

from strongroom.plans.shop_sql import CUSTOMER_DETAILS, PARSED_FEED, md5

ORDER_FEED_TALLIES = f"""
SELECT file_name, count(*) FILTER (status = 'header') AS header_lines,
       count(*) FILTER (status = 'ok') AS sound_lines,
       count(*) FILTER (status LIKE 'bad%') AS bad_lines,
       count(*) FILTER (status = 'ok' AND order_id IS NULL) AS keyless_lines
FROM ({PARSED_FEED})
GROUP BY file_name
"""

CURRENT_CUSTOMERS = f"""
SELECT md5(customer_id::varchar) AS hk_h_hub_customer, customer_id, change_id, changed_at,
       {md5(CUSTOMER_DETAILS)} AS hashdiff, {CUSTOMER_DETAILS}
FROM customer_changes
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY change_id DESC) = 1 AND op != 'D'
"""

LANDING_WINDOWS = """
SELECT time_bucket(INTERVAL 6 HOURS, landed_at) AS window_start, count(*) AS source_rows,
       count(*) FILTER (order_id IS NULL OR customer_id IS NULL OR product_id IS NULL
                        OR store_key IS NULL) AS null_key_rows,
       count(*) FILTER (landed_at::date - order_date > 7) AS late_rows,
       max(landed_at) AS last_landed_at
FROM raw_orders
GROUP BY window_start
"""

LINKS_WITHOUT_HUB = f"""
WITH links AS (
    SELECT order_id, customer_id, min(landed_at) AS linked_at FROM raw_orders
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL
), customers AS (
    SELECT customer_id, min(landed_at) AS customer_landed_at FROM raw_customers GROUP BY ALL
)
SELECT {md5("order_id, customer_id")} AS hk_l_link_order_customer, order_id, customer_id, linked_at,
       customer_landed_at, if(customer_landed_at IS NULL, 'missing', 'late') AS status
FROM links LEFT JOIN customers USING (customer_id)
WHERE customer_landed_at IS NULL OR customer_landed_at > linked_at + INTERVAL 24 HOURS
"""

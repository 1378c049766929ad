"""DuckDB reference queries for the expected output of the matching jobs."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from strongroom.plans.shop_sql import CUSTOMER_DETAILS, md5

SAME_AS_LINK = f"""
WITH RECURSIVE uses AS (
    SELECT DISTINCT customer_id,
           translate(trim(customer_email, ' '), '{ascii_uppercase}', '{ascii_lowercase}') AS address
    FROM raw_customers WHERE customer_id IS NOT NULL AND contains(customer_email, '@')
), shared AS (
    SELECT * FROM uses QUALIFY count(*) OVER (PARTITION BY address) BETWEEN 2 AND 20
), reachable(customer_id, other_id) AS (
    SELECT customer_id, customer_id FROM shared
    UNION
    SELECT reachable.customer_id, far.customer_id
    FROM reachable
    JOIN shared near ON near.customer_id = reachable.other_id
    JOIN shared far USING (address)
), members AS (
    SELECT customer_id, min(other_id) AS master_customer_id, count(DISTINCT other_id) AS group_size
    FROM reachable GROUP BY customer_id
)
SELECT {md5("customer_id, master_customer_id")} AS hk_l_same_as,
       {md5("customer_id")} AS hk_h_customer, {md5("master_customer_id")} AS hk_h_master, *
FROM members
"""

_LAST_SUPPLIED = ", ".join(
    f"last({name} ORDER BY landed_at, {name}) FILTER (trim({name}, ' ') != '') AS {name}"
    for name in CUSTOMER_DETAILS.split(", ")
)

GOLDEN_CUSTOMERS = f"""
SELECT coalesce(master_customer_id, customer_id) AS master_customer_id,
       count(DISTINCT customer_id) AS accounts, {_LAST_SUPPLIED},
       min(created_date) AS customer_since
FROM raw_customers LEFT JOIN ({SAME_AS_LINK}) USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY 1
"""

# Baseline accuracy (exact email match) that the trained model must beat on the held-out pairs.
SAME_ADDRESS_ACCURACY = """
SELECT avg((same_person = EXISTS (
    FROM raw_customers a JOIN raw_customers b USING (customer_email)
    WHERE a.customer_id = customer_id_a AND b.customer_id = customer_id_b AND customer_email != ''
))::int)
FROM match_reviews WHERE review_id % 5 = 0
"""

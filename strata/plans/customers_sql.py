"""Reference SQL (DuckDB dialect) for the customer dimension jobs."""

from __future__ import annotations

FIRST_BATCH = "2024-01-01"

CUSTOMER_DIM = "SELECT * FROM customer_dim"

MAX_KEY = "SELECT coalesce(max(surrogate_key), 0) AS max_key FROM customer_dim"

_STAGED_AGAINST_CURRENT = f"""
staged AS (SELECT DISTINCT customer_id, name, city, department FROM customer_updates
           WHERE batch_date = DATE '{FIRST_BATCH}'),
cur AS (SELECT * FROM customer_dim WHERE is_current),
j AS (SELECT s.*, c.surrogate_key AS cur_key, c.city AS cur_city,
             c.department AS cur_department
      FROM staged s LEFT JOIN cur c ON s.customer_id = c.customer_id),
changed AS (SELECT * FROM j WHERE cur_key IS NOT NULL
            AND NOT (city IS NOT DISTINCT FROM cur_city
                     AND department IS NOT DISTINCT FROM cur_department))
"""

_CLOSED = f"""
SELECT d.surrogate_key, d.customer_id, d.name, d.city, d.department, d.start_date,
       CASE WHEN ch.cur_key IS NOT NULL THEN '{FIRST_BATCH}' ELSE d.end_date END AS end_date,
       CASE WHEN ch.cur_key IS NOT NULL THEN false ELSE d.is_current END AS is_current
FROM customer_dim d LEFT JOIN changed ch ON d.surrogate_key = ch.cur_key
"""

MERGE_MATCHED_UPDATE = f"WITH {_STAGED_AGAINST_CURRENT} {_CLOSED}"

SCD2_FIRST_BATCH = f"""WITH {_STAGED_AGAINST_CURRENT},
opens AS (SELECT * FROM j WHERE cur_key IS NULL OR cur_key IN (SELECT cur_key FROM changed))
{_CLOSED}
UNION ALL
SELECT (SELECT coalesce(max(surrogate_key), 0) FROM customer_dim)
         + row_number() OVER (ORDER BY customer_id),
       customer_id, name, city, department, '{FIRST_BATCH}', '9999-12-31', true
FROM opens
"""

CHANGED_CUSTOMERS_IN_BATCH = f"""WITH {_STAGED_AGAINST_CURRENT}
SELECT customer_id, cur_key AS surrogate_key, cur_city AS old_city, city AS new_city,
       cur_department AS old_department, department AS new_department
FROM changed
"""

ASSIGN_SEQUENTIAL_KEYS = """
SELECT customer_id,
       (SELECT coalesce(max(surrogate_key), 0) FROM customer_dim)
         + row_number() OVER (ORDER BY customer_id) AS surrogate_key
FROM (SELECT DISTINCT customer_id FROM customer_updates
      WHERE customer_id NOT IN (SELECT customer_id FROM customer_dim))
"""

NEW_CUSTOMERS_IN_BATCH = """
SELECT customer_id, min(batch_date) AS batch_date FROM customer_updates
WHERE customer_id NOT IN (SELECT customer_id FROM customer_dim)
GROUP BY customer_id
"""

SCD1_APPLY = """
WITH staged AS (SELECT DISTINCT customer_id, name, city, department, batch_date
                FROM customer_updates),
last AS (SELECT * FROM staged
         QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY batch_date DESC) = 1),
cur AS (SELECT customer_id, name, city, department FROM customer_dim WHERE is_current)
SELECT coalesce(l.customer_id, c.customer_id) AS customer_id,
       CASE WHEN l.customer_id IS NOT NULL THEN l.name ELSE c.name END AS name,
       CASE WHEN l.customer_id IS NOT NULL THEN l.city ELSE c.city END AS city,
       CASE WHEN l.customer_id IS NOT NULL THEN l.department ELSE c.department END AS department,
       l.batch_date AS updated_on
FROM cur c FULL OUTER JOIN last l ON c.customer_id = l.customer_id
"""

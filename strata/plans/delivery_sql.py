"""Reference SQL (DuckDB dialect) for the food-delivery jobs."""

from __future__ import annotations

from strata.operators.delivery import DECLARED_LENGTHS

CURRENT_ORDERS = """
SELECT order_id, customer_id, restaurant_id, rider_id, order_ts, delivered_ts, items_ordered,
       total_amount, delivery_fee, lower(trim(order_status)) AS order_status,
       lower(trim(payment_method)) AS payment_method, updated_at
FROM delivery_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
"""


def _latest(table: str, key: str, cols: str) -> str:
    return (f"SELECT {key} AS id, {cols} FROM {table} "
            f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY updated_at DESC) = 1")


DIM_DINER = _latest("diners", "diner_id", "customer_name, customer_city, customer_email")
DIM_RESTAURANT = _latest("restaurants", "restaurant_id",
                         "restaurant_name, cuisine_type, restaurant_city")
DIM_RIDER = _latest("riders", "rider_id", "rider_name, rider_phone")


def _money(c: str) -> str:
    return f"CAST(round(TRY_CAST(CAST({c} AS VARCHAR) AS DECIMAL(38,9)), 2) AS DECIMAL(10,2))"


DELIVERY_FACT = f"""
SELECT order_id, customer_id AS customer_key, restaurant_id AS restaurant_key,
       rider_id AS rider_key, CAST(strftime(order_ts, '%Y%m%d') AS INTEGER) AS order_date_key,
       CAST(strftime(delivered_ts, '%Y%m%d') AS INTEGER) AS delivery_date_key, items_ordered,
       {_money('total_amount')} AS total_amount, {_money('delivery_fee')} AS delivery_fee,
       order_status, payment_method
FROM ({CURRENT_ORDERS})
"""

RESTAURANT_DAILY_REVENUE = f"""
SELECT restaurant_id, CAST(order_ts AS DATE) AS order_date, count(*) AS orders,
       CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue,
       CAST(sum(CAST(delivery_fee AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS fees
FROM ({CURRENT_ORDERS}) WHERE order_status = 'delivered' GROUP BY 1, 2
"""

ORDER_STATUS_BREAKDOWN = f"""
WITH g AS (SELECT strftime(order_ts, '%Y-%m') AS order_month, order_status, count(*) AS orders
           FROM ({CURRENT_ORDERS}) GROUP BY 1, 2)
SELECT *, orders / sum(orders) OVER (PARTITION BY order_month) AS share FROM g
"""

CUISINE_CITY_REVENUE = f"""
SELECT lower(trim(r.cuisine_type)) AS cuisine, r.restaurant_city, count(*) AS orders,
       CAST(sum(CAST(o.total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue
FROM ({CURRENT_ORDERS}) o JOIN ({DIM_RESTAURANT}) r ON o.restaurant_id = r.id
WHERE o.order_status = 'delivered' GROUP BY 1, 2
"""

_DIM_SQL = {"dim_customer": DIM_DINER, "dim_restaurant": DIM_RESTAURANT, "dim_rider": DIM_RIDER}

CONFORM_SCHEMA = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, id, '{c}' AS column_name, CAST(length({c}) AS INTEGER) AS length "
    f"FROM ({_DIM_SQL[t]}) WHERE length({c}) > {n}"
    for t, cols in DECLARED_LENGTHS.items() for c, n in cols.items())


def _valid(table: str, key: str, order_key: str, alias: str) -> str:
    return (f"LEFT JOIN (SELECT DISTINCT * FROM {table}) {alias} ON {alias}.{key} = o.{order_key} AND "
            f"{alias}.updated_at = (SELECT max(v.updated_at) FROM {table} v WHERE v.{key} = o.{order_key} "
            f"AND v.updated_at <= o.order_ts)")


DELIVERY_STAR_HISTORY = f"""
SELECT o.order_id, o.order_ts, o.customer_id, c.updated_at AS customer_valid_from, c.customer_city,
       o.restaurant_id, r.updated_at AS restaurant_valid_from, r.restaurant_name, r.cuisine_type,
       r.restaurant_city, o.rider_id, d.updated_at AS rider_valid_from,
       {_money('o.total_amount')} AS total_amount
FROM ({CURRENT_ORDERS}) o
{_valid('diners', 'diner_id', 'customer_id', 'c')}
{_valid('restaurants', 'restaurant_id', 'restaurant_id', 'r')}
{_valid('riders', 'rider_id', 'rider_id', 'd')}
"""

RETENTION_COHORTS = f"""
WITH o AS (
    SELECT customer_id, year(order_ts) * 12 + month(order_ts) - 1 AS m FROM ({CURRENT_ORDERS})
    WHERE order_status = 'delivered' AND customer_id IS NOT NULL),
f AS (SELECT customer_id, min(m) AS first FROM o GROUP BY ALL)
SELECT printf('%04d-%02d', first // 12, first % 12 + 1) AS cohort_month,
       CAST(m - first AS INTEGER) AS months_since, count(DISTINCT customer_id) AS diners, count(*) AS orders,
       count(DISTINCT customer_id) / (SELECT count(*) FROM f g WHERE g.first = f.first) AS share
FROM o JOIN f USING (customer_id) GROUP BY first, m
"""

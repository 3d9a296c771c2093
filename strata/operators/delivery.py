"""Food-delivery change feeds, current-state tables, star schema and reports.

Every "latest row per key" is a ``max_by`` aggregation: it combines map-side,
so a key with many updates (or a chain restaurant with many orders) never
lands whole in one task, and the same function merges a new micro-batch into
stored state because it is order-insensitive.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.calendar import date_key, year_month
from strata.functions.money import cents_sum, exact_sum

ORDER_COLUMNS = ["order_id", "customer_id", "restaurant_id", "rider_id", "order_ts",
                 "delivered_ts", "items_ordered", "total_amount", "delivery_fee", "order_status",
                 "payment_method", "updated_at"]

# Declared text lengths of the delivery dimensions: table -> {column: max characters}.
DECLARED_LENGTHS = {
    "dim_customer": {"customer_name": 100, "customer_city": 30, "customer_email": 50},
    "dim_restaurant": {"restaurant_name": 100, "cuisine_type": 30, "restaurant_city": 30},
    "dim_rider": {"rider_name": 100, "rider_phone": 15},
}


def latest_per_key(df: DataFrame, key: str, ts: str, prefer: Column | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``ts``.

    ``prefer`` breaks ties on ``ts`` (greater wins); without it tied rows
    must be copies of each other.
    """
    cols = [c for c in df.columns if c != "_prefer"]
    order = F.struct(F.col(ts), prefer if prefer is not None else F.lit(0))
    g = df.groupBy(key).agg(F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("_r"))
    return g.select(*[F.col(f"_r.{c}").alias(c) for c in cols])


def normalize_status(df: DataFrame) -> DataFrame:
    """order_status and payment_method trimmed of white space and lower-cased; NULL stays NULL."""
    space = F.lit(" \t\n\v\f\r")
    return df.withColumn("order_status", F.lower(F.btrim("order_status", space))).withColumn(
        "payment_method", F.lower(F.btrim("payment_method", space)))


def current_orders(feed: DataFrame) -> DataFrame:
    """One row per order with its latest recorded status."""
    return normalize_status(latest_per_key(feed.select(*ORDER_COLUMNS), "order_id", "updated_at"))


def upsert_latest(stored: DataFrame, incoming: DataFrame, key: str, ts: str) -> DataFrame:
    """Merge ``incoming`` into ``stored``: a row replaces the stored one only if it is later."""
    both = stored.withColumn("_prefer", F.lit(1)).unionByName(
        incoming.select(*stored.columns).withColumn("_prefer", F.lit(0)))
    return latest_per_key(both, key, ts, prefer=F.col("_prefer"))


def dim_customer(diners: DataFrame) -> DataFrame:
    latest = latest_per_key(diners, "diner_id", "updated_at")
    return latest.select(F.col("diner_id").alias("id"), "customer_name", "customer_city",
                         "customer_email")


def dim_restaurant(restaurants: DataFrame) -> DataFrame:
    latest = latest_per_key(restaurants, "restaurant_id", "updated_at")
    return latest.select(F.col("restaurant_id").alias("id"), "restaurant_name", "cuisine_type",
                         "restaurant_city")


def dim_rider(riders: DataFrame) -> DataFrame:
    latest = latest_per_key(riders, "rider_id", "updated_at")
    return latest.select(F.col("rider_id").alias("id"), "rider_name", "rider_phone")


def delivery_fact(orders: DataFrame) -> DataFrame:
    """One fact row per order: keys, two date roles and decimal(10,2) money."""
    return orders.select(
        "order_id",
        F.col("customer_id").alias("customer_key"),
        F.col("restaurant_id").alias("restaurant_key"),
        F.col("rider_id").alias("rider_key"),
        date_key(F.col("order_ts")).alias("order_date_key"),
        date_key(F.col("delivered_ts")).alias("delivery_date_key"),
        "items_ordered",
        F.col("total_amount").try_cast("decimal(10,2)").alias("total_amount"),
        F.col("delivery_fee").try_cast("decimal(10,2)").alias("delivery_fee"),
        "order_status",
        "payment_method",
    )


def delivered(orders: DataFrame) -> DataFrame:
    return orders.filter(F.col("order_status") == "delivered")


def restaurant_daily_revenue(orders: DataFrame) -> DataFrame:
    return delivered(orders).groupBy("restaurant_id", F.to_date("order_ts").alias("order_date")).agg(
        F.count(F.lit(1)).alias("orders"),
        exact_sum("total_amount").alias("revenue"),
        exact_sum("delivery_fee").alias("fees"),
    )


def minutes_between(start: str, end: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)) / 60_000_000.0


def rider_delivery_times(orders: DataFrame) -> DataFrame:
    done = delivered(orders).filter(F.col("rider_id").isNotNull() & F.col("delivered_ts").isNotNull())
    mins = minutes_between("order_ts", "delivered_ts")
    return done.groupBy("rider_id").agg(
        F.count(F.lit(1)).alias("deliveries"), F.avg(mins).alias("avg_minutes"),
        F.max(mins).alias("max_minutes"))


def order_status_breakdown(orders: DataFrame) -> DataFrame:
    g = orders.groupBy(year_month(F.col("order_ts")).alias("order_month"), "order_status").agg(
        F.count(F.lit(1)).alias("orders"))
    return g.withColumn("share", F.col("orders") / F.sum("orders").over(
        Window.partitionBy("order_month")))


def cuisine_city_revenue(orders: DataFrame, restaurants_dim: DataFrame) -> DataFrame:
    r = restaurants_dim.select(F.col("id").alias("restaurant_id"),
                               F.lower(F.trim("cuisine_type")).alias("cuisine"), "restaurant_city")
    # pre-aggregate per restaurant before the join: a chain outlet is one row, not 8 % of orders
    per_restaurant = delivered(orders).groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("_n"), cents_sum("total_amount").alias("_cents"))
    j = per_restaurant.join(r, "restaurant_id", "inner")
    return j.groupBy("cuisine", "restaurant_city").agg(
        F.sum("_n").cast("bigint").alias("orders"),
        (F.sum("_cents").cast("decimal(38,0)") / 100).cast("decimal(18,2)").alias("revenue"))


def overflows(dims: dict[str, DataFrame], lengths: dict[str, dict[str, int]] = DECLARED_LENGTHS
              ) -> DataFrame:
    """Values longer than their declared length, in Unicode characters."""
    parts = []
    for table, cols in lengths.items():
        values = F.array(*[F.struct(F.lit(col).alias("column_name"), F.char_length(col).cast("int").alias("length"),
                                    F.lit(limit).alias("most")) for col, limit in cols.items()])
        parts.append(dims[table].select(F.lit(table).alias("table_name"), "id", F.inline(values))
                     .filter("length > most").drop("most"))
    return reduce(DataFrame.unionByName, parts)


def distinct_diners(feed: DataFrame, lg_k: int = 14) -> DataFrame:
    """Exact distinct orders and approximate distinct diners per restaurant.

    Diners come from a DataSketches HLL sketch (exact coupons while small,
    about 0.8 % relative error at lg_k = 14 beyond); NULL customers are left out.
    The two figures are aggregated apart, so that sketches are made from the feed
    itself and not once per distinct order.
    """
    exact = feed.select("restaurant_id", "order_id").distinct().groupBy("restaurant_id").agg(
        F.count("order_id").alias("orders"))
    estimate = feed.groupBy("restaurant_id").agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k))
                                                 .cast("double").alias("diners"))
    return exact.unionByName(estimate, allowMissingColumns=True).groupBy("restaurant_id").agg(
        F.max("orders").alias("orders"), F.coalesce(F.max("diners"), F.lit(0.0)).alias("diners"))


def retention_cohorts(orders: DataFrame) -> DataFrame:
    """Diners by the month of their first delivered order, and how many of them order again in each later month."""
    month = (F.year("order_ts") * 12 + F.month("order_ts") - 1).alias("month")
    active = delivered(orders).filter(F.col("customer_id").isNotNull()).groupBy("customer_id", month).agg(
        F.count(F.lit(1)).alias("orders"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    cohorts = active.withColumn("first", first).groupBy("first", "month").agg(
        F.count(F.lit(1)).alias("diners"), F.sum("orders").alias("orders"))
    size = F.max(F.when(F.col("month") == F.col("first"), F.col("diners"))).over(Window.partitionBy("first"))
    return cohorts.select(
        F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1).alias("cohort_month"),
        (F.col("month") - F.col("first")).cast("int").alias("months_since"), "diners", "orders",
        (F.col("diners") / size).alias("share"))

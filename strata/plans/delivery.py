"""Food-delivery jobs over ``delivery_orders``, ``diners``, ``restaurants`` and ``riders``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import delivery, dimensions, history, quality
from strata.operators.versions import VersionedTable
from strata.session import run_dir
from strata.sources.tables import read_table


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-state order table: latest status per order."""
    return delivery.current_orders(read_table(spark, data_dir, "delivery_orders"))


def merge_orders(table: VersionedTable, feed: DataFrame) -> DataFrame:
    """Upserts a status feed into the stored order table, by ``order_id``.

    New orders are inserted; a stored one is replaced only by a later status.
    Without either, no version is written.
    """
    incoming = delivery.current_orders(feed)
    if table.latest() is None:
        return table.read(table.write(incoming, "WRITE"))
    stored = table.read(table.latest())
    known = stored.select(F.col("order_id").alias("_id"), F.col("updated_at").alias("_at"))
    not_later = F.col("order_id").eqNullSafe(F.col("_id")) & (
        F.col("updated_at").isNull() | F.coalesce(F.col("updated_at") <= F.col("_at"), F.lit(False)))
    if incoming.join(known, not_later, "left_anti").isEmpty():
        return stored
    return table.read(table.write(delivery.upsert_latest(stored, incoming, "order_id", "updated_at"), "UPSERT"))


def upsert_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order table as stored after its status feed was merged."""
    table = VersionedTable(spark, run_dir(spark, "orders"))
    return merge_orders(table, read_table(spark, data_dir, "delivery_orders"))


def build_dim_diner(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.dim_customer(read_table(spark, data_dir, "diners"))


def build_dim_restaurant(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.dim_restaurant(read_table(spark, data_dir, "restaurants"))


def build_dim_rider(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.dim_rider(read_table(spark, data_dir, "riders"))


def food_delivery_star(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the star (three dimensions, a calendar over the order dates, the fact).

    Returns the fact as read back. Keys that miss their dimension are kept
    in the fact and reported in ``{root}/missing_keys``.
    """
    root = root or run_dir(spark, "food_delivery_star")
    cur = orders(spark, data_dir)
    dims = {
        "dim_customer": build_dim_diner(spark, data_dir),
        "dim_restaurant": build_dim_restaurant(spark, data_dir),
        "dim_rider": build_dim_rider(spark, data_dir),
    }
    for name, df in dims.items():
        df.write.mode("overwrite").parquet(f"{root}/{name}")
    delivery.delivery_fact(cur).write.mode("overwrite").parquet(f"{root}/fact_deliveries")
    fact = spark.read.parquet(f"{root}/fact_deliveries")
    # the calendar spans the written fact's date keys, so the order table is derived once
    span = fact.select(F.least(F.min("order_date_key"), F.min("delivery_date_key")).alias("a"),
                       F.greatest(F.max("order_date_key"), F.max("delivery_date_key")).alias("b")
                       ).collect()[0]
    first, last = (dt.datetime.strptime(str(k), "%Y%m%d").date() for k in (span["a"], span["b"]))
    calendar = dimensions.dim_date(spark, first, last).drop("day_of_week")
    calendar.write.mode("overwrite").parquet(f"{root}/dim_date")
    missing = quality.foreign_keys(fact, "fact_deliveries", {
        col: (spark.read.parquet(f"{root}/{dim}"), dim, "id")
        for col, dim in [("customer_key", "dim_customer"), ("restaurant_key", "dim_restaurant"),
                         ("rider_key", "dim_rider")]
    })
    missing.write.mode("overwrite").parquet(f"{root}/missing_keys")
    return fact


def restaurant_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.restaurant_daily_revenue(orders(spark, data_dir))


def rider_delivery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.rider_delivery_times(orders(spark, data_dir))


def order_status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.order_status_breakdown(orders(spark, data_dir))


def cuisine_city_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.cuisine_city_revenue(orders(spark, data_dir),
                                         build_dim_restaurant(spark, data_dir))


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.overflows({
        "dim_customer": build_dim_diner(spark, data_dir),
        "dim_restaurant": build_dim_restaurant(spark, data_dir),
        "dim_rider": build_dim_rider(spark, data_dir),
    })


def approx_distinct_diners(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.distinct_diners(read_table(spark, data_dir, "delivery_orders"))


def delivered_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders with the minutes from order to hand-over."""
    done = delivery.delivered(orders(spark, data_dir)).filter(F.col("delivered_ts").isNotNull())
    return done.withColumn("minutes", delivery.minutes_between("order_ts", "delivered_ts"))


def delivery_star_history(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Orders with the customer, restaurant and rider details that were valid when they were placed.

    Writes the three type 2 dimensions and the fact; returns the fact as read back.
    """
    root = root or run_dir(spark, "delivery_star_history")
    dims = {}
    for name, table, key in [("dim_customer", "diners", "diner_id"), ("dim_restaurant", "restaurants", "restaurant_id"),
                             ("dim_rider", "riders", "rider_id")]:
        history.versions(read_table(spark, data_dir, table), key, "updated_at").write.parquet(f"{root}/{name}")
        dims[name] = spark.read.parquet(f"{root}/{name}")
    fact = orders(spark, data_dir).select("order_id", "order_ts", "customer_id", "restaurant_id", "rider_id",
                                          F.col("total_amount").try_cast("decimal(10,2)").alias("total_amount"))
    fact = history.with_valid_version(fact, "order_ts", "customer_id", dims["dim_customer"], "diner_id", {
        "customer_valid_from": "valid_from", "customer_city": "customer_city"})
    fact = history.with_valid_version(fact, "order_ts", "restaurant_id", dims["dim_restaurant"], "restaurant_id", {
        "restaurant_valid_from": "valid_from", "restaurant_name": "restaurant_name", "cuisine_type": "cuisine_type",
        "restaurant_city": "restaurant_city"})
    fact = history.with_valid_version(fact, "order_ts", "rider_id", dims["dim_rider"], "rider_id", {
        "rider_valid_from": "valid_from"})
    fact.select("order_id", "order_ts", "customer_id", "customer_valid_from", "customer_city", "restaurant_id",
                "restaurant_valid_from", "restaurant_name", "cuisine_type", "restaurant_city", "rider_id",
                "rider_valid_from", "total_amount").write.parquet(f"{root}/fact_deliveries")
    return spark.read.parquet(f"{root}/fact_deliveries")


def diner_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.retention_cohorts(orders(spark, data_dir))

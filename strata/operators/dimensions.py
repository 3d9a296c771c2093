"""Generated and lookup dimensions of the taxi star schema.

Calendars and clocks are generated with ``spark.range`` and column
expressions; they are small and fixed by their parameters (1,096 days for
2023-2025, 1,440 minutes), which is what makes them safe to broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.calendar import date_key, day_name, time_of_day
from strata.functions.labels import PAYMENT_NAMES, RATE_NAMES, VENDOR_NAMES, code_table

DEFAULT_START = dt.date(2023, 1, 1)
DEFAULT_END = dt.date(2025, 12, 31)


def dim_date(spark: SparkSession, start: dt.date = DEFAULT_START,
             end: dt.date = DEFAULT_END) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included."""
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    base = spark.range(days).select(d.alias("_d"))
    dow = F.dayofweek("_d")  # 1 = Sunday ... 7 = Saturday
    return base.select(
        date_key(F.col("_d")).alias("date_key"),
        F.date_format("_d", "yyyy-MM-dd").alias("full_date"),
        F.dayofmonth("_d").cast("int").alias("day"),
        F.month("_d").cast("int").alias("month"),
        F.date_format("_d", "MMMM").alias("month_name"),
        F.concat(F.lit("Q"), F.quarter("_d").cast("string")).alias("quarter"),
        F.year("_d").cast("int").alias("year"),
        day_name(F.col("_d")).alias("day_of_week"),
        dow.isin(1, 7).alias("is_weekend"),
        F.lit(False).alias("is_holiday"),
    )


def dim_time(spark: SparkSession) -> DataFrame:
    """One row per minute of the day; time_key = hour * 100 + minute."""
    base = spark.range(24 * 60).select(
        (F.col("id") / 60).cast("int").alias("hour"), (F.col("id") % 60).cast("int").alias("minute")
    )
    return base.select(
        (F.col("hour") * 100 + F.col("minute")).cast("int").alias("time_key"),
        F.format_string("%02d:%02d:00", "hour", "minute").alias("full_time"),
        "hour",
        "minute",
        F.when(F.col("hour") < 12, "AM").otherwise("PM").alias("period"),
        time_of_day(F.col("hour")).alias("time_of_day"),
    )


def dim_location(zones: DataFrame) -> DataFrame:
    """The zone lookup with warehouse column names; values copied exactly."""
    return zones.select(
        F.col("LocationID").cast("int").alias("location_id"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone_name"),
        F.col("service_zone"),
    )


def dim_vendor(spark: SparkSession) -> DataFrame:
    return code_table(spark, VENDOR_NAMES, "vendor_id", "vendor_name")


def dim_payment(spark: SparkSession) -> DataFrame:
    return code_table(spark, PAYMENT_NAMES, "payment_type", "payment_name")


def dim_rate(spark: SparkSession) -> DataFrame:
    return code_table(spark, RATE_NAMES, "rate_code_id", "rate_name")


def gold_dimensions(spark: SparkSession, zones: DataFrame) -> dict[str, DataFrame]:
    """The six dimensions published beside the enriched fact."""
    return {
        "dim_vendor": dim_vendor(spark),
        "dim_payment": dim_payment(spark),
        "dim_rate": dim_rate(spark),
        "dim_location": dim_location(zones),
        "dim_date": dim_date(spark),
        "dim_time": dim_time(spark),
    }

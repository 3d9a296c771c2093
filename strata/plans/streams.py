"""Streaming jobs over the landed feeds of a data folder, run to the end of their input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.session import run_dir
from strata.streaming import corrections, orders, trips


def _paths(spark: SparkSession, job: str) -> tuple[str, str]:
    root = run_dir(spark, job)
    return f"{root}/sink", f"{root}/checkpoint"


def stream_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    sink, ckpt = _paths(spark, "stream_silver")
    return trips.clean_stream(spark, data_dir, "taxi_trips.parquet", sink, ckpt)


def stream_dedup_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    sink, ckpt = _paths(spark, "stream_dedup")
    return trips.dedup_stream(spark, data_dir, "taxi_trips.parquet", sink, ckpt)


def stream_zone_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    sink, ckpt = _paths(spark, "stream_zone_revenue")
    return trips.zone_hourly_revenue_stream(spark, data_dir, "taxi_trips.parquet", sink, ckpt)


def stream_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    sink, ckpt = _paths(spark, "stream_orders")
    return orders.order_state_stream(spark, data_dir, "delivery_orders.parquet", sink, ckpt)


def stream_late_trip_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly zone revenue from the trip feed and the feed of its corrections."""
    sink, ckpt = _paths(spark, "stream_corrected_revenue")
    return corrections.corrected_revenue_stream(
        spark, data_dir, "taxi_trips.parquet", "trip_corrections.parquet", sink, ckpt)

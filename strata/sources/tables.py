"""Declared schemas of the raw feeds and readers for a folder of Parquet tables.

Raw feeds are read with a declared schema rather than the file footer, so a
month delivered with a drifted type fails loudly instead of changing silver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _D, _S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
_TS, _DT, _B = T.TimestampNTZType(), T.DateType(), T.BooleanType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


TRIPS_SCHEMA = _schema(
    ("trip_id", _L),
    ("VendorID", _I),
    ("tpep_pickup_datetime", _TS),
    ("tpep_dropoff_datetime", _TS),
    ("passenger_count", _L),
    ("trip_distance", _D),
    ("RatecodeID", _L),
    ("store_and_fwd_flag", _S),
    ("PULocationID", _I),
    ("DOLocationID", _I),
    ("payment_type", _L),
    ("fare_amount", _D),
    ("extra", _D),
    ("mta_tax", _D),
    ("tip_amount", _D),
    ("tolls_amount", _D),
    ("improvement_surcharge", _D),
    ("total_amount", _D),
    ("congestion_surcharge", _D),
    ("Airport_fee", _D),
    ("source_file", _S),
)

CORRECTIONS_SCHEMA = T.StructType([*TRIPS_SCHEMA.fields, T.StructField("corrected_at", _TS)])

ZONES_SCHEMA = _schema(("LocationID", _I), ("Borough", _S), ("Zone", _S), ("service_zone", _S))

CUSTOMER_DIM_SCHEMA = _schema(
    ("surrogate_key", _L),
    ("customer_id", _L),
    ("name", _S),
    ("city", _S),
    ("department", _S),
    ("start_date", _S),
    ("end_date", _S),
    ("is_current", _B),
)

CUSTOMER_UPDATES_SCHEMA = _schema(
    ("customer_id", _L), ("name", _S), ("city", _S), ("department", _S), ("batch_date", _DT)
)

CUSTOMER_CHANGES_SCHEMA = _schema(
    ("customer_id", _L), ("name", _S), ("city", _S), ("department", _S), ("is_deleted", _B), ("batch_date", _DT)
)

DINERS_SCHEMA = _schema(
    ("diner_id", _L),
    ("customer_name", _S),
    ("customer_city", _S),
    ("customer_email", _S),
    ("updated_at", _TS),
)

RESTAURANTS_SCHEMA = _schema(
    ("restaurant_id", _L),
    ("restaurant_name", _S),
    ("cuisine_type", _S),
    ("restaurant_city", _S),
    ("updated_at", _TS),
)

RIDERS_SCHEMA = _schema(("rider_id", _L), ("rider_name", _S), ("rider_phone", _S), ("updated_at", _TS))

ORDERS_SCHEMA = _schema(
    ("order_id", _L),
    ("customer_id", _L),
    ("restaurant_id", _L),
    ("rider_id", _L),
    ("order_ts", _TS),
    ("delivered_ts", _TS),
    ("items_ordered", _I),
    ("total_amount", _D),
    ("delivery_fee", _D),
    ("order_status", _S),
    ("payment_method", _S),
    ("updated_at", _TS),
)

SCHEMAS = {
    "taxi_trips": TRIPS_SCHEMA,
    "trip_corrections": CORRECTIONS_SCHEMA,
    "taxi_zones": ZONES_SCHEMA,
    "customer_dim": CUSTOMER_DIM_SCHEMA,
    "customer_updates": CUSTOMER_UPDATES_SCHEMA,
    "customer_changes": CUSTOMER_CHANGES_SCHEMA,
    "diners": DINERS_SCHEMA,
    "restaurants": RESTAURANTS_SCHEMA,
    "riders": RIDERS_SCHEMA,
    "delivery_orders": ORDERS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_trips")


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_zones")

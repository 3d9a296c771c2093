"""Typed, empty warehouse tables of the taxi and food-delivery star schemas.

The tables are created in the session catalog as Parquet tables. Spark keeps
``VARCHAR(n)`` lengths and enforces them on insert; key constraints are not
enforced by Parquet tables, so each table's keys are recorded in its
properties and checked by ``strata.operators.quality`` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# table -> (column DDL, primary key, {foreign key column: referenced table})
TAXI_TABLES = {
    "dim_vendor": ("vendor_key INT NOT NULL, vendor_name VARCHAR(100)", "vendor_key", {}),
    "dim_rate": ("rate_key INT NOT NULL, rate_description VARCHAR(50)", "rate_key", {}),
    "dim_location": ("location_key INT NOT NULL, borough VARCHAR(50), zone_name VARCHAR(100), "
                     "service_zone VARCHAR(50)", "location_key", {}),
    "dim_date": ("date_key INT NOT NULL, full_date DATE, day INT, month INT, "
                 "month_name VARCHAR(10), quarter VARCHAR(5), year INT, is_weekend BOOLEAN, "
                 "is_holiday BOOLEAN, day_of_week VARCHAR(10)", "date_key", {}),
    "dim_time": ("time_key INT NOT NULL, full_time STRING, hour INT, minute INT, "
                 "period VARCHAR(5), time_of_day VARCHAR(20)", "time_key", {}),
    "dim_payment_type": ("code INT NOT NULL, description VARCHAR(50)", "code", {}),
    "fact_taxi_trips": (
        "trip_id BIGINT NOT NULL, PULocation_Key INT, DOLocation_Key INT, pickup_date_Key INT, "
        "pickup_time_Key INT, dropoff_date_Key INT, dropoff_time_Key INT, payment_Key INT, "
        "vendor_Key INT, ratecode_Key INT, passenger_count INT, trip_distance DECIMAL(10,3), "
        "fare_amount DECIMAL(10,2), extra DECIMAL(10,2), mta_tax DECIMAL(10,2), "
        "tip_amount DECIMAL(10,2), tolls_amount DECIMAL(10,2), "
        "improvement_surcharge DECIMAL(10,2), total_amount DECIMAL(10,2), "
        "store_and_fwd_flag VARCHAR(1)",
        "trip_id",
        {"PULocation_Key": "dim_location", "DOLocation_Key": "dim_location",
         "pickup_date_Key": "dim_date", "dropoff_date_Key": "dim_date",
         "pickup_time_Key": "dim_time", "dropoff_time_Key": "dim_time",
         "payment_Key": "dim_payment_type", "vendor_Key": "dim_vendor",
         "ratecode_Key": "dim_rate"},
    ),
}

# The ids of customers, restaurants and riders are as wide as in their feeds.
FOOD_TABLES = {
    "dim_customer": ("id BIGINT NOT NULL, customer_name VARCHAR(100), customer_city VARCHAR(30), "
                     "customer_email VARCHAR(50)", "id", {}),
    "dim_restaurant": ("id BIGINT NOT NULL, restaurant_name VARCHAR(100), cuisine_type VARCHAR(30), "
                       "restaurant_city VARCHAR(30)", "id", {}),
    "dim_rider": ("id BIGINT NOT NULL, rider_name VARCHAR(100), rider_phone VARCHAR(15)", "id", {}),
    "dim_date": ("date_key INT NOT NULL, full_date DATE, day INT, month INT, "
                 "month_name VARCHAR(10), quarter VARCHAR(10), year INT, is_weekend BOOLEAN, "
                 "is_holiday BOOLEAN", "date_key", {}),
    "fact_deliveries": (
        "order_id BIGINT NOT NULL, customer_key BIGINT, restaurant_key BIGINT, rider_key BIGINT, "
        "order_date_key INT, delivery_date_key INT, items_ordered INT, "
        "total_amount DECIMAL(10,2), delivery_fee DECIMAL(10,2), order_status VARCHAR(30), "
        "payment_method VARCHAR(50)",
        "order_id",
        {"customer_key": "dim_customer", "restaurant_key": "dim_restaurant",
         "rider_key": "dim_rider", "order_date_key": "dim_date",
         "delivery_date_key": "dim_date"},
    ),
}

SCHEMAS = {"taxi_dw": TAXI_TABLES, "food_dw": FOOD_TABLES}


def create_star_tables(spark: SparkSession, location: str, replace: bool = True) -> DataFrame:
    """Create both schemas' tables under ``location``; list their columns and keys.

    Tables are external (their folders are under ``location``), so dropping
    an earlier definition never deletes files this call did not write.
    """
    for db, tables in SCHEMAS.items():
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{location}/{db}.db'")
        for name, (cols, pk, fks) in tables.items():
            if replace:
                spark.sql(f"DROP TABLE IF EXISTS {db}.{name}")
            props = {"primary_key": pk, **{f"foreign_key.{c}": t for c, t in fks.items()}}
            tblprops = ", ".join(f"'{k}' = '{v}'" for k, v in props.items())
            spark.sql(f"CREATE TABLE IF NOT EXISTS {db}.{name} ({cols}) USING parquet "
                      f"LOCATION '{location}/{db}/{name}' TBLPROPERTIES ({tblprops})")
    rows = []
    for db, tables in SCHEMAS.items():
        for name, (_, pk, fks) in tables.items():
            for c in spark.catalog.listColumns(f"{db}.{name}"):
                key = "primary" if c.name == pk else (f"foreign:{fks[c.name]}" if c.name in fks
                                                      else None)
                rows.append((db, name, c.name, c.dataType, c.nullable, key))
    return spark.createDataFrame(
        rows, "database string, table_name string, column_name string, data_type string, "
              "nullable boolean, key string")

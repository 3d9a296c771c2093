"""Key checks across the trip, customer and delivery feeds of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import quality
from strata.sources.tables import read_table

# (table, key column) pairs whose keys are declared unique.
PRIMARY_KEYS = [
    ("taxi_trips", "trip_id"),
    ("taxi_zones", "LocationID"),
    ("customer_dim", "surrogate_key"),
    ("diners", "diner_id"),
    ("restaurants", "restaurant_id"),
    ("riders", "rider_id"),
    ("delivery_orders", "order_id"),
]

# (child table, child column, parent table, parent column, parent is a small lookup).
FOREIGN_KEYS = [
    ("taxi_trips", "PULocationID", "taxi_zones", "LocationID", True),
    ("taxi_trips", "DOLocationID", "taxi_zones", "LocationID", True),
    ("delivery_orders", "customer_id", "diners", "diner_id", False),
    ("delivery_orders", "restaurant_id", "restaurants", "restaurant_id", False),
    ("delivery_orders", "rider_id", "riders", "rider_id", False),
]


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.union_all([
        quality.primary_key(read_table(spark, data_dir, t), t, k) for t, k in PRIMARY_KEYS
    ])


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reference of each child table checked in one scan of that table."""
    children: dict[str, dict] = {}
    small: dict[str, bool] = {}
    for c, cc, p, pc, is_small in FOREIGN_KEYS:
        children.setdefault(c, {})[cc] = (read_table(spark, data_dir, p), p, pc)
        small[c] = small.get(c, True) and is_small
    return quality.union_all([
        quality.foreign_keys(read_table(spark, data_dir, c), c, refs, small[c])
        for c, refs in children.items()
    ])

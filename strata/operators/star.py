"""Fact tables of the taxi star schema.

The enriched fact denormalises every label into the trip row so reports need
no joins. Code labels are literal maps evaluated in the projection; the zone
lookup is joined twice (pickup and dropoff roles) as a broadcast hash join
after its size is checked, so the fact itself is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.calendar import date_key, time_key
from strata.functions.labels import PAYMENT_NAMES, RATE_NAMES, VENDOR_NAMES, label_of
from strata.operators.keys import consecutive_ids
from strata.operators.quality import foreign_keys
from strata.session import checked_broadcast

FACT_COLUMNS = [
    "trip_surrogate_key", "vendor_id", "vendor_name", "pickup_location_id", "pickup_borough",
    "pickup_zone", "pickup_service_zone", "dropoff_location_id", "dropoff_borough",
    "dropoff_zone", "dropoff_service_zone", "rate_code_id", "rate_name", "payment_type",
    "payment_name", "pickup_datetime", "dropoff_datetime", "pickup_date", "pickup_year",
    "pickup_month", "trip_duration_mins", "passenger_count", "trip_distance", "fare_amount",
    "tip_amount", "tolls_amount", "total_amount", "congestion_surcharge", "airport_fee",
]


def _role(zones: DataFrame, role: str) -> DataFrame:
    """The zone lookup renamed for one role (pickup or dropoff)."""
    return zones.select(
        F.col("LocationID").alias(f"_{role}_id"),
        F.col("Borough").alias(f"{role}_borough"),
        F.col("Zone").alias(f"{role}_zone"),
        F.col("service_zone").alias(f"{role}_service_zone"),
    )


def enrich_trips(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """One fact row per silver row with vendor, payment, rate and zone labels.

    Left joins keep rows whose codes have no label. A repeated LocationID in
    the lookup fans rows out, which the row-parity gate then reports.
    """
    zones = checked_broadcast(zones)
    pu, do = _role(zones, "pickup"), _role(zones, "dropoff")
    j = silver.join(pu, silver["pickup_location_id"] == pu["_pickup_id"], "left")
    j = j.join(do, j["dropoff_location_id"] == do["_dropoff_id"], "left")
    j = j.select(
        "*",
        F.monotonically_increasing_id().alias("trip_surrogate_key"),
        label_of(F.col("vendor_id"), VENDOR_NAMES).alias("vendor_name"),
        label_of(F.col("rate_code_id"), RATE_NAMES).alias("rate_name"),
        label_of(F.col("payment_type"), PAYMENT_NAMES).alias("payment_name"),
    )
    return j.select(*FACT_COLUMNS)


KEYED_FACT_MONEY = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                    "improvement_surcharge", "total_amount"]


def keyed_trips(silver: DataFrame) -> DataFrame:
    """Warehouse trip fact: dimension keys and typed decimal measures.

    trip_id numbers the rows 1..N without gaps; values that do not fit their
    declared decimal type become NULL (``try_cast``).
    """
    pick, drop = F.col("pickup_datetime"), F.col("dropoff_datetime")
    keyed = silver.select(
        F.col("pickup_location_id").alias("PULocation_Key"),
        F.col("dropoff_location_id").alias("DOLocation_Key"),
        date_key(pick).alias("pickup_date_Key"),
        time_key(pick).alias("pickup_time_Key"),
        date_key(drop).alias("dropoff_date_Key"),
        time_key(drop).alias("dropoff_time_Key"),
        F.col("payment_type").alias("payment_Key"),
        F.col("vendor_id").alias("vendor_Key"),
        F.col("rate_code_id").alias("ratecode_Key"),
        "passenger_count",
        F.col("trip_distance").try_cast("decimal(10,3)").alias("trip_distance"),
        *[F.col(c).try_cast("decimal(10,2)").alias(c) for c in KEYED_FACT_MONEY],
        "store_and_fwd_flag",
    )
    return consecutive_ids(keyed, "trip_id").select("trip_id", *keyed.columns)


def keyed_fact_missing_keys(fact: DataFrame, dims: dict[str, tuple[DataFrame, str]],
                            references: dict[str, str]) -> DataFrame:
    """Per foreign key of the keyed fact: rows and distinct values with no dimension row.

    ``dims`` maps a dimension name to (rows, key column); ``references`` maps
    a fact column to the dimension it points to.
    """
    return foreign_keys(fact, "fact_taxi_trips", {
        col: (dims[dim][0], dim, dims[dim][1]) for col, dim in references.items()})

"""Cleaning rules at their boundaries: one made-up valid trip, one field changed at a time."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.operators import clean, quality, reports
from strata.sources.tables import TRIPS_SCHEMA

PICKUP = dt.datetime(2024, 1, 15, 12, 0, 0)

# a made-up trip that passes every rule
BASE = dict(trip_id=1, VendorID=1, tpep_pickup_datetime=PICKUP,
            tpep_dropoff_datetime=PICKUP + dt.timedelta(minutes=10), passenger_count=1,
            trip_distance=2.0, RatecodeID=1, store_and_fwd_flag="N", PULocationID=10,
            DOLocationID=20, payment_type=1, fare_amount=12.0, extra=0.0, mta_tax=0.5,
            tip_amount=2.0, tolls_amount=0.0, improvement_surcharge=1.0, total_amount=15.5,
            congestion_surcharge=0.0, Airport_fee=0.0, source_file="trips_2024-01.parquet")


def _kept(spark, **change) -> bool:
    row = {**BASE, **change}
    df = spark.createDataFrame([tuple(row[f] for f in TRIPS_SCHEMA.fieldNames())], TRIPS_SCHEMA)
    return clean.clean_trips(df).count() == 1


def _seconds(s: int) -> dict:
    return {"tpep_dropoff_datetime": PICKUP + dt.timedelta(seconds=s)}


@pytest.mark.parametrize("change,kept", [
    ({}, True),
    ({"fare_amount": None}, False), ({"fare_amount": -1.0}, False), ({"fare_amount": 0.0}, False),
    ({"fare_amount": 0.004}, False), ({"fare_amount": float("nan")}, False),
    ({"fare_amount": 0.005}, True), ({"fare_amount": 0.01}, True),
    ({"total_amount": None}, False), ({"total_amount": 0.004}, False),
    ({"total_amount": float("nan")}, False), ({"total_amount": 0.005}, True),
    ({"trip_distance": None}, False), ({"trip_distance": 0.0}, False),
    ({"trip_distance": 0.004}, False), ({"trip_distance": 499.996}, False),
    ({"trip_distance": 500.0}, False), ({"trip_distance": 0.01}, True),
    ({"trip_distance": 499.99}, True),
    ({"passenger_count": None}, False), ({"passenger_count": 0}, False),
    ({"passenger_count": 7}, False), ({"passenger_count": 1}, True), ({"passenger_count": 6}, True),
    (_seconds(-60), False), (_seconds(0), False), (_seconds(18000), False),
    (_seconds(1), True), (_seconds(17999), True),
    ({"tpep_pickup_datetime": dt.datetime(2023, 12, 31, 23, 59, 59),
      "tpep_dropoff_datetime": dt.datetime(2024, 1, 1, 0, 9, 59)}, False),
    ({"tpep_pickup_datetime": dt.datetime(2024, 2, 1, 0, 0, 0),
      "tpep_dropoff_datetime": dt.datetime(2024, 2, 1, 0, 10, 0)}, False),
    ({"tpep_pickup_datetime": dt.datetime(2024, 1, 1, 0, 0, 0),
      "tpep_dropoff_datetime": dt.datetime(2024, 1, 1, 0, 10, 0)}, True),
    ({"tpep_pickup_datetime": dt.datetime(2024, 1, 31, 23, 59, 59),
      "tpep_dropoff_datetime": dt.datetime(2024, 2, 1, 0, 9, 59)}, True),
    ({"VendorID": 6, "RatecodeID": 99, "payment_type": 0, "PULocationID": 266}, True),
    ({"VendorID": None, "RatecodeID": None, "PULocationID": None}, True),
])
def test_rule_boundaries(spark, change, kept):
    assert _kept(spark, **change) is kept


def test_rounded_values_and_duration(spark):
    row = {**BASE, "fare_amount": 1.005, "trip_distance": 2.675, **_seconds(601)}
    df = spark.createDataFrame([tuple(row[f] for f in TRIPS_SCHEMA.fieldNames())], TRIPS_SCHEMA)
    out = clean.clean_trips(df).collect()[0]
    assert (out["fare_amount"], out["trip_distance"], out["trip_duration_mins"]) == (
        1.01, 2.68, 10.02)


def test_distance_bands_fall_to_the_lower_band(spark):
    df = spark.createDataFrame([(1.0,), (3.0,), (10.0,), (10.01,)], "d double")
    got = [r[0] for r in df.select(reports.distance_band(F.col("d"))).collect()]
    assert got == ["Short (0-1 mile)", "Medium (1-3 miles)", "Long (3-10 miles)",
                   "Very Long (10+ miles)"]


def test_empty_input(spark):
    empty = spark.createDataFrame([], TRIPS_SCHEMA)
    assert clean.clean_trips(empty).count() == 0
    assert clean.quarantined_trips(empty).count() == 0
    assert reports.vendor_summary(clean.clean_trips(empty)).count() == 0
    report = quality.rule_violations(empty).collect()
    assert all(r["observed"] == 0 and r["passed"] for r in report)


money = st.one_of(st.none(), st.just(float("nan")),
                  st.floats(min_value=-50, max_value=600, allow_nan=False).map(lambda x: round(x, 3)))


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(money, money, money, st.one_of(st.none(), st.integers(-1, 9)),
                          st.integers(-120, 20000), st.integers(-40, 40)),
                min_size=0, max_size=25))
def test_kept_plus_quarantined_is_the_input(spark, rows):
    # made-up trips: random fares, totals, distances, riders, durations and pickup offsets
    data = []
    for i, (fare, total, dist, pax, secs, days) in enumerate(rows):
        pickup = PICKUP + dt.timedelta(days=days)
        data.append({**BASE, "trip_id": i, "fare_amount": fare, "total_amount": total,
                     "trip_distance": dist, "passenger_count": pax,
                     "tpep_pickup_datetime": pickup,
                     "tpep_dropoff_datetime": pickup + dt.timedelta(seconds=secs)})
    df = spark.createDataFrame([tuple(r[f] for f in TRIPS_SCHEMA.fieldNames()) for r in data],
                               TRIPS_SCHEMA)
    kept = {r["trip_id"] for r in clean.clean_trips(df).collect()}
    rejected = {r["trip_id"]: r["reasons"] for r in clean.quarantined_trips(df).collect()}
    assert kept.isdisjoint(rejected)
    assert kept | set(rejected) == set(range(len(rows)))
    assert all(reasons for reasons in rejected.values())

"""Approximate aggregates and estimation models over clean trips and delivered orders.

Models train on January to May and score June. Features are plain columns
and calendar parts; every model is a per-group linear fit
(``strata.operators.models``), so training is one aggregation pass.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import models
from strata.plans.delivery import delivered_minutes
from strata.plans.taxi import silver
from strata.session import checked_broadcast, shared_dir
from strata.sources.tables import zones

SPLIT = "2024-06-01"
SCORED_END = "2024-07-01"


def _split(df: DataFrame, ts: str) -> tuple[DataFrame, DataFrame]:
    t = F.col(ts)
    return df.filter(t < F.lit(SPLIT).cast("timestamp_ntz")), df.filter(
        (t >= F.lit(SPLIT).cast("timestamp_ntz")) & (t < F.lit(SCORED_END).cast("timestamp_ntz")))


@contextmanager
def _clean_trips_kept(spark: SparkSession, data_dir: str, *columns: str):
    """The named columns of clean trips, with id and pickup time, persisted while a model makes its passes over them (statistics,
    residuals, scoring); the predictions are checkpointed before the cache is released."""
    shared_dir(spark)
    trips_df = silver(spark, data_dir).select("trip_id", "pickup_datetime", *columns).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield trips_df
    finally:
        trips_df.unpersist()


def approx_fare_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th-percentile fare per pickup zone (rank error about 1/accuracy)."""
    g = silver(spark, data_dir).groupBy("pickup_location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx("fare_amount", [0.5, 0.9], accuracy).alias("_q"))
    return g.select("pickup_location_id", "trips", F.col("_q")[0].alias("fare_p50"),
                    F.col("_q")[1].alias("fare_p90"))


def approx_distinct_routes(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Distinct (pickup, dropoff) zone pairs per day, from a mergeable HLL sketch.

    The DataSketches HLL sketch keeps exact hash coupons while a group is
    small, so a quiet day is counted (almost surely) exactly; past that its
    relative error is about 1.04 / sqrt(2^lg_k) (0.8 % at lg_k = 14).
    """
    pair = F.col("pickup_location_id").cast("long") * (1 << 32) + F.col(
        "dropoff_location_id").cast("long")
    g = silver(spark, data_dir).groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("trips"), F.hll_sketch_agg(pair, lg_k).alias("_s"))
    return g.select("pickup_date", "trips",
                    F.hll_sketch_estimate("_s").cast("double").alias("routes"))


def _trip_features(df: DataFrame) -> DataFrame:
    return df.withColumn("pickup_hour", F.hour("pickup_datetime")).withColumn(
        "weekend", F.dayofweek("pickup_datetime").isin(1, 7))


def fare_estimate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare from distance and duration, one fit per rate code."""
    with _clean_trips_kept(spark, data_dir, "rate_code_id", "trip_distance", "trip_duration_mins",
                           "fare_amount") as trips_df:
        train, scored = _split(trips_df, "pickup_datetime")
        m = models.fit_grouped_ols(train, ["rate_code_id"], ["trip_distance", "trip_duration_mins"],
                                   "fare_amount", median_offset=True)
        return models.predict(m, scored, "predicted_fare").select(
            "trip_id", "predicted_fare").checkpoint()


def zone_pace(train: DataFrame, zone_col: str, prior_miles: float = 20.0) -> tuple[DataFrame, float]:
    """Learned minutes per mile of each zone and overall.

    Each zone counts ``prior_miles`` at the overall pace beside its own trips.
    """
    shared_dir(train.sparkSession)
    # one row per zone, computed once: the overall pace and the broadcast check both read it
    per_zone = train.groupBy(zone_col).agg(
        F.sum("trip_duration_mins").alias("_minutes"), F.sum("trip_distance").alias("_miles")).checkpoint()
    overall = float(per_zone.agg(F.sum("_minutes") / F.sum("_miles")).collect()[0][0] or 0)
    pace = (F.col("_minutes") + overall * prior_miles) / (F.col("_miles") + prior_miles)
    return per_zone.select(zone_col, pace.alias("_pace")), overall


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes from distance and the pickup zone's learned pace, one fit per hour and day type.

    Traffic sets the pace by hour and weekday/weekend; the zone's typical
    minutes per mile (a feature learned from training trips, one row per
    zone) carries where the trip starts.
    """
    with _clean_trips_kept(spark, data_dir, "pickup_location_id", "trip_distance",
                           "trip_duration_mins") as trips_df:
        train, scored = _split(_trip_features(trips_df), "pickup_datetime")
        pace, overall = zone_pace(train, "pickup_location_id")
        pace = checked_broadcast(pace)

        def with_pace(df: DataFrame) -> DataFrame:
            return df.join(pace, "pickup_location_id", "left").withColumn(
                "paced_distance", F.col("trip_distance") * F.coalesce("_pace", F.lit(overall)))

        m = models.fit_grouped_ols(with_pace(train), ["pickup_hour", "weekend"],
                                   ["trip_distance", "paced_distance"], "trip_duration_mins",
                                   median_offset=True)
        return models.predict(m, with_pace(scored), "predicted_minutes").select(
            "trip_id", "predicted_minutes").checkpoint()


def tip_amount_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tip on card-paid trips from the fare and tolls, one fit per vendor."""
    with _clean_trips_kept(spark, data_dir, "payment_type", "vendor_id", "fare_amount", "tolls_amount",
                           "tip_amount") as trips_df:
        train, scored = _split(trips_df.filter(F.col("payment_type") == 1), "pickup_datetime")
        m = models.fit_grouped_ols(train, ["vendor_id"], ["fare_amount", "tolls_amount"],
                                   "tip_amount", median_offset=True)
        return models.predict(m, scored, "predicted_tip").select(
            "trip_id", "predicted_tip").checkpoint()


def delivery_eta_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes to hand-over from items and the hour's typical wait, one fit per restaurant.

    The hour enters as a learned feature: the mean training minutes of orders
    placed in that hour of the day (rush hours differ from quiet ones).
    """
    done = delivered_minutes(spark, data_dir).withColumn("order_hour", F.hour("order_ts"))
    train, scored = _split(done, "order_ts")
    hourly = train.groupBy("order_hour").agg(F.avg("minutes").alias("hour_minutes"))
    train = train.join(F.broadcast(hourly), "order_hour", "left")
    scored = scored.join(F.broadcast(hourly), "order_hour", "left")
    m = models.fit_grouped_ols(train, ["restaurant_id"], ["items_ordered", "hour_minutes"],
                               "minutes", median_offset=True)
    return models.predict(m, scored, "predicted_minutes").select("order_id", "predicted_minutes")




def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected trips per pickup zone for each day of June, from the trips of January to May."""
    return models.forecast_zone_demand(silver(spark, data_dir), zones(spark, data_dir), "2024-01-01", SPLIT, 30)

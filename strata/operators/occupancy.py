"""How many trips are under way at the same moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def peak_in_progress(trips: DataFrame) -> DataFrame:
    """``vendor_id``, ``day``, ``peak_trips`` and ``peak_at``: each vendor's busiest moment of every day.

    A trip counts from its pickup to just before its dropoff, on each day that it
    touches. Starts and ends are summed up in order of time: first within each
    minute, then over the minutes of a day, so that no task holds a vendor's whole
    day. Repeated rows count once.
    """
    trips = trips.distinct().filter("pickup_datetime < dropoff_datetime")
    last = F.to_date(F.col("dropoff_datetime") - F.expr("INTERVAL 1 MICROSECOND"))
    days = trips.select("vendor_id", "pickup_datetime", "dropoff_datetime", F.explode(F.sequence(
        F.to_date("pickup_datetime"), last)).alias("day"))
    begins = F.greatest("pickup_datetime", F.col("day").cast("timestamp_ntz"))
    event = F.explode(F.array(F.struct(begins.alias("at"), F.lit(1).alias("change")),
                              F.struct(F.col("dropoff_datetime").alias("at"), F.lit(-1).alias("change"))))
    changes = (days.select("vendor_id", "day", event.alias("e")).filter(F.to_date("e.at") == F.col("day"))
               .groupBy("vendor_id", "day", "e.at").agg(F.sum("e.change").alias("change")))
    minute = F.date_trunc("minute", "at")
    so_far = F.sum("change").over(Window.partitionBy("vendor_id", "day", minute).orderBy("at"))
    # the first moment with the most trips, as the least pair of trips (negated) and time
    minutes = changes.withColumn("trips", so_far).groupBy("vendor_id", "day", minute.alias("minute")).agg(
        F.sum("change").alias("change"), F.min(F.struct((-F.col("trips")).alias("less"), "at")).alias("top"))
    before = F.coalesce(F.sum("change").over(Window.partitionBy("vendor_id", "day").orderBy("minute").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    peak = F.min(F.struct((F.col("top.less") - F.col("before")).alias("less"), "top.at"))
    return minutes.withColumn("before", before).groupBy("vendor_id", "day").agg(peak.alias("p")).select(
        "vendor_id", "day", (-F.col("p.less")).alias("peak_trips"), F.col("p.at").alias("peak_at"))

"""How reported months change as corrected trip records come in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.calendar import year_month
from strata.functions.money import cents
from strata.operators import clean


def restatements(trips: DataFrame, corrections: DataFrame) -> DataFrame:
    """Trips and revenue of each ``pickup_month`` after every ``known_month`` that changed them.

    A trip counts from the month of its file until its first correction, and a
    correction from its month until the next one of that trip. So every record
    enters the books once and leaves them at most once, and the state of a month
    is a running sum over these few changes. A correction that fails the cleaning
    rules still replaces what was there.
    """
    latest = F.max_by(F.struct("pickup_month", "cents", "valid"), "corrected_at")
    corrected = (clean.standardize(corrections, carry=[F.col("corrected_at")])
                 .select("trip_id", "corrected_at", year_month(F.col("corrected_at")).alias("since"),
                         year_month(F.col("pickup_datetime")).alias("pickup_month"),
                         cents("fare_amount").alias("cents"), clean.is_valid().alias("valid"))
                 .groupBy("trip_id", "since").agg(latest.alias("record"))
                 .withColumn("until", F.lead("since").over(Window.partitionBy("trip_id").orderBy("since"))))
    first = corrected.groupBy("trip_id").agg(F.min("since").alias("until"))
    # a clean trip was picked up in the month of its file
    month = year_month(F.col("pickup_datetime"))
    reported = (clean.clean_trips(trips).select("trip_id", month.alias("pickup_month"), month.alias("since"),
                                                cents("fare_amount").alias("cents"))
                .join(first, "trip_id", "left").filter("until IS NULL OR since < until"))
    records = reported.drop("trip_id").unionByName(
        corrected.filter("record.valid").select("record.pickup_month", "since", "record.cents", "until"))
    steps = F.array(F.struct(F.col("since").alias("known_month"), F.lit(1).alias("trips"), F.col("cents")),
                    F.struct(F.col("until").alias("known_month"), F.lit(-1).alias("trips"), (-F.col("cents")).alias("cents")))
    changes = (records.select("pickup_month", F.inline(steps)).filter("known_month IS NOT NULL")
               .groupBy("pickup_month", "known_month")
               .agg(F.sum("trips").alias("trips_change"), F.sum("cents").alias("cents"))
               .filter("trips_change <> 0 OR cents <> 0"))
    so_far = Window.partitionBy("pickup_month").orderBy("known_month")
    money = lambda c: (c.cast("decimal(38,0)") / 100).cast("decimal(18,2)")
    return changes.select(
        "pickup_month", "known_month", F.sum("trips_change").over(so_far).alias("trips"),
        money(F.sum("cents").over(so_far)).alias("revenue"), "trips_change", money(F.col("cents")).alias("revenue_change"))

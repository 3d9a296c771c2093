"""Hourly zone revenue that takes in corrected trip records, however late they arrive.

Landed trips and their corrections come as two streams. The state holds each
trip's few records and when they arrived, so a trip with new records shows both
what it counts for now and what it counted for before. The difference goes into
its hourly windows. Every micro-batch writes these changes and then issues the new
totals of the windows they touch, both in folders of the batch, which are
overwritten if the batch is run again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.money import cents
from strata.operators import clean
from strata.session import path_exists
from strata.sources.tables import CORRECTIONS_SCHEMA, TRIPS_SCHEMA
from strata.streaming.trips import latest_by_batch, prefer_rocksdb, read_file_stream, run_to_end


def _windowed(records: DataFrame) -> DataFrame:
    """Trip id, time of correction (null for landed rows), validity, and the window and fare of each record."""
    corrected = F.col("corrected_at") if "corrected_at" in records.columns else F.lit(None).cast("timestamp_ntz")
    micros = lambda c: F.unix_micros(c.cast("timestamp"))
    return clean.standardize(records, carry=[micros(corrected).alias("corrected_at")]).select(
        "trip_id", "corrected_at", clean.is_valid().alias("valid"), "pickup_location_id",
        micros(F.date_trunc("hour", "pickup_datetime")).alias("hour"), cents("fare_amount").alias("cents"))


def _counted(records: Column) -> Column:
    """The records of a trip that count: its latest correction, or without one all landed rows; if they are valid."""
    latest = F.array_max(F.filter(records, lambda r: r["corrected_at"].isNotNull()))
    return F.filter(F.when(latest.isNull(), records).otherwise(F.array(latest)), lambda r: r["valid"])


def _changes(records: DataFrame) -> DataFrame:
    """Signed changes (``trips`` and ``cents``) that the records of each micro-batch make to the windows."""
    # current_timestamp is the time of the micro-batch, and stays so if the batch is run again
    arrived = records.withColumn("arrived", F.current_timestamp())
    record = F.struct("corrected_at", "arrived", "valid", "pickup_location_id", "hour", "cents")
    trips = arrived.groupBy("trip_id").agg(F.collect_list(record).alias("records"))
    batch = F.array_max(F.transform("records", lambda r: r["arrived"]))
    now, before = _counted(F.col("records")), _counted(F.filter("records", lambda r: r["arrived"] < F.col("batch")))
    signed = lambda counted, sign: F.transform(counted, lambda r: F.struct(
        r["pickup_location_id"].alias("pickup_location_id"), r["hour"].alias("hour"),
        F.lit(sign).alias("trips"), (r["cents"] * sign).alias("cents")))
    return trips.withColumn("batch", batch).select(
        F.explode(F.concat(signed(now, 1), signed(before, -1))).alias("c")).select("c.*")


def _issue_totals(sink: str):
    """Writes a batch's changes per window, then the totals of those windows over all changes so far."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.groupBy("pickup_location_id", "hour").agg(
            F.sum("trips").alias("trips"), F.sum("cents").alias("cents")).filter(
            "trips <> 0 OR cents <> 0").write.mode("overwrite").parquet(
            f"{sink}/changes/batch_id={batch_id}")
        changed = spark.read.parquet(f"{sink}/changes/batch_id={batch_id}")
        totals = changed
        if path_exists(spark, f"{sink}/totals"):
            issued = spark.read.parquet(f"{sink}/totals").filter(F.col("batch_id") < batch_id)
            last = issued.join(changed.select("pickup_location_id", "hour"), ["pickup_location_id", "hour"], "left_semi") \
                .groupBy("pickup_location_id", "hour").agg(F.max_by(F.struct("trips", "cents"), "batch_id").alias("t"))
            totals = changed.unionByName(last.select("pickup_location_id", "hour", "t.*")).groupBy(
                "pickup_location_id", "hour").agg(F.sum("trips").alias("trips"), F.sum("cents").alias("cents"))
        totals.write.mode("overwrite").parquet(f"{sink}/totals/batch_id={batch_id}")
    return write


def corrected_revenue_stream(spark: SparkSession, source: str, trips: str, corrections: str, sink: str,
                             checkpoint: str, **reading: int) -> DataFrame:
    """Trips and revenue per pickup zone and hour, corrections included.

    Reads the files of ``source`` that match the patterns ``trips`` and
    ``corrections`` up to the last one there. Started again with the same ``sink``
    and ``checkpoint``, it takes in only new files. The result is the same for any
    order of the records. Windows that corrections leave empty have no row.
    """
    prefer_rocksdb(spark)
    records = _windowed(read_file_stream(spark, source, trips, TRIPS_SCHEMA, **reading)).unionByName(
        _windowed(read_file_stream(spark, source, corrections, CORRECTIONS_SCHEMA, **reading)))
    run_to_end(_changes(records).writeStream.outputMode("update").foreachBatch(_issue_totals(sink))
               .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    totals = latest_by_batch(spark, f"{sink}/totals", ["pickup_location_id", "hour"]).filter("trips > 0")
    return totals.select(
        "pickup_location_id", F.timestamp_micros("hour").cast("timestamp_ntz").alias("window_start"), "trips",
        (F.col("cents").cast("decimal(38,0)") / 100).cast("decimal(18,2)").alias("revenue"))

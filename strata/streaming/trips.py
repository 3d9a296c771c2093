"""Structured Streaming jobs over landed trip files.

* ``clean_stream``: the silver rules applied to each micro-batch, appended
  to a partitioned Parquet sink. The file sink's commit log makes the output
  exactly-once across restarts.
* ``dedup_stream``: first copy of each trip_id (state kept for the whole run).
* ``zone_hourly_revenue_stream``: one-hour event-time windows per pickup
  zone. Windows are updated in place (update mode) and every micro-batch's
  changed rows land in their own ``batch_id=`` folder, overwritten if the
  batch is replayed after a restart; the current value of a window is its
  row from the highest batch id. With no watermark every late row is
  admitted; with one, windows older than the watermark are final.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions.money import exact_sum
from strata.operators import clean
from strata.operators.delivery import latest_per_key
from strata.sources.files import matches_folder
from strata.sources.tables import TRIPS_SCHEMA

ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


# Input that one micro-batch takes, about.
BATCH_BYTES = 64 << 30


def read_file_stream(spark: SparkSession, folder: str, pattern: str, schema,
                     bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """Parquet tables of ``folder`` whose names match ``pattern``, as a stream.

    A table is one file or a folder of files, as Spark writes it.
    """
    stream = spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch)
    if matches_folder(spark, f"{folder}/{pattern}"):
        return stream.parquet(f"{folder}/{pattern}")
    return stream.option("pathGlobFilter", pattern).parquet(folder)


def read_trip_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet") -> DataFrame:
    """Landed trip files (declared schema) as a stream."""
    return read_file_stream(spark, folder, pattern, TRIPS_SCHEMA)


def prefer_rocksdb(spark: SparkSession) -> None:
    """Keep large streaming state off the JVM heap unless a provider is already chosen."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def run_to_end(query: StreamingQuery) -> None:
    """Block until an available-now query has consumed its input."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def clean_stream(spark: SparkSession, source: str, pattern: str, sink: str,
                 checkpoint: str) -> DataFrame:
    stream = read_trip_stream(spark, source, pattern)
    cleaned = clean.clean_trips(stream)
    q = (cleaned.writeStream.format("parquet").outputMode("append")
         .partitionBy("pickup_year", "pickup_month")
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(sink))
    run_to_end(q)
    return spark.read.parquet(sink).select(*clean.SILVER_COLUMNS)


def dedup_stream(spark: SparkSession, source: str, pattern: str, sink: str,
                 checkpoint: str) -> DataFrame:
    prefer_rocksdb(spark)
    stream = read_trip_stream(spark, source, pattern).dropDuplicates(["trip_id"])
    q = (stream.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(sink))
    run_to_end(q)
    return spark.read.parquet(sink).select(*TRIPS_SCHEMA.fieldNames())


def batch_folder_writer(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")
    return write


def latest_by_batch(spark: SparkSession, sink: str, key: list[str]) -> DataFrame:
    """Current rows of an update-mode sink: for each key, its row of the highest batch."""
    rows = spark.read.parquet(sink)
    cols = [c for c in rows.columns if c != "batch_id"]
    k = "_k"
    keyed = rows.withColumn(k, F.struct(*key))
    latest = latest_per_key(keyed.select(k, *cols, "batch_id"), k, "batch_id")
    return latest.select(*cols)


def zone_hourly_revenue_stream(spark: SparkSession, source: str, pattern: str, sink: str,
                               checkpoint: str, watermark: str | None = None) -> DataFrame:
    prefer_rocksdb(spark)
    cleaned = clean.clean_trips(read_trip_stream(spark, source, pattern))
    if watermark:
        cleaned = cleaned.withWatermark("pickup_datetime", watermark)
    agg = cleaned.groupBy("pickup_location_id", F.window("pickup_datetime", "1 hour")).agg(
        F.count(F.lit(1)).alias("trips"),
        exact_sum("fare_amount").alias("revenue"),
    ).select("pickup_location_id", F.col("window.start").alias("window_start"), "trips",
             "revenue")
    q = (agg.writeStream.outputMode("update").foreachBatch(batch_folder_writer(sink))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_end(q)
    return latest_by_batch(spark, sink, ["pickup_location_id", "window_start"])

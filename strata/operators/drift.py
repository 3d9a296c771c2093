"""How far the values of a monthly trip file are distributed differently from those of the file before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.clean import file_period
from strata.session import checked_broadcast

CODES = ["VendorID", "passenger_count", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID",
         "payment_type"]
MEASURES = ["trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
            "improvement_surcharge", "total_amount", "congestion_surcharge", "Airport_fee"]


def file_drift(raw: DataFrame) -> DataFrame:
    """``source_month``, ``column`` and ``difference`` (0 to 1) of every file but the first.

    Codes differ by half the sum of the differences between the shares of their
    values, NULL included. Measures differ by the greatest distance between the two
    cumulative distributions, with NULL below and NaN above all numbers. Rows are
    reduced to counts per value in one scan; the cumulative sums run within each
    whole number first and then over these, so no task holds all values of a column.
    """
    in_order = Window.orderBy("source_file")   # one row per file
    files = raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("size")).select(
        "source_file", "size", F.lag("size").over(in_order).alias("size_before"),
        F.lead("source_file").over(in_order).alias("next_file"), F.lead("size").over(in_order).alias("next_size"))
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("code"),
                               F.lit(None).cast("double").alias("number")) for c in CODES],
                    *[F.struct(F.lit(c).alias("column"), F.lit(None).cast("string").alias("code"),
                               F.col(c).alias("number")) for c in MEASURES])
    counts = raw.select("source_file", F.inline(cells)).groupBy("source_file", "column", "code", "number").agg(
        F.count(F.lit(1)).alias("n"))
    # each count belongs to its own file, and to the next one as what was there before
    nothing = F.lit(0).cast("long")
    uses = F.array(
        F.struct(F.col("source_file").alias("file"), F.col("size"), F.col("size_before"), F.col("n").alias("now"),
                 nothing.alias("before")),
        F.struct(F.col("next_file").alias("file"), F.col("next_size").alias("size"),
                 F.col("size").alias("size_before"), nothing.alias("now"), F.col("n").alias("before")))
    pair = ["file", "size", "size_before", "column"]
    values = (counts.join(checked_broadcast(files), "source_file")
              .select("column", "code", "number", F.inline(uses))
              .filter(F.col("file").isNotNull() & F.col("size_before").isNotNull())
              .groupBy(*pair, "code", "number").agg(F.sum("now").alias("now"), F.sum("before").alias("before")))
    apart = F.col("now") / F.col("size") - F.col("before") / F.col("size_before")

    codes = values.filter(F.col("column").isin(CODES)).groupBy("file", "column").agg(
        (F.sum(F.abs(apart)) / 2).alias("difference"))

    whole = F.rint("number").alias("whole")
    within = Window.partitionBy(*pair, F.rint("number")).orderBy(F.asc_nulls_first("number"))
    so_far = values.filter(F.col("column").isin(MEASURES)).select(
        *pair, whole, F.col("now").alias("n_now"), F.col("before").alias("n_before"),
        F.sum("now").over(within).alias("now"), F.sum("before").over(within).alias("before"))
    parts = so_far.groupBy(*pair, "whole").agg(
        F.sum("n_now").alias("now"), F.sum("n_before").alias("before"),
        F.min(apart).alias("least"), F.max(apart).alias("most"))
    earlier = Window.partitionBy(*pair).orderBy(F.asc_nulls_first("whole")).rowsBetween(Window.unboundedPreceding, -1)
    offset = parts.select("file", "column", "least", "most", F.coalesce(
        F.sum("now").over(earlier) / F.col("size") - F.sum("before").over(earlier) / F.col("size_before"),
        F.lit(0.0)).alias("offset"))
    measures = offset.groupBy("file", "column").agg(F.max(F.greatest(
        F.abs(F.col("offset") + F.col("least")), F.abs(F.col("offset") + F.col("most")))).alias("difference"))

    year, month = file_period(F.col("file"))
    return codes.unionByName(measures).select(F.format_string("%04d-%02d", year, month).alias("source_month"),
                                              "column", F.round("difference", 6).alias("difference"))

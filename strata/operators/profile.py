"""Profiles of the landed trip feed: counts, NULLs, rule breaks, statistics, duplicates.

Each profile is one aggregate over one scan; multi-row profiles are unpivoted
from a single aggregate row with ``stack`` instead of scanning once per column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.calendar import year_month
from strata.operators.clean import file_period
from strata.session import checked_broadcast, shared_dir

NULL_PROFILE_COLUMNS = [
    "VendorID", "passenger_count", "trip_distance", "fare_amount", "total_amount",
    "PULocationID", "DOLocationID",
]
DESCRIBE_COLUMNS = ["fare_amount", "trip_distance", "passenger_count", "total_amount"]


def _number(c: Column) -> Column:
    """NULL for NULL and NaN, the value as double otherwise."""
    d = c.cast("double")
    return F.when(~F.isnan(d), d)


def count_rows(raw: DataFrame) -> DataFrame:
    return raw.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows", F.lit(len(raw.columns)).cast("int").alias("columns")
    )


def profile_nulls(raw: DataFrame, columns: list[str] = NULL_PROFILE_COLUMNS) -> DataFrame:
    return raw.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in columns])


def invalid_counts(raw: DataFrame) -> DataFrame:
    """Five basic rule breaks on raw values; NULL and NaN never count."""
    fare, dist = _number(F.col("fare_amount")), _number(F.col("trip_distance"))
    pax = F.col("passenger_count")
    return raw.agg(
        F.count_if(fare <= 0).alias("negative_fare"),
        F.count_if(dist <= 0).alias("zero_distance"),
        F.count_if(pax <= 0).alias("zero_passengers"),
        F.count_if(pax > 6).alias("too_many_passengers"),
        F.count_if(F.col("tpep_pickup_datetime") > F.col("tpep_dropoff_datetime")).alias(
            "invalid_timestamps"
        ),
    ).select(*[F.col(c).cast("bigint") for c in [
        "negative_fare", "zero_distance", "zero_passengers", "too_many_passengers",
        "invalid_timestamps"]])


def describe(raw: DataFrame, columns: list[str] = DESCRIBE_COLUMNS) -> DataFrame:
    """count, mean, sample stddev, min and max per column, NULL and NaN left out."""
    aggs = []
    for i, c in enumerate(columns):
        v = _number(F.col(c))
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.avg(v).alias(f"m{i}"),
            F.stddev_samp(v).alias(f"s{i}"),
            F.min(v).alias(f"lo{i}"),
            F.max(v).alias(f"hi{i}"),
        ]
    one = raw.agg(*aggs)
    rows = ", ".join(
        f"'{c}', n{i}, m{i}, s{i}, lo{i}, hi{i}" for i, c in enumerate(columns)
    )
    return one.selectExpr(
        f"stack({len(columns)}, {rows}) AS (column_name, count, mean, stddev, min, max)"
    ).select(
        "column_name",
        F.col("count").cast("bigint"),
        F.col("mean").cast("double"),
        F.col("stddev").cast("double"),
        F.col("min").cast("double"),
        F.col("max").cast("double"),
    )


def preview(raw: DataFrame, n: int = 20) -> DataFrame:
    """First ``n`` rows in a stable order (top-k, no full sort)."""
    return raw.orderBy("trip_id", "source_file", "tpep_pickup_datetime").limit(n)


def late_arrivals(raw: DataFrame) -> DataFrame:
    """Rows per (file month, pickup month) with the lag in whole months."""
    fy, fm = file_period(F.col("source_file"))
    pick = F.col("tpep_pickup_datetime")
    staged = raw.select(
        F.format_string("%04d-%02d", fy, fm).alias("source_month"),
        year_month(pick).alias("pickup_month"),
        (fy * 12 + fm - (F.year(pick) * 12 + F.month(pick))).cast("int").alias("lag_months"),
    )
    return staged.groupBy("source_month", "pickup_month", "lag_months").agg(
        F.count(F.lit(1)).alias("rows")
    ).select("source_month", "pickup_month", "rows", "lag_months")


def duplicate_report(raw: DataFrame, key: str = "trip_id", origin: str = "source_file") -> DataFrame:
    """Keys delivered more than once, with copies, files, first file and agreement.

    Agreement is min(row) <=> max(row) over the non-origin columns: struct
    ordering treats NULL as equal to NULL and NaN as equal to NaN, and both
    aggregates combine map-side, so no group is ever collected. Repeated keys are
    found first, so that only their rows are compared.
    """
    shared_dir(raw.sparkSession)
    repeated = raw.groupBy(key).count().filter("count > 1").select(F.col(key).alias("_key")).checkpoint()
    raw = raw.join(checked_broadcast(repeated), F.col(key).eqNullSafe(F.col("_key")), "left_semi")
    payload = F.struct(*[F.col(c) for c in raw.columns if c not in (key, origin)])
    g = raw.groupBy(key).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(origin).alias("files"),
        F.min(origin).alias("first_file"),
        F.min(payload).alias("_lo"),
        F.max(payload).alias("_hi"),
    )
    return g.select(
        key, "copies", F.col("files").cast("bigint"), "first_file",
        F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"),
    )


def first_delivery(raw: DataFrame, key: str = "trip_id", origin: str = "source_file") -> DataFrame:
    """One row per key: from its first file (smallest name); among those, the latest
    dropoff, then greatest total, then greatest fare (NULL lowest, NaN highest),
    then the smallest remaining columns in table order.

    ``row_number`` over a window partitioned by key. Rows are dealt out by key first,
    so that no task sorts all rows it reads, only its share of the keys.
    """
    ranked = [origin, "tpep_dropoff_datetime", "total_amount", "fare_amount"]
    order = [F.asc(origin), F.desc_nulls_last("tpep_dropoff_datetime"),
             F.desc_nulls_last("total_amount"), F.desc_nulls_last("fare_amount")]
    # remaining columns break any tie left, so the survivor never depends on row order
    order += [F.asc_nulls_last(c) for c in raw.columns if c not in ranked and c != key]
    w = Window.partitionBy(key).orderBy(*order)
    return raw.repartition(F.col(key)).withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")

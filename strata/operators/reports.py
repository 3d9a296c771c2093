"""Reports over silver trips and the gold fact.

All reports are partial-then-final aggregations: each task pre-aggregates its
rows, so a hot key (one pickup zone holds a tenth of the trips) costs one
partial row per task, not a skewed shuffle. Money is summed in decimal and
averaged from whole cents (see ``strata.functions.money``). Top-k reports
sort only the aggregated groups and carry a full tiebreak.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.calendar import day_name
from strata.functions.money import cents_sum, exact_sum, mean_half_up, mean_money

# Distance bands: (upper bound in miles, inclusive, label); the rest is the last label.
DISTANCE_BANDS = [
    (1, "Short (0-1 mile)"),
    (3, "Medium (1-3 miles)"),
    (10, "Long (3-10 miles)"),
]
LONGEST_BAND = "Very Long (10+ miles)"


def distance_band(d: Column) -> Column:
    expr = None
    for hi, label in DISTANCE_BANDS:
        expr = F.when(d <= hi, label) if expr is None else expr.when(d <= hi, label)
    return expr.otherwise(LONGEST_BAND)


def vendor_summary(silver: DataFrame) -> DataFrame:
    g = silver.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("trip_count"),
        exact_sum("fare_amount").alias("total_fare"),
        cents_sum("fare_amount").alias("_cents"),
        mean_money("trip_distance").alias("avg_distance"),
    )
    return g.select(
        "vendor_id", "trip_count", "total_fare",
        mean_half_up(F.col("_cents"), F.col("trip_count")).alias("avg_fare"),
        "avg_distance",
    ).orderBy(F.desc("total_fare"), F.asc("vendor_id"))


def busiest_hours(silver: DataFrame, k: int = 5) -> DataFrame:
    g = silver.groupBy(F.hour("pickup_datetime").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("trip_count"), mean_money("fare_amount").alias("avg_fare")
    )
    return g.orderBy(F.desc("trip_count"), F.asc("hour")).limit(k)


def distance_breakdown(silver: DataFrame) -> DataFrame:
    g = silver.groupBy(distance_band(F.col("trip_distance")).alias("trip_size")).agg(
        F.count(F.lit(1)).alias("trips"), mean_money("fare_amount").alias("avg_fare")
    )
    return g.orderBy(F.desc("trips"), F.asc("trip_size"))


def partition_counts(silver: DataFrame) -> DataFrame:
    return silver.groupBy("pickup_year", "pickup_month").agg(F.count(F.lit(1)).alias("trips"))


def revenue_by_vendor(fact: DataFrame) -> DataFrame:
    g = fact.groupBy("vendor_name").agg(
        F.count(F.lit(1)).alias("total_trips"),
        exact_sum("fare_amount", 15).alias("total_revenue"),
        mean_money("fare_amount", 10).alias("avg_fare"),
    )
    return g.orderBy(F.desc("total_revenue"), F.asc_nulls_last("vendor_name"))


def _zone_revenue(fact: DataFrame) -> DataFrame:
    return fact.groupBy("pickup_zone", "pickup_borough").agg(
        F.count(F.lit(1)).alias("trips"), exact_sum("fare_amount", 15).alias("revenue")
    )


def _zone_order() -> list[Column]:
    return [
        F.desc("revenue"), F.desc("trips"), F.asc_nulls_last("pickup_zone"),
        F.asc_nulls_last("pickup_borough"),
    ]


def top_pickup_zones(fact: DataFrame, k: int = 10) -> DataFrame:
    return _zone_revenue(fact).orderBy(*_zone_order()).limit(k)


def top_pickup_zones_page(fact: DataFrame, offset: int = 10, size: int = 10) -> DataFrame:
    """Positions offset+1 .. offset+size of the zone ranking.

    Only the first offset+size groups are kept (top-k), so the numbering
    window runs over at most that many rows.
    """
    head = _zone_revenue(fact).orderBy(*_zone_order()).limit(offset + size)
    ranked = head.withColumn("position", F.row_number().over(Window.orderBy(*_zone_order())))
    return ranked.filter(F.col("position") > offset).select(
        F.col("position").cast("int"), "pickup_zone", "pickup_borough", "trips", "revenue"
    ).orderBy("position")


def trips_by_weekday(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    dates = F.broadcast(
        dim_date.select(F.to_date("full_date").alias("_d"), "day_of_week")
    )
    joined = fact.join(dates, fact["pickup_date"] == dates["_d"], "inner")
    g = joined.groupBy("day_of_week").agg(
        F.count(F.lit(1)).alias("trips"), mean_money("fare_amount", 10).alias("avg_fare")
    )
    return g.orderBy(F.desc("trips"), F.asc("day_of_week"))


def monthly_revenue_trend(fact: DataFrame) -> DataFrame:
    """Revenue per vendor and month against the vendor's previous calendar month.

    The vendor's row before counts only if its month is the one before, so a
    vendor with a silent month gets NULL rather than the last month it was seen.
    """
    g = fact.groupBy("pickup_year", "pickup_month", "vendor_name").agg(
        F.count(F.lit(1)).alias("trips"), exact_sum("fare_amount", 15).alias("revenue")
    ).withColumn("_m", F.col("pickup_year") * 12 + F.col("pickup_month") - 1)
    by_month = Window.partitionBy("vendor_name").orderBy("_m")
    j = g.withColumn("prev_revenue", F.when(F.lag("_m").over(by_month) == F.col("_m") - 1,
                                            F.lag("revenue").over(by_month)))
    cents_now = (F.col("revenue") * 100).cast("bigint")
    cents_prev = (F.col("prev_revenue") * 100).cast("bigint")
    # 100 * (now - prev) / prev to one place, half away from zero, in integers of 0.1 %.
    num = (cents_now - cents_prev) * 1000
    q = F.call_function("div", F.abs(num) * 2 + F.abs(cents_prev), F.abs(cents_prev) * 2)
    signed = F.when((num < 0) != (cents_prev < 0), -q).otherwise(q)
    change = F.when(F.col("prev_revenue").isNotNull() & (F.col("prev_revenue") != 0),
                    signed.cast("double") / 10.0)
    return j.select(
        F.col("pickup_year").cast("int"), F.col("pickup_month").cast("int"), "vendor_name",
        "trips", "revenue", F.col("prev_revenue").cast("decimal(15,2)"),
        change.alias("change_pct"),
    )


def zone_pair_routes(fact: DataFrame, k: int = 20) -> DataFrame:
    # a zone has one name, so the names only keep the grouping on hashes
    g = fact.groupBy("pickup_location_id", "dropoff_location_id", "pickup_zone", "dropoff_zone").agg(
        F.count(F.lit(1)).alias("trips"),
        exact_sum("fare_amount", 15).alias("revenue"),
    )
    return g.orderBy(
        F.desc("trips"), F.desc("revenue"), F.asc("pickup_location_id"),
        F.asc("dropoff_location_id"),
    ).limit(k)


def hourly_weekday_heatmap(fact: DataFrame) -> DataFrame:
    return fact.groupBy(
        day_name(F.col("pickup_date")).alias("day_of_week"),
        F.hour("pickup_datetime").cast("int").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("trips"), mean_money("fare_amount", 10).alias("avg_fare"))


def payment_mix_by_vendor(fact: DataFrame) -> DataFrame:
    g = fact.groupBy("vendor_name", "payment_name").agg(F.count(F.lit(1)).alias("trips"))
    total = F.sum("trips").over(Window.partitionBy("vendor_name"))
    return g.withColumn("share", F.col("trips") / total)


def airport_trips_summary(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("airport_fee") > 0).groupBy("pickup_year", "pickup_month").agg(
        F.count(F.lit(1)).alias("trips"),
        exact_sum("fare_amount", 15).alias("revenue"),
        exact_sum("airport_fee", 15).alias("airport_fees"),
        mean_money("tip_amount", 10).alias("avg_tip"),
    )


def cleaning_summary(std_with_keep: DataFrame) -> DataFrame:
    """Per landed month: rows in, kept, removed and percent removed (one place, half up)."""
    g = std_with_keep.groupBy("source_month").agg(
        F.count(F.lit(1)).alias("rows_in"), F.count_if("_keep").alias("kept")
    )
    removed = F.col("rows_in") - F.col("kept")
    tenths = F.floor((removed * 2000 + F.col("rows_in")) / (F.col("rows_in") * 2))
    return g.select(
        "source_month", "rows_in", F.col("kept").cast("bigint"), removed.alias("removed"),
        (tenths / 10.0).cast("double").alias("pct_removed"),
    )


def quarantine_reason_counts(quarantined: DataFrame) -> DataFrame:
    """Rejected rows per landed month and broken rule (a row counts once per rule it breaks)."""
    return quarantined.select(
        F.regexp_extract("source_file", r"(\d{4}-\d{2})", 1).alias("source_month"),
        F.explode("reasons").alias("rule"),
    ).groupBy("source_month", "rule").agg(F.count(F.lit(1)).alias("rows"))


def zone_pair_routes_by_month(fact: DataFrame, k: int = 20) -> DataFrame:
    """The k busiest zone pairs of every pickup month, ranked within the month.

    ``row_number`` per month over the aggregated pairs; Spark keeps only the
    first k rows of each month before the final sort (WindowGroupLimit).
    """
    g = fact.groupBy("pickup_year", "pickup_month", "pickup_location_id",
                     "dropoff_location_id").agg(
        F.count(F.lit(1)).alias("trips"), exact_sum("fare_amount", 15).alias("revenue"))
    w = Window.partitionBy("pickup_year", "pickup_month").orderBy(
        F.desc("trips"), F.desc("revenue"), F.asc("pickup_location_id"),
        F.asc("dropoff_location_id"))
    return g.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)


def revenue_cube(fact: DataFrame) -> DataFrame:
    """Trips, revenue and zones served for every combination of month, vendor and pickup borough.

    One pass over the fact leaves one row per combination and zone. All subtotals
    follow from these few rows, the exact number of distinct zones included.
    ``split_by`` names the columns that a row is split by; the grand total is there
    even without trips.
    """
    dims = {"pickup_month": F.format_string("%04d-%02d", "pickup_year", "pickup_month"),
            "vendor_name": F.col("vendor_name"), "pickup_borough": F.col("pickup_borough")}
    cells = fact.groupBy(*[c.alias(name) for name, c in dims.items()], "pickup_location_id").agg(
        F.count(F.lit(1)).alias("trips"), F.coalesce(cents_sum("fare_amount"), F.lit(0)).alias("cents"))
    sums = [F.coalesce(F.sum("trips"), F.lit(0)).alias("trips"), F.coalesce(F.sum("cents"), F.lit(0)).alias("cents"),
            F.count_distinct("pickup_location_id").alias("zones")]
    names = F.concat_ws(",", *[F.when(F.grouping(d) == 0, d) for d in dims])
    split = cells.cube(*dims).agg(*sums, names.alias("split_by")).filter("split_by <> ''")
    total = cells.agg(*sums).withColumn("split_by", F.lit("total"))
    return split.unionByName(total, allowMissingColumns=True).select(
        "split_by", *dims, "trips", (F.col("cents").cast("decimal(38,0)") / 100).cast("decimal(18,2)").alias("revenue"),
        mean_half_up(F.col("cents"), F.col("trips"), 10).alias("avg_fare"), "zones")

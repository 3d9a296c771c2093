"""The cleaning and star-schema steps one at a time, over the landed trip feed.

The published jobs fuse these steps (Catalyst collapses them into one
projection and filter); run alone, each shows what one step does to the
whole table, which is how a data team debugs a rule or a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.calendar import date_key, day_name, time_key
from strata.functions.labels import PAYMENT_NAMES, RATE_NAMES, VENDOR_NAMES, code_table
from strata.functions.money import round2
from strata.operators import clean, dimensions, reports, scd, star
from strata.plans import customers, taxi
from strata.session import checked_broadcast, run_dir
from strata.sources import lake
from strata.sources.tables import TRIPS_SCHEMA, table_path, trips, zones

FIRST_PERIOD = (2024, 1)


# --- scans --------------------------------------------------------------

def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """One landed month read back from bronze through a partition filter (2024-01)."""
    bronze = f"{run_dir(spark, 'scan_parquet')}/bronze"
    lake.land(trips(spark, data_dir), bronze)
    y, m = FIRST_PERIOD
    return lake.read_bronze(spark, bronze).filter((F.col("year") == y) & (F.col("month") == m))


def scan_table_path(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """A table's current state read by path, with its format as a parameter."""
    return spark.read.format(fmt).schema(TRIPS_SCHEMA).load(table_path(data_dir, "taxi_trips"))


def scan_catalog_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip table registered under a name and read back by that name."""
    trips(spark, data_dir).createOrReplaceTempView("taxi_trips")
    return spark.table("taxi_trips")


# --- cleaning steps -----------------------------------------------------

def _renamed(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips(spark, data_dir).withColumnsRenamed(clean.RENAMES)


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return _renamed(spark, data_dir)


def _cast(df: DataFrame) -> DataFrame:
    return df.withColumns({c: F.col(c).try_cast("int") for c in clean.INT_COLUMNS})


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cast(_renamed(spark, data_dir))


def _rounded(df: DataFrame) -> DataFrame:
    return df.withColumns({c: round2(c) for c in clean.ROUNDED_COLUMNS})


def round_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rounded(_cast(_renamed(spark, data_dir)))


def _dated(df: DataFrame) -> DataFrame:
    p = F.col("pickup_datetime")
    return df.withColumns({"pickup_date": F.to_date(p), "pickup_year": F.year(p),
                           "pickup_month": F.month(p)})


def derive_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dated(round_measures(spark, data_dir))


def derive_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    seconds = F.unix_timestamp("dropoff_datetime") - F.unix_timestamp("pickup_datetime")
    return derive_date_parts(spark, data_dir).withColumn(
        "trip_duration_mins", round2(seconds / 60.0))


def filter_valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized rows passing every value rule (the period rule is the next step)."""
    checks = clean.rule_checks()
    keep = checks["fare"]
    for rule in ["total", "distance", "passengers", "order", "duration"]:
        keep = keep & checks[rule]
    return clean.standardize(trips(spark, data_dir)).filter(keep).select(*clean.SILVER_COLUMNS)


def filter_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized rows picked up within the month of the file they arrived in."""
    return clean.standardize(trips(spark, data_dir)).filter(clean.rule_checks()["period"]).select(
        *clean.SILVER_COLUMNS)


def bucket_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean trip labelled by distance band (first matching threshold wins)."""
    return taxi.silver(spark, data_dir).select(
        "trip_id", "trip_distance", reports.distance_band(F.col("trip_distance")).alias("trip_size"))


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select, order, alias and drop: the reporting projection of clean trips."""
    return taxi.silver(spark, data_dir).select(
        "trip_id", F.col("vendor_id").alias("vendor"), "pickup_datetime", "dropoff_datetime",
        F.col("pickup_location_id").alias("pickup_zone_id"),
        F.col("dropoff_location_id").alias("dropoff_zone_id"), "fare_amount", "tip_amount",
        "total_amount").drop("tip_amount")


# --- joins --------------------------------------------------------------

def join_broadcast_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips with vendor, payment and rate labels from broadcast lookup joins."""
    s = taxi.silver(spark, data_dir)
    for labels, code, name in [(VENDOR_NAMES, "vendor_id", "vendor_name"),
                               (PAYMENT_NAMES, "payment_type", "payment_name"),
                               (RATE_NAMES, "rate_code_id", "rate_name")]:
        s = s.join(F.broadcast(code_table(spark, labels, code, name)), code, "left")
    return s.select("trip_id", "vendor_id", "vendor_name", "payment_type", "payment_name",
                    "rate_code_id", "rate_name")


def join_role_playing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips with the zone lookup joined in its pickup and dropoff roles."""
    fact = star.enrich_trips(taxi.silver(spark, data_dir), zones(spark, data_dir))
    return fact.select("pickup_location_id", "pickup_borough", "pickup_zone",
                       "pickup_service_zone", "dropoff_location_id", "dropoff_borough",
                       "dropoff_zone", "dropoff_service_zone")


def join_date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows inner-joined to the calendar on pickup date; dates outside it drop out."""
    dates = checked_broadcast(dimensions.dim_date(spark).select(
        F.to_date("full_date").alias("_d"), "date_key", "day_of_week", "is_weekend"))
    fact = taxi.gold_fact(spark, data_dir)
    return fact.join(dates, fact["pickup_date"] == dates["_d"], "inner").select(
        "pickup_date", "date_key", "day_of_week", "is_weekend", "fare_amount")


def join_left_residual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows of the first batch beside the version that batch closed for them.

    A left join on customer_id with extra conditions on the dimension side
    (not current, ended on the batch date); unmatched staged rows keep NULLs.
    """
    closed = customers.merge_matched_update(spark, data_dir)
    staged = scd.batch_rows(customers.updates(spark, data_dir), customers.FIRST_BATCH)
    right = closed.filter(~F.col("is_current") & (F.col("end_date") == customers.FIRST_BATCH))
    j = staged.join(right.select("customer_id", F.col("surrogate_key").alias("closed_key"),
                                 F.col("city").alias("closed_city")), "customer_id", "left")
    return j.select("customer_id", "name", "city", "department", "closed_key", "closed_city")


def join_anti_not_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers staged in the first batch that have no dimension row (NOT EXISTS)."""
    staged = scd.batch_rows(customers.updates(spark, data_dir), customers.FIRST_BATCH)
    return staged.join(customers.dim(spark, data_dir).select("customer_id"), "customer_id",
                       "left_anti")


# --- keys, order, sets ----------------------------------------------------

def assign_surrogate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """A unique 64-bit key per clean trip row (values have gaps and depend on layout)."""
    return taxi.silver(spark, data_dir).select(
        F.monotonically_increasing_id().alias("trip_surrogate_key"), "trip_id")


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips sorted by pickup time descending, then trip id (a total order on keys)."""
    return taxi.silver(spark, data_dir).select(
        "trip_id", "pickup_datetime", "fare_amount").orderBy(
        F.desc("pickup_datetime"), F.asc("trip_id"), F.asc("fare_amount"))


def top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k highest fares of clean trips with a full tiebreak (no full sort: top-k)."""
    return taxi.silver(spark, data_dir).select("trip_id", "fare_amount", "pickup_datetime") \
        .orderBy(F.desc("fare_amount"), F.asc("trip_id"), F.asc("pickup_datetime")).limit(k)


def offset_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    return taxi.top_pickup_zones_page(spark, data_dir)


def insert_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first batch's new versions, inserted by position into a table of the closed dimension.

    The selected columns go by other names; only their order decides where they land.
    """
    merged, before = customers.scd2_apply(spark, data_dir), customers.dim(spark, data_dir)
    opened = merged.join(before, "surrogate_key", "left_anti").select(*merged.columns)
    table = "customer_dim_inserted"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    merged.join(before, "surrogate_key", "left_semi").write.format("parquet").option(
        "path", run_dir(spark, table)).saveAsTable(table)
    spark.sql(f"INSERT INTO {table} SELECT * FROM {{opened}}",
              opened=opened.toDF(*[f"new_{c}" for c in opened.columns]))
    return spark.table(table)


# --- scalar function families ---------------------------------------------

def scalar_math_logic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arithmetic, rounding, casts, comparisons and conditionals on each clean trip."""
    s = taxi.silver(spark, data_dir)
    return s.select(
        "trip_id",
        (F.col("total_amount") - F.col("fare_amount")).alias("charges"),
        F.round(F.col("fare_amount") / F.col("trip_distance"), 2).alias("fare_per_mile"),
        F.col("trip_duration_mins").cast("int").alias("whole_minutes"),
        (F.col("passenger_count") * 2).alias("seats_doubled"),
        F.expr("passenger_count div 2").alias("pairs"),
        F.when(F.col("tip_amount") > 0, "tipped").otherwise("no tip").alias("tip_flag"),
        (~F.col("payment_type").isin(1, 2)).alias("other_payment"),
        F.col("congestion_surcharge").isNull().alias("no_surcharge_record"),
    )


def scalar_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date and time parts of each clean trip's pickup."""
    p = F.col("pickup_datetime")
    return taxi.silver(spark, data_dir).select(
        "trip_id", date_key(p).alias("date_key"), time_key(p).alias("time_key"),
        F.hour(p).alias("hour"), F.dayofmonth(p).alias("day"), F.quarter(p).alias("quarter"),
        ((F.dayofweek(p) + 5) % 7).alias("weekday"), day_name(p).alias("day_name"),
        F.date_format(p, "MMMM").alias("month_name"),
        F.date_add(F.to_date(p), 1).alias("next_day"),
        F.unix_timestamp(p).alias("epoch_seconds"),
    )


def scalar_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Padding, concatenation, trimming and parsing on each clean trip and zone."""
    s = taxi.silver(spark, data_dir)
    line = F.format_string('"%d","%d"', "pickup_location_id", "dropoff_location_id")
    return s.select(
        "trip_id",
        F.btrim(F.split(line, ",")[1], F.lit('"')).try_cast("int").alias("parsed_dropoff"),
        F.format_string("%02d:%02d", F.hour("pickup_datetime"), F.minute("pickup_datetime")).alias(
            "hh_mm"),
        F.concat(F.lit("Q"), F.quarter("pickup_datetime").cast("string")).alias("quarter"),
        F.lpad(F.col("pickup_location_id").cast("string"), 3, "0").alias("zone_code"),
        F.upper(F.trim("store_and_fwd_flag")).alias("flag"),
        F.concat_ws(" -> ", "pickup_location_id", "dropoff_location_id").alias("route"),
    )


# --- star schema ----------------------------------------------------------

def fact_trips_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return taxi.gold_fact(spark, data_dir)


def fact_trips_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    return taxi.taxi_star_keyed(spark, data_dir)

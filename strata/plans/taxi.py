"""Taxi jobs over a folder holding ``taxi_trips`` and ``taxi_zones``.

Each function takes (spark, data_dir) and returns a DataFrame. The read-only
reports compose the same lazy plans the published pipeline writes (clean
trips, enriched fact), so a report run needs no earlier job to have run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import clean, dimensions, drift, occupancy, profile, quality, reports, restatements, star
from strata.session import run_dir
from strata.sources.tables import read_table, trips, zones


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips (the rows silver keeps), computed from the landed feed."""
    return clean.clean_trips(trips(spark, data_dir))


def gold_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched trip fact over clean trips."""
    return star.enrich_trips(silver(spark, data_dir), zones(spark, data_dir))


# --- bronze profile -------------------------------------------------------

def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.count_rows(trips(spark, data_dir))


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_nulls(trips(spark, data_dir))


def profile_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.invalid_counts(trips(spark, data_dir))


def profile_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe(trips(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.preview(trips(spark, data_dir), 20)


def late_arriving_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.late_arrivals(trips(spark, data_dir))


def duplicate_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.duplicate_report(trips(spark, data_dir))


# --- cleaning -------------------------------------------------------------

def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver(spark, data_dir)


def quarantine_rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.quarantined_trips(trips(spark, data_dir))


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = trips(spark, data_dir)
    fy, fm = clean.file_period(F.col("source_file"))
    std = clean.standardize(raw, carry=[F.format_string("%04d-%02d", fy, fm).alias("source_month")])
    return reports.cleaning_summary(std.select("source_month", clean.is_valid().alias("_keep")))


# --- silver reports -------------------------------------------------------

def vendor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.vendor_summary(silver(spark, data_dir))


def busiest_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.busiest_hours(silver(spark, data_dir))


def distance_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.distance_breakdown(silver(spark, data_dir))


# --- gold reports ---------------------------------------------------------

def revenue_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_by_vendor(gold_fact(spark, data_dir))


def top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_pickup_zones(gold_fact(spark, data_dir))


def top_pickup_zones_page(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_pickup_zones_page(gold_fact(spark, data_dir), offset=10, size=10)


def trips_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.trips_by_weekday(gold_fact(spark, data_dir), dimensions.dim_date(spark))


def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_revenue_trend(gold_fact(spark, data_dir))


def zone_pair_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.zone_pair_routes(gold_fact(spark, data_dir))


def hourly_weekday_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hourly_weekday_heatmap(gold_fact(spark, data_dir))


def payment_mix_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.payment_mix_by_vendor(gold_fact(spark, data_dir))


def airport_trips_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.airport_trips_summary(gold_fact(spark, data_dir))


# Keyed fact column -> the dimension it references.
KEYED_FACT_REFERENCES = {
    "PULocation_Key": "dim_location", "DOLocation_Key": "dim_location",
    "pickup_date_Key": "dim_date", "dropoff_date_Key": "dim_date",
    "pickup_time_Key": "dim_time", "dropoff_time_Key": "dim_time",
    "payment_Key": "dim_payment", "vendor_Key": "dim_vendor", "ratecode_Key": "dim_rate",
}


def taxi_star_keyed(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the keyed trip fact with its declared types and a report of missing keys.

    Returns the fact as read back; ``{root}/missing_keys`` lists, per foreign
    key, the rows and values that no dimension row matches.
    """
    root = root or run_dir(spark, "taxi_star_keyed")
    star.keyed_trips(silver(spark, data_dir)).write.parquet(f"{root}/fact_taxi_trips")
    fact = spark.read.parquet(f"{root}/fact_taxi_trips")
    dims = {
        "dim_location": (dimensions.dim_location(zones(spark, data_dir)), "location_id"),
        "dim_date": (dimensions.dim_date(spark), "date_key"),
        "dim_time": (dimensions.dim_time(spark), "time_key"),
        "dim_payment": (dimensions.dim_payment(spark), "payment_type"),
        "dim_vendor": (dimensions.dim_vendor(spark), "vendor_id"),
        "dim_rate": (dimensions.dim_rate(spark), "rate_code_id"),
    }
    star.keyed_fact_missing_keys(fact, dims, KEYED_FACT_REFERENCES).write.parquet(
        f"{root}/missing_keys")
    return fact


def load_location_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.dim_location(zones(spark, data_dir))


# --- gates and checks -----------------------------------------------------

def silver_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver gate's report (``quality.enforce`` turns failures into an error)."""
    return quality.silver_gate(silver(spark, data_dir))


def gold_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    s = silver(spark, data_dir)
    return quality.gold_gate(s, star.enrich_trips(s, zones(spark, data_dir)))


def check_min_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.min_rows({"bronze": trips(spark, data_dir), "silver": silver(spark, data_dir)})


def check_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.rule_violations(trips(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.not_null(trips(spark, data_dir))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.accepted_values(trips(spark, data_dir))


def check_row_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    s = silver(spark, data_dir)
    return quality.row_parity(s, star.enrich_trips(s, zones(spark, data_dir)))


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.first_delivery(trips(spark, data_dir))


def quarantine_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.quarantine_reason_counts(clean.quarantined_trips(trips(spark, data_dir)))


def zone_pair_routes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.zone_pair_routes_by_month(gold_fact(spark, data_dir))


def peak_trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return occupancy.peak_in_progress(silver(spark, data_dir))


def dashboard_revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_cube(gold_fact(spark, data_dir))


def monthly_file_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column, how differently each monthly file is distributed from the one before it."""
    return drift.file_drift(trips(spark, data_dir))


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each month's trips and revenue changed after they were first reported."""
    return restatements.restatements(trips(spark, data_dir), read_table(spark, data_dir, "trip_corrections"))

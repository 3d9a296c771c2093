"""Taxi cleaning, profiles and reports against their reference SQL."""

from __future__ import annotations

import pytest

from strata.plans import taxi, taxi_sql
from tests.compare import assert_same
from tests.conftest import duck

CASES = [
    ("count_rows", taxi.count_rows, taxi_sql.COUNT_ROWS, False),
    ("profile_nulls", taxi.profile_nulls, taxi_sql.PROFILE_NULLS, False),
    ("profile_invalid", taxi.profile_invalid, taxi_sql.PROFILE_INVALID, False),
    ("preview_rows", taxi.preview_rows, taxi_sql.PREVIEW_ROWS, True),
    ("late_arriving_trips", taxi.late_arriving_trips, taxi_sql.LATE_ARRIVING_TRIPS, False),
    ("duplicate_trip_report", taxi.duplicate_trip_report, taxi_sql.DUPLICATE_TRIP_REPORT, False),
    ("clean_trips", taxi.clean_trips, taxi_sql.CLEAN_TRIPS, False),
    ("quarantine", taxi.quarantine_rejected_trips, taxi_sql.QUARANTINE_REJECTED_TRIPS, False),
    ("cleaning_summary", taxi.cleaning_summary, taxi_sql.CLEANING_SUMMARY, False),
    ("vendor_summary", taxi.vendor_summary, taxi_sql.VENDOR_SUMMARY, True),
    ("busiest_hours", taxi.busiest_hours, taxi_sql.BUSIEST_HOURS, True),
    ("distance_breakdown", taxi.distance_breakdown, taxi_sql.DISTANCE_BREAKDOWN, True),
    ("revenue_by_vendor", taxi.revenue_by_vendor, taxi_sql.REVENUE_BY_VENDOR, True),
    ("top_pickup_zones", taxi.top_pickup_zones, taxi_sql.TOP_PICKUP_ZONES, True),
    ("top_pickup_zones_page", taxi.top_pickup_zones_page, taxi_sql.TOP_PICKUP_ZONES_PAGE, True),
    ("trips_by_weekday", taxi.trips_by_weekday, taxi_sql.TRIPS_BY_WEEKDAY, True),
    ("monthly_revenue_trend", taxi.monthly_revenue_trend, taxi_sql.MONTHLY_REVENUE_TREND, False),
    ("zone_pair_routes", taxi.zone_pair_routes, taxi_sql.ZONE_PAIR_ROUTES, True),
    ("hourly_weekday_heatmap", taxi.hourly_weekday_heatmap, taxi_sql.HOURLY_WEEKDAY_HEATMAP, False),
    ("payment_mix_by_vendor", taxi.payment_mix_by_vendor, taxi_sql.PAYMENT_MIX_BY_VENDOR, False),
    ("airport_trips_summary", taxi.airport_trips_summary, taxi_sql.AIRPORT_TRIPS_SUMMARY, False),
    ("load_location_dimension", taxi.load_location_dimension, taxi_sql.LOCATION_DIMENSION, False),
    ("quarantine_reason_counts", taxi.quarantine_reason_counts, taxi_sql.QUARANTINE_REASON_COUNTS,
     False),
    ("zone_pair_routes_by_month", taxi.zone_pair_routes_by_month,
     taxi_sql.ZONE_PAIR_ROUTES_BY_MONTH, False),
    ("dedup_by_key", taxi.dedup_by_key, taxi_sql.DEDUP_BY_KEY, False),
    ("peak_trips_in_progress", taxi.peak_trips_in_progress, taxi_sql.PEAK_TRIPS, False),
    ("dashboard_revenue_cube", taxi.dashboard_revenue_cube, taxi_sql.REVENUE_CUBE, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name, job, sql, ordered):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql, ordered=ordered)


def test_describe_against_duckdb(spark, sf001):
    got = {tuple(r)[0]: tuple(r)[1:] for r in taxi.profile_describe(spark, sf001).collect()}
    for column in ("trip_distance", "passenger_count"):
        want = duck(sf001).execute(f"SELECT count({column}), avg({column}), stddev_samp({column}), min({column}), "
                                   f"max({column}) FROM taxi_trips").fetchone()
        assert got[column] == pytest.approx(want)

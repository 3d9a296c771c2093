"""DuckDB SQL stating what the single steps return."""

from __future__ import annotations

from strata.plans.customers_sql import FIRST_BATCH, MERGE_MATCHED_UPDATE
from strata.plans.taxi_sql import (CLEAN_TRIPS, DATE_DIMENSION, ENRICHED_FACT, SILVER_COLUMNS_SQL,
                                   STANDARDIZED_TRIPS, _round2)

SCAN_PARQUET = """
SELECT *, 2024 AS year, 1 AS month FROM taxi_trips
WHERE regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) = '2024-01'
"""

SCAN_TABLE_PATH = "SELECT * FROM taxi_trips"

_RENAMED = """SELECT * RENAME (VendorID AS vendor_id, RatecodeID AS rate_code_id,
  PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id,
  Airport_fee AS airport_fee, tpep_pickup_datetime AS pickup_datetime,
  tpep_dropoff_datetime AS dropoff_datetime) FROM taxi_trips"""

RENAME_COLUMNS = _RENAMED

CAST_COLUMNS = f"""SELECT * REPLACE (TRY_CAST(vendor_id AS INTEGER) AS vendor_id,
  TRY_CAST(rate_code_id AS INTEGER) AS rate_code_id, TRY_CAST(payment_type AS INTEGER) AS payment_type,
  TRY_CAST(passenger_count AS INTEGER) AS passenger_count) FROM ({_RENAMED})"""

ROUND_MEASURES = f"""SELECT * REPLACE ({_round2('fare_amount')} AS fare_amount,
  {_round2('total_amount')} AS total_amount, {_round2('tip_amount')} AS tip_amount,
  {_round2('trip_distance')} AS trip_distance) FROM ({CAST_COLUMNS})"""

DERIVE_DATE_PARTS = f"""SELECT *, CAST(pickup_datetime AS DATE) AS pickup_date,
  CAST(year(pickup_datetime) AS INTEGER) AS pickup_year,
  CAST(month(pickup_datetime) AS INTEGER) AS pickup_month FROM ({ROUND_MEASURES})"""

DERIVE_DURATION = f"""SELECT *, round(((epoch_us(dropoff_datetime) // 1000000)
  - (epoch_us(pickup_datetime) // 1000000)) / 60.0, 2) AS trip_duration_mins
FROM ({DERIVE_DATE_PARTS})"""

FILTER_VALID_TRIPS = f"""
SELECT {SILVER_COLUMNS_SQL} FROM ({STANDARDIZED_TRIPS}) std WHERE
    coalesce(fare_amount > 0 AND NOT isnan(fare_amount), false)
AND coalesce(total_amount > 0 AND NOT isnan(total_amount), false)
AND coalesce(trip_distance > 0 AND trip_distance < 500 AND NOT isnan(trip_distance), false)
AND coalesce(passenger_count BETWEEN 1 AND 6, false)
AND coalesce(pickup_datetime < dropoff_datetime, false)
AND coalesce(trip_duration_mins > 0 AND trip_duration_mins < 300, false)
"""

FILTER_PERIOD = f"""
SELECT {SILVER_COLUMNS_SQL} FROM ({STANDARDIZED_TRIPS}) std
WHERE coalesce(pickup_year = py AND pickup_month = pm, false)
"""

BUCKET_CASE = f"""
SELECT trip_id, trip_distance,
       CASE WHEN trip_distance <= 1 THEN 'Short (0-1 mile)'
            WHEN trip_distance <= 3 THEN 'Medium (1-3 miles)'
            WHEN trip_distance <= 10 THEN 'Long (3-10 miles)'
            ELSE 'Very Long (10+ miles)' END AS trip_size
FROM ({CLEAN_TRIPS})
"""

PROJECT_COLUMNS = f"""
SELECT trip_id, vendor_id AS vendor, pickup_datetime, dropoff_datetime,
       pickup_location_id AS pickup_zone_id, dropoff_location_id AS dropoff_zone_id,
       fare_amount, total_amount
FROM ({CLEAN_TRIPS})
"""

JOIN_BROADCAST_LOOKUP = f"""
SELECT trip_id, vendor_id, vendor_name, payment_type, payment_name, rate_code_id, rate_name
FROM ({ENRICHED_FACT.replace('SELECT s.vendor_id,', 'SELECT s.trip_id, s.vendor_id,')})
"""

JOIN_ROLE_PLAYING = f"""
SELECT pickup_location_id, pickup_borough, pickup_zone, pickup_service_zone,
       dropoff_location_id, dropoff_borough, dropoff_zone, dropoff_service_zone
FROM ({ENRICHED_FACT})
"""

JOIN_DATE_DIMENSION = f"""
SELECT f.pickup_date, d.date_key, d.day_of_week, d.is_weekend, f.fare_amount
FROM ({ENRICHED_FACT}) f JOIN ({DATE_DIMENSION}) d ON f.pickup_date = CAST(d.full_date AS DATE)
"""

JOIN_LEFT_RESIDUAL = f"""
WITH closed AS ({MERGE_MATCHED_UPDATE}),
staged AS (SELECT DISTINCT customer_id, name, city, department FROM customer_updates
           WHERE batch_date = DATE '{FIRST_BATCH}')
SELECT s.customer_id, s.name, s.city, s.department, c.surrogate_key AS closed_key,
       c.city AS closed_city
FROM staged s LEFT JOIN closed c
  ON s.customer_id = c.customer_id AND NOT c.is_current AND c.end_date = '{FIRST_BATCH}'
"""

JOIN_ANTI_NOT_EXISTS = f"""
SELECT DISTINCT customer_id, name, city, department FROM customer_updates u
WHERE batch_date = DATE '{FIRST_BATCH}'
  AND NOT EXISTS (SELECT 1 FROM customer_dim d WHERE d.customer_id = u.customer_id)
"""

SORT_ROWS = f"""
SELECT trip_id, pickup_datetime, fare_amount FROM ({CLEAN_TRIPS})
ORDER BY pickup_datetime DESC, trip_id, fare_amount
"""

TOP_K = f"""
SELECT trip_id, fare_amount, pickup_datetime FROM ({CLEAN_TRIPS})
ORDER BY fare_amount DESC, trip_id, pickup_datetime LIMIT 10
"""


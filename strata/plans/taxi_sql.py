"""Reference SQL (DuckDB dialect) stating what the taxi jobs return.

The tests run these over the same Parquet tables, registered as views named
after the tables, and compare the results with the Spark jobs. They are
written for clarity, not speed: every report restates cleaning in full.
"""

from __future__ import annotations


def _round2(c: str) -> str:
    # half away from zero on the shortest decimal form of the double
    # NaN (and NULL) have no decimal form and pass through coalesce unchanged
    return f"coalesce(CAST(round(TRY_CAST(CAST({c} AS VARCHAR) AS DECIMAL(38,9)), 2) AS DOUBLE), {c})"


def _mean_cents(c: str, precision: int = 18) -> str:
    cents = f"CAST(sum(CAST({c} AS DECIMAL(18,2))) * 100 AS HUGEINT)"
    n = f"count({c})"
    return (f"CAST(sign({cents}) * ((2 * abs({cents}) + {n}) // (2 * {n})) / 100.0 "
            f"AS DECIMAL({precision},2))")


def _sum_money(c: str, precision: int = 18) -> str:
    return f"CAST(sum(CAST({c} AS DECIMAL(18,2))) AS DECIMAL({precision},2))"


STANDARDIZED_TRIPS = f"""
SELECT trip_id, VendorID AS vendor_id, tpep_pickup_datetime AS pickup_datetime,
       tpep_dropoff_datetime AS dropoff_datetime,
       TRY_CAST(passenger_count AS INTEGER) AS passenger_count,
       {_round2('trip_distance')} AS trip_distance,
       TRY_CAST(RatecodeID AS INTEGER) AS rate_code_id, store_and_fwd_flag,
       PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id,
       TRY_CAST(payment_type AS INTEGER) AS payment_type,
       {_round2('fare_amount')} AS fare_amount, extra, mta_tax,
       {_round2('tip_amount')} AS tip_amount, tolls_amount, improvement_surcharge,
       {_round2('total_amount')} AS total_amount, congestion_surcharge, Airport_fee AS airport_fee,
       CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
       CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year,
       CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month,
       round(((epoch_us(tpep_dropoff_datetime) // 1000000)
              - (epoch_us(tpep_pickup_datetime) // 1000000)) / 60.0, 2) AS trip_duration_mins,
       CAST(regexp_extract(source_file, '(\\d{{4}})-(\\d{{2}})', 1) AS INTEGER) AS py,
       CAST(regexp_extract(source_file, '(\\d{{4}})-(\\d{{2}})', 2) AS INTEGER) AS pm,
       source_file, passenger_count AS raw_passenger_count,
       trip_distance AS raw_trip_distance, fare_amount AS raw_fare_amount,
       total_amount AS raw_total_amount
FROM taxi_trips
"""

KEEP_PREDICATE = """
    coalesce(fare_amount > 0 AND NOT isnan(fare_amount), false)
AND coalesce(total_amount > 0 AND NOT isnan(total_amount), false)
AND coalesce(trip_distance > 0 AND trip_distance < 500 AND NOT isnan(trip_distance), false)
AND coalesce(passenger_count BETWEEN 1 AND 6, false)
AND coalesce(pickup_datetime < dropoff_datetime, false)
AND coalesce(trip_duration_mins > 0 AND trip_duration_mins < 300, false)
AND coalesce(pickup_year = py AND pickup_month = pm, false)
"""

SILVER_COLUMNS_SQL = """trip_id, vendor_id, pickup_datetime, dropoff_datetime, passenger_count,
 trip_distance, rate_code_id, store_and_fwd_flag, pickup_location_id, dropoff_location_id,
 payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
 total_amount, congestion_surcharge, airport_fee, pickup_date, pickup_year, pickup_month,
 trip_duration_mins"""

CLEAN_TRIPS = f"""
SELECT {SILVER_COLUMNS_SQL} FROM ({STANDARDIZED_TRIPS}) std WHERE {KEEP_PREDICATE}
"""

_SILVER_CTE = f"WITH silver AS ({CLEAN_TRIPS})"

ENRICHED_FACT = f"""
SELECT s.vendor_id,
       CASE s.vendor_id WHEN 1 THEN 'Creative Mobile Technologies' WHEN 2 THEN 'VeriFone Inc' END
         AS vendor_name,
       s.pickup_location_id, pu.Borough AS pickup_borough, pu.Zone AS pickup_zone,
       pu.service_zone AS pickup_service_zone,
       s.dropoff_location_id, dz.Borough AS dropoff_borough, dz.Zone AS dropoff_zone,
       dz.service_zone AS dropoff_service_zone,
       s.rate_code_id,
       CASE s.rate_code_id WHEN 1 THEN 'Standard Rate' WHEN 2 THEN 'JFK' WHEN 3 THEN 'Newark'
         WHEN 4 THEN 'Nassau/Westchester' WHEN 5 THEN 'Negotiated Fare' WHEN 6 THEN 'Group Ride'
       END AS rate_name,
       s.payment_type,
       CASE s.payment_type WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No Charge'
         WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided Trip' END AS payment_name,
       s.pickup_datetime, s.dropoff_datetime, s.pickup_date, s.pickup_year, s.pickup_month,
       s.trip_duration_mins, s.passenger_count, s.trip_distance, s.fare_amount, s.tip_amount,
       s.tolls_amount, s.total_amount, s.congestion_surcharge, s.airport_fee
FROM ({CLEAN_TRIPS}) s
LEFT JOIN taxi_zones pu ON s.pickup_location_id = pu.LocationID
LEFT JOIN taxi_zones dz ON s.dropoff_location_id = dz.LocationID
"""

_FACT_CTE = f"WITH fact AS ({ENRICHED_FACT})"

DATE_DIMENSION = """
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, strftime(d, '%Y-%m-%d') AS full_date,
       CAST(day(d) AS INTEGER) AS day, CAST(month(d) AS INTEGER) AS month,
       monthname(d) AS month_name, 'Q' || quarter(d) AS quarter, CAST(year(d) AS INTEGER) AS year,
       dayname(d) AS day_of_week, isodow(d) IN (6, 7) AS is_weekend, false AS is_holiday
FROM (SELECT CAST(range AS DATE) AS d
      FROM range(DATE '2023-01-01', DATE '2026-01-01', INTERVAL 1 DAY))
"""

COUNT_ROWS = "SELECT count(*) AS rows, 21 AS columns FROM taxi_trips"

PROFILE_NULLS = """
SELECT count(*) FILTER (WHERE VendorID IS NULL) AS VendorID,
       count(*) FILTER (WHERE passenger_count IS NULL) AS passenger_count,
       count(*) FILTER (WHERE trip_distance IS NULL) AS trip_distance,
       count(*) FILTER (WHERE fare_amount IS NULL) AS fare_amount,
       count(*) FILTER (WHERE total_amount IS NULL) AS total_amount,
       count(*) FILTER (WHERE PULocationID IS NULL) AS PULocationID,
       count(*) FILTER (WHERE DOLocationID IS NULL) AS DOLocationID
FROM taxi_trips
"""

PROFILE_INVALID = """
SELECT count(*) FILTER (WHERE fare_amount <= 0 AND NOT isnan(fare_amount)) AS negative_fare,
       count(*) FILTER (WHERE trip_distance <= 0 AND NOT isnan(trip_distance)) AS zero_distance,
       count(*) FILTER (WHERE passenger_count <= 0) AS zero_passengers,
       count(*) FILTER (WHERE passenger_count > 6) AS too_many_passengers,
       count(*) FILTER (WHERE tpep_pickup_datetime > tpep_dropoff_datetime) AS invalid_timestamps
FROM taxi_trips
"""

PREVIEW_ROWS = """
SELECT * FROM taxi_trips ORDER BY trip_id, source_file, tpep_pickup_datetime LIMIT 20
"""

LATE_ARRIVING_TRIPS = """
SELECT regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) AS source_month,
       strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month,
       count(*) AS rows,
       CAST(CAST(regexp_extract(source_file, '(\\d{4})-(\\d{2})', 1) AS INTEGER) * 12
            + CAST(regexp_extract(source_file, '(\\d{4})-(\\d{2})', 2) AS INTEGER)
            - (year(tpep_pickup_datetime) * 12 + month(tpep_pickup_datetime)) AS INTEGER)
         AS lag_months
FROM taxi_trips GROUP BY 1, 2, 4
"""

DUPLICATE_TRIP_REPORT = """
SELECT trip_id, count(*) AS copies, count(DISTINCT source_file) AS files,
       min(source_file) AS first_file,
       count(DISTINCT row(VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
             trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID,
             payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
             improvement_surcharge, total_amount, congestion_surcharge, Airport_fee)) = 1
         AS identical
FROM taxi_trips GROUP BY trip_id HAVING count(*) > 1
"""

QUARANTINE_REJECTED_TRIPS = f"""
SELECT trip_id, source_file, pickup_datetime AS tpep_pickup_datetime,
       dropoff_datetime AS tpep_dropoff_datetime, raw_passenger_count AS passenger_count,
       raw_trip_distance AS trip_distance, raw_fare_amount AS fare_amount,
       raw_total_amount AS total_amount,
       list_filter([
         CASE WHEN NOT coalesce(fare_amount > 0 AND NOT isnan(fare_amount), false) THEN 'fare' END,
         CASE WHEN NOT coalesce(total_amount > 0 AND NOT isnan(total_amount), false) THEN 'total' END,
         CASE WHEN NOT coalesce(trip_distance > 0 AND trip_distance < 500
                                AND NOT isnan(trip_distance), false) THEN 'distance' END,
         CASE WHEN NOT coalesce(passenger_count BETWEEN 1 AND 6, false) THEN 'passengers' END,
         CASE WHEN NOT coalesce(pickup_datetime < dropoff_datetime, false) THEN 'order' END,
         CASE WHEN NOT coalesce(trip_duration_mins > 0 AND trip_duration_mins < 300, false)
              THEN 'duration' END,
         CASE WHEN NOT coalesce(pickup_year = py AND pickup_month = pm, false) THEN 'period' END
       ], lambda x: x IS NOT NULL) AS reasons
FROM ({STANDARDIZED_TRIPS}) std
WHERE NOT ({KEEP_PREDICATE})
"""

CLEANING_SUMMARY = f"""
SELECT regexp_extract(source_file, '(\\d{{4}}-\\d{{2}})', 1) AS source_month,
       count(*) AS rows_in,
       count(*) FILTER (WHERE {KEEP_PREDICATE}) AS kept,
       count(*) - count(*) FILTER (WHERE {KEEP_PREDICATE}) AS removed,
       ((2000 * (count(*) - count(*) FILTER (WHERE {KEEP_PREDICATE})) + count(*))
         // (2 * count(*))) / 10.0 AS pct_removed
FROM ({STANDARDIZED_TRIPS}) std GROUP BY 1
"""

PARTITION_COUNTS = f"""{_SILVER_CTE}
SELECT pickup_year, pickup_month, count(*) AS trips FROM silver GROUP BY 1, 2
"""

VENDOR_SUMMARY = f"""{_SILVER_CTE}
SELECT vendor_id, count(*) AS trip_count, {_sum_money('fare_amount')} AS total_fare,
       {_mean_cents('fare_amount')} AS avg_fare, {_mean_cents('trip_distance')} AS avg_distance
FROM silver GROUP BY vendor_id ORDER BY total_fare DESC, vendor_id
"""

BUSIEST_HOURS = f"""{_SILVER_CTE}
SELECT CAST(hour(pickup_datetime) AS INTEGER) AS hour, count(*) AS trip_count,
       {_mean_cents('fare_amount')} AS avg_fare
FROM silver GROUP BY 1 ORDER BY trip_count DESC, hour LIMIT 5
"""

DISTANCE_BREAKDOWN = f"""{_SILVER_CTE}
SELECT CASE WHEN trip_distance <= 1 THEN 'Short (0-1 mile)'
            WHEN trip_distance <= 3 THEN 'Medium (1-3 miles)'
            WHEN trip_distance <= 10 THEN 'Long (3-10 miles)'
            ELSE 'Very Long (10+ miles)' END AS trip_size,
       count(*) AS trips, {_mean_cents('fare_amount')} AS avg_fare
FROM silver GROUP BY 1 ORDER BY trips DESC, trip_size
"""

REVENUE_BY_VENDOR = f"""{_FACT_CTE}
SELECT vendor_name, count(*) AS total_trips, {_sum_money('fare_amount', 15)} AS total_revenue,
       {_mean_cents('fare_amount', 10)} AS avg_fare
FROM fact GROUP BY vendor_name ORDER BY total_revenue DESC, vendor_name NULLS LAST
"""

_ZONE_RANKING = f"""{_FACT_CTE}, z AS (
SELECT pickup_zone, pickup_borough, count(*) AS trips,
       {_sum_money('fare_amount', 15)} AS revenue
FROM fact GROUP BY 1, 2)
"""

TOP_PICKUP_ZONES = f"""{_ZONE_RANKING}
SELECT * FROM z
ORDER BY revenue DESC, trips DESC, pickup_zone NULLS LAST, pickup_borough NULLS LAST LIMIT 10
"""

TOP_PICKUP_ZONES_PAGE = f"""{_ZONE_RANKING}
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY revenue DESC, trips DESC, pickup_zone NULLS LAST,
                                 pickup_borough NULLS LAST) AS INTEGER) AS position,
         pickup_zone, pickup_borough, trips, revenue FROM z)
WHERE position BETWEEN 11 AND 20 ORDER BY position
"""

TRIPS_BY_WEEKDAY = f"""{_FACT_CTE}, dim_date AS ({DATE_DIMENSION})
SELECT d.day_of_week, count(*) AS trips, {_mean_cents('f.fare_amount', 10)} AS avg_fare
FROM fact f JOIN dim_date d ON f.pickup_date = CAST(d.full_date AS DATE)
GROUP BY 1 ORDER BY trips DESC, day_of_week
"""

MONTHLY_REVENUE_TREND = f"""{_FACT_CTE}, m AS (
SELECT pickup_year, pickup_month, vendor_name, count(*) AS trips,
       {_sum_money('fare_amount', 15)} AS revenue,
       pickup_year * 12 + pickup_month - 1 AS idx
FROM fact GROUP BY 1, 2, 3)
SELECT a.pickup_year, a.pickup_month, a.vendor_name, a.trips, a.revenue,
       b.revenue AS prev_revenue,
       CASE WHEN b.revenue IS NULL OR b.revenue = 0 THEN NULL ELSE
         sign((a.revenue - b.revenue) * b.revenue)
         * ((2 * abs(CAST((a.revenue - b.revenue) * 100 AS HUGEINT)) * 1000
             + abs(CAST(b.revenue * 100 AS HUGEINT)))
            // (2 * abs(CAST(b.revenue * 100 AS HUGEINT)))) / 10.0 END AS change_pct
FROM m a LEFT JOIN m b
  ON a.vendor_name IS NOT DISTINCT FROM b.vendor_name AND b.idx = a.idx - 1
"""

ZONE_PAIR_ROUTES = f"""{_FACT_CTE}
SELECT pickup_location_id, dropoff_location_id, any_value(pickup_zone) AS pickup_zone,
       any_value(dropoff_zone) AS dropoff_zone, count(*) AS trips,
       {_sum_money('fare_amount', 15)} AS revenue
FROM fact GROUP BY 1, 2
ORDER BY trips DESC, revenue DESC, pickup_location_id, dropoff_location_id LIMIT 20
"""

HOURLY_WEEKDAY_HEATMAP = f"""{_FACT_CTE}
SELECT dayname(pickup_date) AS day_of_week, CAST(hour(pickup_datetime) AS INTEGER) AS hour,
       count(*) AS trips, {_mean_cents('fare_amount', 10)} AS avg_fare
FROM fact GROUP BY 1, 2
"""

PAYMENT_MIX_BY_VENDOR = f"""{_FACT_CTE}, g AS (
SELECT vendor_name, payment_name, count(*) AS trips FROM fact GROUP BY 1, 2)
SELECT vendor_name, payment_name, trips,
       trips / sum(trips) OVER (PARTITION BY vendor_name) AS share
FROM g
"""

AIRPORT_TRIPS_SUMMARY = f"""{_FACT_CTE}
SELECT pickup_year, pickup_month, count(*) AS trips, {_sum_money('fare_amount', 15)} AS revenue,
       {_sum_money('airport_fee', 15)} AS airport_fees, {_mean_cents('tip_amount', 10)} AS avg_tip
FROM fact WHERE airport_fee > 0 GROUP BY 1, 2
"""

LOCATION_DIMENSION = """
SELECT LocationID AS location_id, Borough AS borough, Zone AS zone_name, service_zone
FROM taxi_zones
"""

LANDED_TRIPS = """
SELECT *, CAST(regexp_extract(source_file, '(\\d{4})-(\\d{2})', 1) AS INTEGER) AS year,
       CAST(regexp_extract(source_file, '(\\d{4})-(\\d{2})', 2) AS INTEGER) AS month
FROM taxi_trips
"""

SILVER_GATE = f"""{_SILVER_CTE}, g AS (
SELECT printf('%04d-%02d', pickup_year, pickup_month) AS period,
       count(*) AS min_rows,
       count(*) FILTER (WHERE fare_amount <= 0) AS fare_positive,
       count(*) FILTER (WHERE trip_distance <= 0) AS distance_positive,
       count(*) FILTER (WHERE passenger_count <= 0) AS passengers_positive,
       count(*) FILTER (WHERE passenger_count IS NULL) AS passengers_not_null,
       count(*) FILTER (WHERE year(pickup_datetime) <> pickup_year) AS "year",
       count(*) FILTER (WHERE month(pickup_datetime) <> pickup_month) AS "month",
       count(*) FILTER (WHERE pickup_datetime >= dropoff_datetime) AS pickup_before_dropoff,
       count(*) FILTER (WHERE trip_duration_mins <= 0) AS duration_positive
FROM silver GROUP BY 1)
SELECT period, "check", observed,
       CASE WHEN "check" = 'min_rows' THEN observed > 2000000 ELSE observed = 0 END AS passed
FROM g UNPIVOT (observed FOR "check" IN (min_rows, fare_positive, distance_positive,
       passengers_positive, passengers_not_null, "year", "month", pickup_before_dropoff,
       duration_positive))
"""

GOLD_GATE = f"""{_FACT_CTE}, s AS (
SELECT count(*) AS s_rows, count(*) FILTER (WHERE fare_amount <= 0) AS s_fare,
       count(*) FILTER (WHERE trip_distance <= 0) AS s_dist
FROM ({CLEAN_TRIPS})), g AS (
SELECT count(*) AS g_rows, count(*) FILTER (WHERE vendor_id IS NULL) AS g_vendor_null,
       count(*) FILTER (WHERE fare_amount IS NULL) AS g_fare_null,
       count(*) FILTER (WHERE vendor_id IS NOT NULL AND vendor_id NOT IN (1, 2)) AS g_vendor_bad,
       count(*) FILTER (WHERE pickup_borough IS NULL) AS g_borough_null
FROM fact)
SELECT 'silver_min_rows' AS "check", s_rows AS observed, s_rows > 2000000 AS passed FROM s
UNION ALL SELECT 'silver_fare_positive', s_fare, s_fare = 0 FROM s
UNION ALL SELECT 'silver_distance_positive', s_dist, s_dist = 0 FROM s
UNION ALL SELECT 'row_parity', (SELECT g_rows FROM g) - s_rows, (SELECT g_rows FROM g) = s_rows
  FROM s
UNION ALL SELECT 'vendor_not_null', g_vendor_null, g_vendor_null = 0 FROM g
UNION ALL SELECT 'fare_not_null', g_fare_null, g_fare_null = 0 FROM g
UNION ALL SELECT 'vendor_accepted', g_vendor_bad, g_vendor_bad = 0 FROM g
UNION ALL SELECT 'pickup_borough_null', g_borough_null, true FROM g
"""

DEDUP_BY_KEY = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY source_file,
         tpep_dropoff_datetime DESC NULLS LAST, total_amount DESC NULLS LAST,
         fare_amount DESC NULLS LAST, VendorID, tpep_pickup_datetime, passenger_count,
         trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID,
         payment_type, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
         congestion_surcharge, Airport_fee) AS rn
  FROM taxi_trips) WHERE rn = 1
"""

_UPLIFT = ("CAST(round(CAST({c} AS DECIMAL(18,2)) * CAST(1.10 AS DECIMAL(3,2)), 2) AS DOUBLE)")

UPDATE_WHERE = f"""
SELECT trip_id, vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance,
       rate_code_id, store_and_fwd_flag, pickup_location_id, dropoff_location_id, payment_type,
       CASE WHEN vendor_id = 1 THEN {_UPLIFT.format(c='fare_amount')} ELSE fare_amount END
         AS fare_amount,
       extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
       CASE WHEN vendor_id = 1 THEN {_UPLIFT.format(c='total_amount')} ELSE total_amount END
         AS total_amount,
       congestion_surcharge, airport_fee, pickup_date, pickup_year, pickup_month,
       trip_duration_mins
FROM ({CLEAN_TRIPS}) WHERE trip_id % 2 = 0
"""

JOIN_SNAPSHOT_DIFF = f"""
WITH v0 AS (SELECT DISTINCT trip_id, fare_amount FROM ({CLEAN_TRIPS}) WHERE trip_id % 2 = 0),
v1 AS (SELECT DISTINCT trip_id, vendor_id, fare_amount FROM ({UPDATE_WHERE}))
SELECT v1.trip_id, v1.vendor_id, CAST(v0.fare_amount AS DECIMAL(18,2)) AS old_fare,
       CAST(v1.fare_amount AS DECIMAL(18,2)) AS new_fare,
       CAST(v1.fare_amount AS DECIMAL(18,2)) - CAST(v0.fare_amount AS DECIMAL(18,2))
         AS fare_difference
FROM v1 JOIN v0 USING (trip_id)
"""

_PAYMENT_LABEL = """CASE payment_type WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Cash'
  WHEN 3 THEN 'No Charge' WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided Trip'
  END"""

APPEND_MERGE_SCHEMA = f"""
SELECT *, CAST(NULL AS VARCHAR) AS payment_method FROM ({UPDATE_WHERE})
UNION ALL
SELECT {SILVER_COLUMNS_SQL}, {_PAYMENT_LABEL} AS payment_method
FROM ({CLEAN_TRIPS}) WHERE trip_id % 2 = 1
"""

ALTER_COLUMNS = f"""
SELECT * RENAME (payment_method AS payment_name), CAST(NULL AS DOUBLE) AS tip_rate
FROM ({APPEND_MERGE_SCHEMA})
"""

CHECK_MIN_ROWS = f"""
SELECT 'bronze' AS table_name, count(*) AS observed, count(*) > 2000000 AS passed FROM taxi_trips
UNION ALL
SELECT 'silver', count(*), count(*) > 2000000 FROM ({CLEAN_TRIPS})
"""

CHECK_RULE_VIOLATIONS = """
WITH c AS (SELECT
  count(*) FILTER (WHERE fare_amount <= 0 AND NOT isnan(fare_amount)) AS fare_not_positive,
  count(*) FILTER (WHERE total_amount <= 0 AND NOT isnan(total_amount)) AS total_not_positive,
  count(*) FILTER (WHERE trip_distance <= 0 AND NOT isnan(trip_distance)) AS distance_not_positive,
  count(*) FILTER (WHERE passenger_count <= 0) AS passengers_not_positive,
  count(*) FILTER (WHERE passenger_count > 6) AS passengers_over_six,
  count(*) FILTER (WHERE tpep_pickup_datetime >= tpep_dropoff_datetime)
    AS pickup_not_before_dropoff
FROM taxi_trips)
SELECT rule, observed, observed = 0 AS passed
FROM c UNPIVOT (observed FOR rule IN (fare_not_positive, total_not_positive,
  distance_not_positive, passengers_not_positive, passengers_over_six,
  pickup_not_before_dropoff))
"""

_TRIP_COLUMNS = ["trip_id", "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime",
                 "passenger_count", "trip_distance", "RatecodeID", "store_and_fwd_flag",
                 "PULocationID", "DOLocationID", "payment_type", "fare_amount", "extra", "mta_tax",
                 "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
                 "congestion_surcharge", "Airport_fee", "source_file"]

CHECK_NOT_NULL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS nulls, "
    f"count(*) FILTER (WHERE \"{c}\" IS NULL) = 0 AS passed FROM taxi_trips"
    for c in _TRIP_COLUMNS)

CHECK_ACCEPTED_VALUES = """
SELECT 'VendorID' AS column_name,
       count(*) FILTER (WHERE VendorID IS NOT NULL AND VendorID NOT IN (1, 2)) AS violations
FROM taxi_trips
UNION ALL SELECT 'RatecodeID', count(*) FILTER (WHERE RatecodeID NOT BETWEEN 1 AND 6) FROM taxi_trips
UNION ALL SELECT 'payment_type', count(*) FILTER (WHERE payment_type NOT BETWEEN 1 AND 6)
  FROM taxi_trips
UNION ALL SELECT 'store_and_fwd_flag', count(*) FILTER (WHERE store_and_fwd_flag NOT IN ('N', 'Y'))
  FROM taxi_trips
"""
CHECK_ACCEPTED_VALUES = f"SELECT *, violations = 0 AS passed FROM ({CHECK_ACCEPTED_VALUES})"

CHECK_ROW_PARITY = f"""
WITH s AS (SELECT count(*) AS n FROM ({CLEAN_TRIPS})), g AS (SELECT count(*) AS n FROM ({ENRICHED_FACT}))
SELECT (SELECT n FROM s) AS silver_rows, (SELECT n FROM g) AS gold_rows,
       (SELECT n FROM s) = (SELECT n FROM g) AS passed
"""

QUARANTINE_REASON_COUNTS = f"""
SELECT regexp_extract(source_file, '(\\d{{4}}-\\d{{2}})', 1) AS source_month, rule, count(*) AS rows
FROM (SELECT source_file, unnest(reasons) AS rule FROM ({QUARANTINE_REJECTED_TRIPS}))
GROUP BY 1, 2
"""

ZONE_PAIR_ROUTES_BY_MONTH = f"""{_FACT_CTE}, g AS (
SELECT pickup_year, pickup_month, pickup_location_id, dropoff_location_id, count(*) AS trips,
       {_sum_money('fare_amount', 15)} AS revenue
FROM fact GROUP BY 1, 2, 3, 4)
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY pickup_year, pickup_month
         ORDER BY trips DESC, revenue DESC, pickup_location_id, dropoff_location_id) AS INTEGER)
         AS rank
  FROM g) WHERE rank <= 20
"""

REVENUE_CUBE = f"""
WITH fact AS (SELECT * REPLACE (printf('%04d-%02d', pickup_year, pickup_month) AS pickup_month)
              FROM ({ENRICHED_FACT}) f)
SELECT coalesce(nullif(concat_ws(',', CASE WHEN grouping(pickup_month) = 0 THEN 'pickup_month' END,
                                 CASE WHEN grouping(vendor_name) = 0 THEN 'vendor_name' END,
                                 CASE WHEN grouping(pickup_borough) = 0 THEN 'pickup_borough' END), ''),
                'total') AS split_by,
       pickup_month, vendor_name, pickup_borough, count(*) AS trips,
       {_sum_money('fare_amount')} AS revenue, {_mean_cents('fare_amount', 10)} AS avg_fare,
       count(DISTINCT pickup_location_id) AS zones
FROM fact GROUP BY CUBE (pickup_month, vendor_name, pickup_borough)
"""

# The running number of trips at every start of a trip or of a day
PEAK_TRIPS = f"""
WITH trips AS (SELECT DISTINCT * FROM ({CLEAN_TRIPS}) c),
days AS (
    SELECT vendor_id, pickup_datetime, dropoff_datetime,
           unnest(generate_series(CAST(pickup_date AS TIMESTAMP),
                                  dropoff_datetime - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS midnight
    FROM trips),
events AS (
    SELECT vendor_id, midnight, greatest(pickup_datetime, midnight) AS moment, 1 AS change FROM days
    UNION ALL
    SELECT vendor_id, midnight, dropoff_datetime, -1 FROM days WHERE dropoff_datetime < midnight + INTERVAL 1 DAY),
running AS (
    SELECT vendor_id, midnight, moment,
           sum(change) OVER (PARTITION BY vendor_id, midnight ORDER BY moment RANGE UNBOUNDED PRECEDING) AS trips
    FROM events)
SELECT vendor_id, CAST(midnight AS DATE) AS day, CAST(trips AS BIGINT) AS peak_trips, moment AS peak_at
FROM running
QUALIFY row_number() OVER (PARTITION BY vendor_id, midnight ORDER BY trips DESC, moment) = 1
"""

CORRECTED_ZONE_REVENUE = f"""
WITH corrections AS (
    SELECT * EXCLUDE corrected_at FROM trip_corrections
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY corrected_at DESC) = 1),
records AS (
    SELECT * FROM corrections UNION ALL
    SELECT * FROM taxi_trips WHERE trip_id NOT IN (SELECT trip_id FROM corrections))
SELECT pickup_location_id, date_trunc('hour', pickup_datetime) AS window_start, count(*) AS trips,
       {_sum_money('fare_amount')} AS revenue
FROM ({CLEAN_TRIPS.replace('FROM taxi_trips', 'FROM records')}) c
GROUP BY ALL
"""

_CODES = ["VendorID", "passenger_count", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID",
          "payment_type"]
_MEASURES = ["trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
             "improvement_surcharge", "total_amount", "congestion_surcharge", "Airport_fee"]
_CELLS = " UNION ALL ".join(
    [f"SELECT source_file, '{c}' AS name, CAST({c} AS VARCHAR) AS code, NULL::DOUBLE AS number FROM taxi_trips" for c in _CODES]
    + [f"SELECT source_file, '{c}', NULL, {c} FROM taxi_trips" for c in _MEASURES])

MONTHLY_FILE_DRIFT = f"""
WITH files AS (SELECT source_file AS now, count(*) AS size FROM taxi_trips GROUP BY 1),
pairs AS (SELECT *, lag(now) OVER (ORDER BY now) AS before, lag(size) OVER (ORDER BY now) AS size_before FROM files),
apart AS (
    SELECT now, name, code, number,
           count(*) FILTER (WHERE source_file = now) / size - count(*) FILTER (WHERE source_file = before) / size_before AS d
    FROM ({_CELLS}) JOIN pairs ON source_file IN (now, before) WHERE before IS NOT NULL
    GROUP BY now, name, code, number, size, size_before),
running AS (
    SELECT *, sum(d) OVER (PARTITION BY now, name ORDER BY number NULLS FIRST) AS distance FROM apart)
SELECT regexp_extract(now, '(\\d{{4}}-\\d{{2}})', 1) AS source_month, name AS "column",
       round(CASE WHEN name IN ({", ".join(f"'{c}'" for c in _CODES)}) THEN sum(abs(d)) / 2
                  ELSE max(abs(distance)) END, 6) AS difference
FROM running GROUP BY now, name
"""

# The whole state at the end of every month, and where it differs from the month before
REVENUE_RESTATEMENTS = f"""
WITH months AS (
    SELECT DISTINCT regexp_extract(source_file, '(\\d{{4}}-\\d{{2}})', 1) AS known FROM taxi_trips
    UNION SELECT DISTINCT strftime(corrected_at, '%Y-%m') FROM trip_corrections),
corrections AS (
    SELECT known, c.* EXCLUDE corrected_at FROM trip_corrections c JOIN months ON strftime(corrected_at, '%Y-%m') <= known
    QUALIFY row_number() OVER (PARTITION BY known, trip_id ORDER BY corrected_at DESC) = 1),
records AS (
    SELECT * FROM corrections UNION ALL
    SELECT known, t.* FROM taxi_trips t JOIN months ON regexp_extract(source_file, '(\\d{{4}}-\\d{{2}})', 1) <= known
    WHERE (known, trip_id) NOT IN (SELECT (known, trip_id) FROM corrections)),
valid AS (
    SELECT known, strftime(pickup_datetime, '%Y-%m') AS month, CAST(fare_amount AS DECIMAL(18,2)) AS fare
    FROM ({STANDARDIZED_TRIPS.replace('SELECT trip_id', 'SELECT known, trip_id').replace('FROM taxi_trips', 'FROM records')})
    WHERE {KEEP_PREDICATE}),
states AS (
    SELECT m.month, known, count(fare) AS trips, CAST(coalesce(sum(fare), 0) AS DECIMAL(18,2)) AS revenue
    FROM (SELECT DISTINCT month FROM valid) m CROSS JOIN months LEFT JOIN valid v USING (month, known) GROUP BY ALL),
changes AS (
    SELECT *, trips - lag(trips, 1, 0) OVER w AS trips_change,
           CAST(revenue - lag(revenue, 1, 0) OVER w AS DECIMAL(18,2)) AS revenue_change
    FROM states WINDOW w AS (PARTITION BY month ORDER BY known))
SELECT month AS pickup_month, known AS known_month, trips, revenue, trips_change, revenue_change
FROM changes WHERE trips_change <> 0 OR revenue_change <> 0
"""

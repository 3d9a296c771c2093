"""Single cleaning and star-schema steps against their SQL, and the scalar families."""

from __future__ import annotations

import pytest

from strata.plans import customers_sql, steps, steps_sql, taxi, taxi_sql
from tests.compare import assert_same
from tests.conftest import duck

CASES = [
    (steps.scan_table_path, steps_sql.SCAN_TABLE_PATH),
    (steps.scan_catalog_table, steps_sql.SCAN_TABLE_PATH),
    (steps.scan_parquet, steps_sql.SCAN_PARQUET),
    (steps.rename_columns, steps_sql.RENAME_COLUMNS),
    (steps.cast_columns, steps_sql.CAST_COLUMNS),
    (steps.round_measures, steps_sql.ROUND_MEASURES),
    (steps.derive_date_parts, steps_sql.DERIVE_DATE_PARTS),
    (steps.derive_duration, steps_sql.DERIVE_DURATION),
    (steps.filter_valid_trips, steps_sql.FILTER_VALID_TRIPS),
    (steps.filter_period, steps_sql.FILTER_PERIOD),
    (steps.bucket_case, steps_sql.BUCKET_CASE),
    (steps.project_columns, steps_sql.PROJECT_COLUMNS),
    (steps.join_broadcast_lookup, steps_sql.JOIN_BROADCAST_LOOKUP),
    (steps.join_role_playing, steps_sql.JOIN_ROLE_PLAYING),
    (steps.join_date_dimension, steps_sql.JOIN_DATE_DIMENSION),
    (steps.join_left_residual, steps_sql.JOIN_LEFT_RESIDUAL),
    (steps.join_anti_not_exists, steps_sql.JOIN_ANTI_NOT_EXISTS),
    (steps.top_k, steps_sql.TOP_K),
    (steps.offset_fetch, taxi_sql.TOP_PICKUP_ZONES_PAGE),
    (steps.insert_select, customers_sql.SCD2_FIRST_BATCH),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


def test_sort_rows_is_ordered(spark, sf001):
    assert_same(steps.sort_rows(spark, sf001), duck(sf001), steps_sql.SORT_ROWS, ordered=True)


def test_surrogate_ids_are_unique(spark, sf001):
    ids = steps.assign_surrogate_ids(spark, sf001)
    assert ids.select("trip_surrogate_key").distinct().count() == taxi.silver(spark, sf001).count()


def test_scalar_families(spark, sf001):
    math_rows = steps.scalar_math_logic(spark, sf001).collect()
    assert all(r["pairs"] == r["seats_doubled"] // 4 for r in math_rows)
    dt_rows = steps.scalar_datetime(spark, sf001).collect()
    names = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
    assert all(names[r["weekday"]] == r["day_name"] for r in dt_rows)
    assert all(r["date_key"] // 100 % 100 in range(1, 13) for r in dt_rows)
    str_rows = steps.scalar_string(spark, sf001).collect()
    assert all(len(r["zone_code"]) == 3 and r["quarter"] in ("Q1", "Q2", "Q3", "Q4")
               for r in str_rows)
    assert all(r["route"].endswith(f" -> {r['parsed_dropoff']}") for r in str_rows)

"""Quality checks and gates: reference SQL on the tables, and inputs that must fail."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.operators import quality, star
from strata.plans import integrity, integrity_sql, taxi, taxi_sql
from strata.sources.tables import zones
from tests.compare import assert_same
from tests.conftest import duck


@pytest.mark.parametrize("job,sql", [
    (taxi.silver_gate, taxi_sql.SILVER_GATE),
    (taxi.gold_gate, taxi_sql.GOLD_GATE),
    (taxi.check_min_rows, taxi_sql.CHECK_MIN_ROWS),
    (taxi.check_rule_violations, taxi_sql.CHECK_RULE_VIOLATIONS),
    (taxi.check_not_null, taxi_sql.CHECK_NOT_NULL),
    (taxi.check_accepted_values, taxi_sql.CHECK_ACCEPTED_VALUES),
    (taxi.check_row_parity, taxi_sql.CHECK_ROW_PARITY),
    (integrity.check_primary_key, integrity_sql.CHECK_PRIMARY_KEY),
    (integrity.check_foreign_keys, integrity_sql.CHECK_FOREIGN_KEYS),
])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_gate_passes_with_low_floor_and_fails_on_bad_rows(spark, sf001):
    silver = taxi.silver(spark, sf001)
    report = quality.silver_gate(silver, floor=10)
    assert quality.enforce(report) is report
    # made-up bad rows: a zero fare and a NULL passenger count in one period
    bad = silver.limit(2).withColumn("fare_amount", F.lit(0.0)).withColumn(
        "passenger_count", F.lit(None).cast("int"))
    report = quality.silver_gate(silver.unionByName(bad), floor=10)
    failed = {(r["check"]) for r in report.filter(~F.col("passed")).collect()}
    assert failed == {"fare_positive", "passengers_not_null"}
    with pytest.raises(quality.GateFailed):
        quality.enforce(report)


def test_gold_gate_reports_fan_out_from_a_repeated_zone(spark, sf001):
    silver = taxi.silver(spark, sf001)
    z = zones(spark, sf001)
    doubled = z.unionByName(z.filter(F.col("LocationID") == 142))
    fact = star.enrich_trips(silver, doubled)
    parity = quality.row_parity(silver, fact).collect()[0]
    assert parity["gold_rows"] > parity["silver_rows"] and not parity["passed"]
    report = {r["check"]: r for r in quality.gold_gate(silver, fact, floor=10).collect()}
    assert not report["row_parity"]["passed"]
    assert report["pickup_borough_null"]["passed"]  # a warning never fails


def test_checks_do_not_count_null_or_nan(spark):
    # made-up rows: NULL and NaN operands are never violations
    df = spark.createDataFrame([
        (float("nan"), None, None, None), (None, float("nan"), 0, None), (-1.0, 0.0, 7, "n"),
    ], "fare_amount double, trip_distance double, passenger_count bigint, store_and_fwd_flag string")
    df = (df.withColumn("total_amount", F.lit(1.0))
          .withColumn("tpep_pickup_datetime", F.lit(None).cast("timestamp_ntz"))
          .withColumn("tpep_dropoff_datetime", F.lit(None).cast("timestamp_ntz")))
    got = {r["rule"]: r["observed"] for r in quality.rule_violations(df).collect()}
    assert got == {"fare_not_positive": 1, "total_not_positive": 0, "distance_not_positive": 1,
                   "passengers_not_positive": 1, "passengers_over_six": 1,
                   "pickup_not_before_dropoff": 0}
    acc = {r["column_name"]: r["violations"] for r in quality.accepted_values(
        df.withColumn("VendorID", F.lit(None).cast("int")).withColumn("RatecodeID", F.lit(99))
        .withColumn("payment_type", F.lit(1))).collect()}
    assert acc == {"VendorID": 0, "RatecodeID": 3, "payment_type": 0, "store_and_fwd_flag": 1}


def test_primary_and_foreign_key_failures(spark):
    # made-up keys: 1 repeated, one NULL key; child values 3 and 4 have no parent
    parent = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k bigint")
    pk = quality.primary_key(parent, "p", "k").collect()[0]
    assert (pk["duplicate_keys"], pk["null_keys"], pk["passed"]) == (1, 1, False)
    child = spark.createDataFrame([(1,), (3,), (3,), (4,), (None,)], "c bigint")
    fk = quality.foreign_key(child, "child", "c", parent, "p", "k").collect()[0]
    assert (fk["orphan_rows"], fk["orphan_keys"], fk["passed"]) == (3, 2, False)


def test_many_foreign_keys_in_one_scan_match_one_at_a_time(spark, sf001):
    from strata.sources.tables import read_table
    orders = read_table(spark, sf001, "delivery_orders")
    refs = {
        "customer_id": (read_table(spark, sf001, "diners"), "diners", "diner_id"),
        "restaurant_id": (read_table(spark, sf001, "restaurants"), "restaurants", "restaurant_id"),
        "rider_id": (read_table(spark, sf001, "riders"), "riders", "rider_id"),
    }
    together = sorted(tuple(r) for r in quality.foreign_keys(orders, "delivery_orders", refs,
                                                              small_parents=False).collect())
    alone = sorted(tuple(r) for c, (p, pn, pc) in refs.items()
                   for r in quality.foreign_key(orders, "delivery_orders", c, p, pn, pc).collect())
    assert together == alone

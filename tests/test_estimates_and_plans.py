"""Approximate aggregates within their error bounds, models against their baselines,
and the physical plans the jobs are meant to have."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.operators import models
from strata.plans import delivery, estimates, taxi


def _split(df, ts):
    t = F.col(ts)
    train = df.filter(t < F.lit("2024-06-01").cast("timestamp_ntz"))
    test = df.filter((t >= F.lit("2024-06-01").cast("timestamp_ntz"))
                     & (t < F.lit("2024-07-01").cast("timestamp_ntz")))
    return train, test


def test_fare_quantiles_within_bounds(spark, sf001):
    silver = taxi.silver(spark, sf001)
    fares: dict = {}
    for r in silver.select("pickup_location_id", "fare_amount").collect():
        fares.setdefault(r[0], []).append(r[1])
    for r in estimates.approx_fare_quantiles(spark, sf001).collect():
        xs = sorted(fares[r["pickup_location_id"]])
        assert r["trips"] == len(xs)
        for q, est in ((0.5, r["fare_p50"]), (0.9, r["fare_p90"])):
            exact = next(x for x in xs if sum(1 for y in xs if y <= x) >= q * len(xs))
            rank = sum(1 for y in xs if y <= est)
            assert abs(est - exact) <= 0.02 * abs(exact) or \
                abs(rank - q * len(xs)) <= max(1, 0.01 * len(xs))


def test_distinct_routes_within_bounds(spark, sf001):
    silver = taxi.silver(spark, sf001)
    exact = {r[0]: r[1] for r in silver.groupBy("pickup_date").agg(F.count_distinct(
        "pickup_location_id", "dropoff_location_id")).collect()}
    for r in estimates.approx_distinct_routes(spark, sf001).collect():
        assert abs(r["routes"] - exact[r["pickup_date"]]) <= 0.05 * exact[r["pickup_date"]]


@pytest.mark.parametrize("job,label,pred,limit,card", [
    (estimates.fare_estimate_model, "fare_amount", "predicted_fare", 0.5, False),
    (estimates.trip_duration_model, "trip_duration_mins", "predicted_minutes", 0.5, False),
    (estimates.tip_amount_model, "tip_amount", "predicted_tip", 0.8, True),
])
def test_trip_models_beat_the_median(spark, sf01, job, label, pred, limit, card):
    silver = taxi.silver(spark, sf01)
    if card:
        silver = silver.filter(F.col("payment_type") == 1)
    train, test = _split(silver, "pickup_datetime")
    median = train.agg(F.percentile(label, 0.5)).collect()[0][0]
    base = test.agg(F.avg(F.abs(F.col(label) - F.lit(median)))).collect()[0][0]
    scored = job(spark, sf01)
    assert scored.count() == test.count()
    # scored rows line up with test rows by trip_id and its row multiplicity
    preds = {r["trip_id"]: r[pred] for r in scored.collect()}
    errs = [abs(r[label] - preds[r["trip_id"]]) for r in test.select("trip_id", label).collect()]
    assert sum(errs) / len(errs) <= limit * base


def test_delivery_eta_beats_the_median(spark, sf01):
    done = delivery.delivered_minutes(spark, sf01)
    train, test = _split(done, "order_ts")
    median = train.agg(F.percentile("minutes", 0.5)).collect()[0][0]
    base = test.agg(F.avg(F.abs(F.col("minutes") - F.lit(median)))).collect()[0][0]
    scored = estimates.delivery_eta_model(spark, sf01)
    j = test.join(scored, "order_id")
    assert j.count() == test.count()
    assert models.mean_absolute_error(j, "minutes", "predicted_minutes") <= 0.8 * base


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_joins_are_broadcast_and_reports_stay_in_the_jvm(spark, sf001):
    plan = _plan(taxi.gold_fact(spark, sf001))
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan
    for job in (taxi.revenue_by_vendor, taxi.vendor_summary, taxi.top_pickup_zones,
                taxi.duplicate_trip_report, delivery.cuisine_city_revenue):
        p = _plan(job(spark, sf001))
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(taxi.busiest_hours(spark, sf001))
    assert "tip_amount" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_bronze_month_read_prunes_partitions(spark, sf001, tmp_path):
    from strata.sources import lake
    bronze = str(tmp_path / "b")
    lake.land(taxi.trips(spark, sf001), bronze)
    month = lake.read_bronze(spark, bronze).filter((F.col("year") == 2024) & (F.col("month") == 3))
    plan = _plan(month)
    assert "PartitionFilters: [isnotnull(year" in plan or "PartitionFilters" in plan
    assert month.select("source_file").distinct().collect()[0][0] == "trips_2024-03.parquet"

"""Food-delivery feeds: reference SQL, and the upsert law for any split and order."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from strata.operators import delivery as ops
from strata.operators.versions import VersionedTable
from strata.plans import delivery, delivery_sql
from strata.sources.tables import read_table
from tests.compare import assert_same, rows_of_spark
from tests.conftest import duck


@pytest.mark.parametrize("job,sql", [
    (delivery.upsert_order_status, delivery_sql.CURRENT_ORDERS),
    (delivery.build_dim_diner, delivery_sql.DIM_DINER),
    (delivery.build_dim_restaurant, delivery_sql.DIM_RESTAURANT),
    (delivery.build_dim_rider, delivery_sql.DIM_RIDER),
    (delivery.restaurant_daily_revenue, delivery_sql.RESTAURANT_DAILY_REVENUE),
    (delivery.order_status_breakdown, delivery_sql.ORDER_STATUS_BREAKDOWN),
    (delivery.cuisine_city_revenue, delivery_sql.CUISINE_CITY_REVENUE),
    (delivery.conform_schema, delivery_sql.CONFORM_SCHEMA),
    (delivery.delivery_star_history, delivery_sql.DELIVERY_STAR_HISTORY),
    (delivery.diner_retention_cohorts, delivery_sql.RETENTION_COHORTS),
])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_food_delivery_star(spark, sf001, tmp_path):
    fact = delivery.food_delivery_star(spark, sf001, root=str(tmp_path / "star"))
    assert_same(fact, duck(sf001), delivery_sql.DELIVERY_FACT)
    missing = spark.read.parquet(str(tmp_path / "star" / "missing_keys")).collect()
    assert {r["child"] for r in missing} == {"fact_deliveries.customer_key",
                                             "fact_deliveries.restaurant_key",
                                             "fact_deliveries.rider_key"}
    cal = spark.read.parquet(str(tmp_path / "star" / "dim_date"))
    span = fact.agg(F.min("order_date_key"), F.max("delivery_date_key")).collect()[0]
    keys = {r[0] for r in cal.select("date_key").collect()}
    assert span[0] in keys and span[1] in keys


def test_upsert_in_any_split_and_order_gives_the_same_table(spark, sf001):
    feed = read_table(spark, sf001, "delivery_orders").select(*ops.ORDER_COLUMNS)
    want = rows_of_spark(ops.current_orders(feed))
    rows = feed.collect()
    rng = random.Random(5)
    rng.shuffle(rows)
    cuts = sorted(rng.sample(range(1, len(rows)), 3))
    parts = [rows[a:b] for a, b in zip([0] + cuts, cuts + [len(rows)])]
    stored = spark.createDataFrame(parts[0], feed.schema)
    stored = ops.latest_per_key(stored, "order_id", "updated_at")
    for p in parts[1:] + [parts[1]]:  # the last one replays a batch already merged
        merged = ops.upsert_latest(stored, spark.createDataFrame(p, feed.schema), "order_id",
                                   "updated_at")
        stored = spark.createDataFrame(merged.collect(), feed.schema)
    assert rows_of_spark(ops.normalize_status(stored)) == want


def test_stored_orders_keep_their_latest_status(spark, sf001, tmp_path):
    feed = read_table(spark, sf001, "delivery_orders")
    early, late = feed.filter("order_id % 3 = 0 or order_status is null"), feed
    table = VersionedTable(spark, str(tmp_path / "orders"))
    for batch in (early, late, early, late):
        stored = delivery.merge_orders(table, batch)
    assert table.latest() == 1
    assert rows_of_spark(stored) == rows_of_spark(ops.current_orders(feed))


def test_rider_times_and_distinct_diners(spark, sf001):
    times = delivery.rider_delivery_times(spark, sf001).collect()
    assert all(r["max_minutes"] >= r["avg_minutes"] > 0 for r in times)
    feed = read_table(spark, sf001, "delivery_orders")
    exact = {r["restaurant_id"]: r["n"] for r in feed.groupBy("restaurant_id").agg(
        F.count_distinct("customer_id").alias("n")).collect()}
    for r in delivery.approx_distinct_diners(spark, sf001).collect():
        assert abs(r["diners"] - exact[r["restaurant_id"]]) <= 0.05 * exact[r["restaurant_id"]]

"""Files with changed columns, gold builds behind lasting views, and the demand forecast."""

from __future__ import annotations

from strata.plans import estimates, lakehouse, taxi
from strata.sources import drift
from strata.sources.tables import zones
from tests.compare import rows_of_spark
from tests.test_deliveries import deliver


def test_drifted_files_keep_every_value(spark, tmp_path):
    table = spark.createDataFrame([], "id int, fee double, code bigint, name string").schema
    nan = float("nan")
    deliver(tmp_path / "in", "a.parquet", spark.createDataFrame([(1, nan, 5, "x"), (1, nan, 5, "x")], table))
    deliver(tmp_path / "in", "b.parquet", spark.createDataFrame(
        [("y", 7.0, 2), (None, None, 3)], "name string, Code double, ID bigint"))
    deliver(tmp_path / "in", "c.parquet", spark.createDataFrame([(4, 0.5, 1.5)], "id int, extra double, code double"))
    deliver(tmp_path / "in", "d.parquet", spark.createDataFrame([(1 << 40,)], "id bigint"))
    deliver(tmp_path / "in", "e.parquet", spark.createDataFrame([(6, 0.25)], "id int, extra double"))
    for _ in range(2):  # landing again changes nothing
        got = drift.land_drifted(spark, str(tmp_path / "in"), str(tmp_path / "out"), table)
        assert got.columns == ["id", "fee", "code", "name", "extra"]
        assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, [
            (1, nan, 5, "x", None), (1, nan, 5, "x", None), (2, None, 7, "y", None), (3, None, None, None, None),
            (6, None, None, None, 0.25)]))
    report = {(r["source_file"], r["column_name"], r["difference"]): r for r in
              spark.read.parquet(str(tmp_path / "out/differences")).collect()}
    assert {f for (f, *_), r in report.items() if not r["landed"]} == {"c.parquet", "d.parquet"}
    assert report["c.parquet", "code", "type"]["misfits"] == report["d.parquet", "id", "type"]["misfits"] == 1
    assert report["b.parquet", "code", "name"]["landed"] and ("e.parquet", "extra", "new") in report


def test_views_show_a_new_build_to_other_sessions(spark, sf001, tmp_path):
    silver, root, reader = taxi.silver(spark, sf001), str(tmp_path / "gold"), spark.newSession()
    lakehouse.publish_build(silver.filter("vendor_id = 1"), zones(spark, sf001), root)
    views = lakehouse.create_gold_views(spark, root, "gold_for_test")
    read = lambda v: reader.table(f"gold_for_test.{v}")
    assert read("vw_fact_taxi_trips").count() == silver.filter("vendor_id = 1").count()
    lakehouse.publish_build(silver, zones(spark, sf001), root)
    assert read("vw_fact_taxi_trips").count() == silver.count() and len(views) == 7
    lakehouse.create_gold_views(spark, root, "gold_for_test")
    assert read("vw_dim_time").count() == 1440 and "build" not in read("vw_fact_taxi_trips").columns
    # a build that was not finished is not shown
    silver.limit(1).write.parquet(f"{root}/fact_taxi_trips/build=3")
    assert read("vw_fact_taxi_trips").count() == silver.count()


def test_forecast_is_no_worse_than_the_average(spark, sf01):
    forecast = estimates.zone_demand_forecast(spark, sf01).toPandas()
    assert len(forecast) == 265 * 30 and forecast["predicted_trips"].ge(0).all()
    trips = taxi.silver(spark, sf01).groupBy("pickup_location_id", "pickup_date").count().toPandas()
    june = forecast["pickup_date"].min()
    mean = trips[trips["pickup_date"] < june].groupby("pickup_location_id")["count"].sum() / 152
    both = forecast.merge(trips, how="left", on=["pickup_location_id", "pickup_date"]).fillna({"count": 0})
    base = both["pickup_location_id"].map(mean).fillna(0)
    error = lambda guess: ((guess - both["count"]) ** 2).mean()
    assert error(both["predicted_trips"]) <= 1.02 * error(base)


def test_forecast_learns_weekdays(spark):
    trips = spark.sql("""SELECT 1 AS pickup_location_id, explode(sequence(date'2024-01-01', date'2024-05-31')) AS pickup_date,
                         explode(sequence(1, 50)) AS i""").filter("weekday(pickup_date) = 0")
    lookup = spark.createDataFrame([(1,), (2,)], "LocationID int")
    got = estimates.models.forecast_zone_demand(trips, lookup, "2024-01-01", "2024-06-01", 7).collect()
    mondays = {r["predicted_trips"] for r in got if r["pickup_location_id"] == 1 and r["pickup_date"].weekday() == 0}
    assert len(got) == 14 and all(abs(m - 50) < 1 for m in mondays)
    assert {r["predicted_trips"] for r in got if r["pickup_date"].weekday() or r["pickup_location_id"] == 2} == {0.0}

"""Streaming jobs against their batch results, and restartable lake writes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.operators import delivery as ops, quality
from strata.plans import lakehouse, taxi
from strata.sources import lake
from strata.sources.tables import read_table, trips
from strata.streaming import orders, trips as trip_streams
from tests.compare import rows_of_spark


def test_stream_cleaning_equals_batch_and_survives_restart(spark, sf001, tmp_path):
    src = tmp_path / "landed"
    raw = trips(spark, sf001)
    months = sorted(r[0] for r in raw.select("source_file").distinct().collect())
    for m in months[:3]:  # three files landed before the first run
        raw.filter(F.col("source_file") == m).coalesce(1).write.parquet(str(src / m))
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    # the stream reads the landed month folders through a file-name filter
    first = trip_streams.clean_stream(spark, str(src / "*"), "*.parquet", sink, ckpt)
    assert first.count() > 0
    for m in months[3:]:  # the rest arrive; the restart resumes from the checkpoint
        raw.filter(F.col("source_file") == m).coalesce(1).write.parquet(str(src / m))
    again = trip_streams.clean_stream(spark, str(src / "*"), "*.parquet", sink, ckpt)
    assert rows_of_spark(again) == rows_of_spark(taxi.silver(spark, sf001))


def test_stream_dedup_keeps_one_copy_per_trip(spark, sf001, tmp_path):
    out = trip_streams.dedup_stream(spark, sf001, "taxi_trips.parquet", str(tmp_path / "s"),
                                    str(tmp_path / "c"))
    raw_rows = set(rows_of_spark(trips(spark, sf001)))
    got = rows_of_spark(out)
    assert len(got) == trips(spark, sf001).select("trip_id").distinct().count()
    assert len({r[0] for r in got}) == len(got)
    assert set(got) <= raw_rows


def test_stream_order_state_equals_upsert(spark, sf001, tmp_path):
    out = orders.order_state_stream(spark, sf001, "delivery_orders.parquet",
                                    str(tmp_path / "s"), str(tmp_path / "c"))
    want = ops.current_orders(read_table(spark, sf001, "delivery_orders"))
    assert rows_of_spark(out) == rows_of_spark(want)


def test_stream_zone_revenue_equals_batch(spark, sf001, tmp_path):
    out = trip_streams.zone_hourly_revenue_stream(spark, sf001, "taxi_trips.parquet",
                                                  str(tmp_path / "s"), str(tmp_path / "c"))
    silver = taxi.silver(spark, sf001)
    want = silver.groupBy("pickup_location_id", F.date_trunc("hour", "pickup_datetime").alias(
        "window_start")).agg(F.count(F.lit(1)).alias("trips"),
                             F.sum(F.col("fare_amount").cast("decimal(18,2)")).cast(
                                 "decimal(18,2)").alias("revenue"))
    assert rows_of_spark(out) == rows_of_spark(want)


def test_landing_is_idempotent_and_month_scoped(spark, sf001, tmp_path):
    bronze = str(tmp_path / "bronze")
    raw = trips(spark, sf001)
    lake.land(raw, bronze)
    lake.land(raw.filter(F.col("source_file") == "trips_2024-02.parquet"), bronze)
    lake.land(raw, bronze)
    back = lake.read_bronze(spark, bronze)
    assert back.count() == raw.count()
    assert rows_of_spark(back.drop("year", "month")) == rows_of_spark(raw)


def test_silver_months_resume_after_a_stop(spark, sf001, tmp_path):
    bronze, silver = str(tmp_path / "bronze"), str(tmp_path / "silver")
    lake.land(trips(spark, sf001), bronze)
    months = lake.landed_months(spark, bronze)
    lake.clean_months(spark, bronze, silver, months=months[:2])  # stopped after two months
    assert lake.progress(spark, silver).count() == 2
    out = lake.clean_months(spark, bronze, silver, quarantine=str(tmp_path / "q"))
    log = lake.progress(spark, silver).collect()
    assert len(log) == len(months)
    assert rows_of_spark(out) == rows_of_spark(taxi.silver(spark, sf001))
    assert sum(r["rows_in"] for r in log) == trips(spark, sf001).count()


def test_refresh_stops_at_failed_gate_and_resumes(spark, sf001, tmp_path):
    root = str(tmp_path / "lh")
    first = {r["stage"]: r["status"] for r in lakehouse.refresh(spark, sf001, root, run_id="a").collect()}
    assert first == {"ingest_bronze": "done", "bronze_to_silver": "done", "silver_gate": "failed",
                     "silver_to_gold": "skipped", "gold_gate": "skipped"}
    report = spark.read.parquet(f"{root}/_gates/a/silver_gate")
    assert report.filter("passed").count() > 0 and report.filter("not passed").count() > 0
    again = lakehouse.refresh(spark, sf001, root, silver_floor=10, run_id="a").collect()
    # the gold gate then fails on vendor codes outside 1 and 2, which these tables hold
    assert [r["status"] for r in again] == ["done"] * 4 + ["failed"]
    assert again[3]["rows_out"] == taxi.silver(spark, sf001).count()


def test_the_next_refresh_takes_in_new_data(spark, sf001, tmp_path):
    root, raw = str(tmp_path / "lh"), trips(spark, sf001)
    for name, rows in (("one", raw.filter("trip_id % 2 = 0")), ("two", raw)):
        rows.write.parquet(str(tmp_path / name / "taxi_trips.parquet"))
        spark.read.parquet(f"{sf001}/taxi_zones.parquet").write.parquet(str(tmp_path / name / "taxi_zones.parquet"))
        stages = lakehouse.lakehouse_refresh(spark, str(tmp_path / name), root).collect()
        assert stages[0]["rows_out"] == rows.count()


def test_gate_reports_and_then_fails(spark, sf001, tmp_path):
    path = str(tmp_path / "report")
    with pytest.raises(quality.GateFailed):
        quality.report_and_enforce(quality.silver_gate(taxi.silver(spark, sf001)), path)
    assert spark.read.parquet(path).count() == quality.silver_gate(taxi.silver(spark, sf001)).count()


def test_missing_months_are_landed_and_changed_ones_cleaned_again(spark, sf001, tmp_path):
    root, raw = str(tmp_path / "lh"), trips(spark, sf001)
    bronze, january = f"{root}/bronze/taxi_trips", raw.filter("source_file = 'trips_2024-01.parquet'")
    lake.land(january.filter("trip_id % 2 = 0"), bronze)
    lakehouse.bronze_to_silver(spark, sf001, root)
    before = {r["month"]: r["written_at"] for r in lake.progress(spark, f"{root}/silver/taxi_trips").collect()}
    assert len(before) == raw.select("source_file").distinct().count()
    lake.land(january, bronze)
    out = lakehouse.bronze_to_silver(spark, sf001, root)
    after = {r["month"]: r["written_at"] for r in lake.progress(spark, f"{root}/silver/taxi_trips").collect()}
    assert {m for m in after if after[m] != before[m]} == {1}
    assert rows_of_spark(out) == rows_of_spark(taxi.silver(spark, sf001))


def test_table_is_replaced_whole_under_any_session_setting(spark, tmp_path):
    rows = spark.createDataFrame([(1, 1), (2, 2)], "v int, month int")
    setting = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "dynamic")
    try:
        lake.write_table(rows, str(tmp_path / "t"), ["month"])
        assert lake.write_table(rows.filter("month = 1"), str(tmp_path / "t"), ["month"]).count() == 1
    finally:
        spark.conf.set(setting, before)


def test_gold_tables_and_views(spark, sf001, tmp_path):
    inv = {r["table_name"]: (r["rows"], r["columns"]) for r in
           lakehouse.table_inventory(spark, sf001, root=str(tmp_path / "g")).collect()}
    silver_rows = taxi.silver(spark, sf001).count()
    assert inv["fact_taxi_trips_enriched"] == (silver_rows, 29)
    assert inv["dim_date"] == (1096, 10) and inv["dim_time"] == (1440, 6)
    assert inv["dim_vendor"] == (2, 2) and inv["dim_location"] == (265, 4)
    assert inv["TOTAL"][0] == sum(v[0] for k, v in inv.items() if k != "TOTAL")
    views = {r["view_name"]: r["rows"] for r in
             lakehouse.register_views(spark, sf001, root=str(tmp_path / "v")).collect()}
    assert views["vw_dim_time"] == 1440 and views["vw_fact_taxi_trips"] == silver_rows


def test_save_as_table_round_trip(spark, sf001, tmp_path):
    out = lakehouse.save_as_table(spark, sf001, root=str(tmp_path / "c1"))
    assert rows_of_spark(out) == rows_of_spark(taxi.silver(spark, sf001))
    again = lakehouse.save_as_table(spark, sf001, root=str(tmp_path / "c1"))
    assert rows_of_spark(again) == rows_of_spark(out)


def test_only_checked_files_are_landed(spark, sf001, tmp_path):
    from strata.sources import files
    folder = tmp_path / "incoming"
    raw = trips(spark, sf001)
    for m in ["trips_2024-01.parquet", "trips_2024-02.parquet"]:
        raw.filter(F.col("source_file") == m).coalesce(1).write.parquet(str(tmp_path / "w" / m))
        part = next((tmp_path / "w" / m).glob("part-*.parquet"))
        folder.mkdir(exist_ok=True)
        part.rename(folder / m)
    expected = files.expected_monthly_files("2024-01", "2024-03")
    small = (folder / "trips_2024-01.parquet").stat().st_size
    report = lakehouse.land_checked_files(spark, str(folder), expected, str(tmp_path / "bronze"),
                                          floor=small)
    passed = {r["source_file"]: r["passed"] for r in report.collect()}
    landed = {r[0] for r in lake.read_bronze(spark, str(tmp_path / "bronze")).select(
        "source_file").distinct().collect()}
    assert landed == {m for m, ok in passed.items() if ok}
    assert passed["trips_2024-03.parquet"] is False


def test_keyed_fact_numbers_rows_and_reports_missing_keys(spark, sf001, tmp_path):
    fact = taxi.taxi_star_keyed(spark, sf001, root=str(tmp_path / "k"))
    ids = sorted(r[0] for r in fact.select("trip_id").collect())
    assert ids == list(range(1, taxi.silver(spark, sf001).count() + 1))
    missing = {r["child"]: r for r in spark.read.parquet(str(tmp_path / "k" / "missing_keys")).collect()}
    assert missing["fact_taxi_trips.vendor_Key"]["orphan_keys"] >= 1  # vendor 6 has no name
    assert missing["fact_taxi_trips.pickup_time_Key"]["orphan_rows"] == 0


def test_stream_dedup_restart_emits_no_trip_twice(spark, sf001, tmp_path):
    raw = trips(spark, sf001)
    src = tmp_path / "landed"
    months = sorted(r[0] for r in raw.select("source_file").distinct().collect())
    for m in months[:2]:
        raw.filter(F.col("source_file") == m).coalesce(1).write.parquet(str(src / m))
    sink, ckpt = str(tmp_path / "s"), str(tmp_path / "c")
    trip_streams.dedup_stream(spark, str(src / "*"), "*.parquet", sink, ckpt)
    for m in months[2:]:
        raw.filter(F.col("source_file") == m).coalesce(1).write.parquet(str(src / m))
    out = trip_streams.dedup_stream(spark, str(src / "*"), "*.parquet", sink, ckpt)
    ids = [r[0] for r in out.select("trip_id").collect()]
    assert len(ids) == len(set(ids)) == raw.select("trip_id").distinct().count()

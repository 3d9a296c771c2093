"""Monthly files delivered anew: only their months are rewritten, and stopped runs are completed."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from strata.plans import lakehouse, taxi
from strata.session import local_path
from strata.sources import lake
from strata.sources.tables import read_table, trips, zones
from tests.compare import rows_of_spark


def deliver(folder, name, rows):
    """One file, put in the place of an earlier one of the same name."""
    made = folder.parent / f"made-{len(list(folder.parent.iterdir()))}"
    rows.coalesce(1).write.parquet(str(made))
    folder.mkdir(exist_ok=True)
    next(made.glob("part-*.parquet")).replace(folder / name)


def modified(root):
    return {p: p.stat().st_mtime_ns for p in root.rglob("part-*.parquet") if "month=" in str(p)}


def test_only_delivered_months_are_rewritten(spark, sf001, tmp_path, monkeypatch):
    raw, folder, root = trips(spark, sf001), tmp_path / "in", tmp_path / "lake"
    month = lambda m: raw.filter(F.col("source_file") == f"trips_2024-0{m}.parquet")
    refresh = lambda: lakehouse.refresh_deliveries(spark, str(folder), zones(spark, sf001), str(root))
    for m in (1, 2, 3):
        deliver(folder, f"trips_2024-0{m}.parquet", month(m))
    assert all(r["refreshed"] for r in refresh().collect())
    before = modified(root)

    deliver(folder, "trips_2024-02.parquet", month(2).distinct().filter("trip_id % 3 > 0"))
    deliver(folder, "trips_2024-04.parquet", month(4))
    with monkeypatch.context() as stop:  # the run stops when the rows are written, but not recorded
        stop.setattr(lake, "read_bronze", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            refresh()
    got = {r["month"]: r for r in refresh().collect()}
    assert {m for m, r in got.items() if r["refreshed"]} == {"2024-02", "2024-04"}
    after = modified(root)
    assert {p for p in before if "month=1" in str(p) or "month=3" in str(p)} == {
        p for p in after if before.get(p) == after[p]}

    newest = month(1).union(month(2).distinct().filter("trip_id % 3 > 0")).union(month(3)).union(month(4))
    fact = spark.read.parquet(f"{root}/gold/fact_taxi_trips_enriched")
    assert rows_of_spark(lake.read_silver(spark, f"{root}/silver/taxi_trips")) == rows_of_spark(
        taxi.clean.clean_trips(newest))
    assert fact.count() == sum(r["fact_rows"] for r in got.values()) == fact.select("trip_surrogate_key").distinct().count()
    assert sum(r["bronze_rows"] for r in got.values()) == newest.count()
    assert not any(r["refreshed"] for r in refresh().collect()) and modified(root) == after


def test_silver_keeps_its_last_good_rows_when_a_gate_fails(spark, sf001, tmp_path):
    root, silver = str(tmp_path / "lh"), str(tmp_path / "lh/silver/taxi_trips")
    lakehouse.refresh(spark, sf001, root, silver_floor=10)
    good = lake.read_silver(spark, silver).count()
    trips(spark, sf001).filter("trip_id % 2 = 0").write.parquet(str(tmp_path / "half/taxi_trips.parquet"))
    stages = lakehouse.refresh(spark, str(tmp_path / "half"), root, silver_floor=good - 1).collect()
    assert stages[2]["status"] == "failed" and lake.read_silver(spark, silver).count() == good > 0


def test_retention_lists_superseded_files_and_deletes_none(spark, sf001):
    listed = lakehouse.retention_report(spark, sf001).collect()
    assert {r["version"] for r in listed} == {0, 1, 2}  # the latest is always kept
    assert not any(r["expired"] for r in listed)
    assert all(Path(local_path(r["path"])).exists() for r in listed)


def test_star_tables_hold_their_facts(spark, sf001, tmp_path):
    tables = {r["table_name"]: r for r in lakehouse.create_star_tables(spark, sf001, str(tmp_path / "w")).collect()}
    assert tables["fact_taxi_trips"]["rows"] == taxi.silver(spark, sf001).count()
    assert tables["fact_taxi_trips"]["foreign_keys"] > 0 and tables["dim_location"]["rows"] == 0


def test_star_tables_take_ids_beyond_32_bits(spark, sf001, tmp_path):
    wide = [F.col(c) + 10_000_000_000 for c in ("customer_id", "restaurant_id", "rider_id")]
    orders = read_table(spark, sf001, "delivery_orders")
    orders.withColumns(dict(zip(("customer_id", "restaurant_id", "rider_id"), wide))).write.parquet(
        str(tmp_path / "delivery_orders.parquet"))
    trips(spark, sf001).write.parquet(str(tmp_path / "taxi_trips.parquet"))
    lakehouse.create_star_tables(spark, str(tmp_path), str(tmp_path / "w"))
    kept = spark.table("food_dw.fact_deliveries").agg(F.min("customer_key"), F.min("restaurant_key"), F.min("rider_key"))
    assert min(kept.first()) > 10_000_000_000
    assert spark.table("food_dw.fact_deliveries").count() == orders.select("order_id").distinct().count()

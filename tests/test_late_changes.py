"""Corrected trips as a stream, and deleted customers in the type 2 dimension."""

from __future__ import annotations

from pyspark.sql import functions as F

from strata.operators import scd
from strata.operators.versions import VersionedTable
from strata.plans import customers, streams, taxi_sql
from strata.sources.tables import read_table
from strata.streaming import corrections
from tests.compare import assert_same, rows_of_spark
from tests.conftest import duck


def test_corrections_match_reference_sql(spark, sf001):
    assert_same(streams.stream_late_trip_corrections(spark, sf001), duck(sf001), taxi_sql.CORRECTED_ZONE_REVENUE)


def test_corrections_before_trips_and_after_a_restart(spark, sf001, tmp_path):
    trips, late = read_table(spark, sf001, "taxi_trips"), spark.read.parquet(f"{sf001}/trip_corrections.parquet")
    folder, part = tmp_path / "feeds", F.pmod(F.xxhash64("corrected_at"), F.lit(3))
    run = lambda: corrections.corrected_revenue_stream(
        spark, f"{folder}/*", "*trips*", "*late*", str(tmp_path / "sink"), str(tmp_path / "ckpt"), bytes_per_batch=1)

    def deliver(name, rows):
        spark.createDataFrame(rows.collect(), rows.schema).coalesce(1).write.option(
            "mapreduce.output.basename", name).parquet(str(folder / name))

    deliver("late1", late.filter(part == 1))  # some corrections come before their trips
    deliver("trips1", trips.filter("source_file < 'trips_2024-03'"))
    run()
    deliver("late2", late.filter(part == 2))
    deliver("trips2", trips.filter("source_file >= 'trips_2024-03'"))
    run()
    deliver("late0", late.filter(part == 0))  # the latest corrections need not come last
    assert_same(run(), duck(sf001), taxi_sql.CORRECTED_ZONE_REVENUE)
    assert_same(run(), duck(sf001), taxi_sql.CORRECTED_ZONE_REVENUE)  # nothing new


def batches_one_by_one(dim, staged):
    """The type 2 rules applied to plain rows, batch after batch."""
    rows = [list(r) for r in dim]
    for day in sorted({r["batch_date"] for r in staged}):
        date, key, opened = day.isoformat(), max(r[0] for r in rows), []
        current = {r[1]: r for r in rows if r[7]}
        for s in sorted({tuple(r) for r in staged if r["batch_date"] == day}, key=lambda r: r[0]):
            customer, name, city, department, deleted, _ = s
            row = current.get(customer)
            if row and (deleted or (row[3], row[4]) != (city, department)):
                row[6:] = date, False
            if not deleted and (row is None or not row[7]):
                key += 1
                opened.append([key, customer, name, city, department, date, scd.OPEN_END, True])
        rows += opened
    return sorted(map(tuple, rows))


def test_deleted_customers_against_batches_one_by_one(spark, sf001):
    dim = customers.dim(spark, sf001)
    staged = read_table(spark, sf001, "customer_changes")
    assert staged.filter("is_deleted").count() > 0
    got = customers.scd2_delete_handling(spark, sf001)
    assert sorted(map(tuple, got.collect())) == batches_one_by_one(dim.collect(), staged.collect())


def test_applying_deletes_again_changes_nothing(spark, sf001, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "dim"))
    staged = read_table(spark, sf001, "customer_changes")
    first = rows_of_spark(customers.replay(table, customers.dim(spark, sf001), staged))
    assert rows_of_spark(customers.replay(table, customers.dim(spark, sf001), staged)) == first
    assert table.latest() == 1

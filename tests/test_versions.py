"""Versioned tables: the worked fare example, time travel, history, schema changes."""

from __future__ import annotations

import decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.versions import VersionedTable, VersionError, change_counts, rename_and_add
from strata.plans import taxi_sql, versioning
from tests.compare import assert_same
from tests.conftest import duck

SCHEMA = ("trip_id bigint, vendor_id int, fare_amount double, total_amount double, "
          "dropoff_datetime timestamp_ntz, payment_type int")


@pytest.fixture
def trips(spark):
    # made-up trips for the test
    return spark.createDataFrame([
        (21, 2, 6.40, 7.90, None, 2), (22, 1, 42.00, 51.50, None, 1),
        (23, 1, 9.70, 12.20, None, 1), (24, 2, 17.30, 17.30, None, 2),
    ], SCHEMA)


def test_worked_example(spark, trips, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    table.write(trips, "WRITE")
    table.write(versioning.raise_vendor_fares(table.read(0)), "UPDATE")
    v1 = {r["trip_id"]: (r["fare_amount"], r["total_amount"]) for r in table.read(1).collect()}
    assert v1 == {21: (6.40, 7.90), 22: (46.20, 56.65), 23: (10.67, 13.42), 24: (17.30, 17.30)}
    diff = {r["trip_id"]: r["fare_difference"] for r in
            versioning.snapshot_diff(table.read(0), table.read(1)).collect()}
    assert diff == {21: decimal.Decimal("0.00"), 22: decimal.Decimal("4.20"),
                    23: decimal.Decimal("0.97"), 24: decimal.Decimal("0.00")}
    # two appends of the same three trips, then dedup: ten rows become seven
    extra = spark.createDataFrame([(31, 1, 3.2, 4.2, None, 1), (32, 2, 55.5, 60.0, None, 1),
                                   (33, 2, 12.6, 12.6, None, 2)], SCHEMA)
    extra = versioning.with_payment_method(extra)
    table.write(table.read(1).unionByName(extra, allowMissingColumns=True), "APPEND")
    table.write(table.read(2).unionByName(extra), "APPEND")
    assert table.read(3).count() == 10
    assert table.read(3).filter(F.col("payment_method").isNull()).count() == 4
    table.write(versioning.one_row_per_key(table.read(3)), "OVERWRITE")
    assert table.read(4).count() == 7
    assert table.read(0).columns == trips.columns  # earlier versions keep their schema
    with pytest.raises(VersionError):
        table.read(9)


def test_history_counts(spark, trips, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    table.write(trips, "WRITE")
    table.write(versioning.raise_vendor_fares(table.read(0)).filter("trip_id != 24"), "UPDATE")
    h = {r["version"]: r for r in table.history("trip_id").collect()}
    assert (h[0]["inserted"], h[0]["updated"], h[0]["deleted"]) == (4, 0, 0)
    assert (h[1]["inserted"], h[1]["updated"], h[1]["deleted"]) == (0, 2, 1)
    assert h[1]["written_at"] >= h[0]["written_at"]


def test_change_counts_ignore_row_order_and_repeats(spark, trips):
    again = trips.unionByName(trips).orderBy(F.desc("trip_id"))
    c = change_counts(trips, again, "trip_id").collect()[0]
    assert (c["inserted"], c["updated"], c["deleted"]) == (0, 0, 0)


def test_snapshot_diff_refuses_two_rows_for_one_key(spark, trips):
    twice = trips.unionByName(trips.filter("trip_id = 22").withColumn("fare_amount", F.lit(1.0)))
    with pytest.raises(versioning.DuplicateKeyError):
        versioning.snapshot_diff(trips, twice).collect()


def test_rename_and_add_errors(trips):
    with pytest.raises(KeyError):
        rename_and_add(trips, {"missing": "x"}, {})
    with pytest.raises(KeyError):
        rename_and_add(trips, {}, {"fare_amount": T.DoubleType()})
    out = rename_and_add(trips, {"payment_type": "pt"}, {"tip_rate": T.DoubleType()})
    assert out.columns[-2:] == ["pt", "tip_rate"]


@pytest.mark.parametrize("job,sql", [
    (versioning.update_where, taxi_sql.UPDATE_WHERE),
    (versioning.join_snapshot_diff, taxi_sql.JOIN_SNAPSHOT_DIFF),
    (versioning.append_merge_schema, taxi_sql.APPEND_MERGE_SCHEMA),
    (versioning.alter_columns, taxi_sql.ALTER_COLUMNS),
])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


def test_read_version_and_history_of_trip_table(spark, sf001):
    table = versioning.build_versions(spark, sf001, upto=3)
    v3 = table.read(3)
    assert v3.count() == v3.select("trip_id").distinct().count()
    hist = table.history("trip_id").collect()
    assert [r["version"] for r in hist] == [3, 2, 1, 0]
    assert [r["operation"] for r in hist] == ["OVERWRITE", "APPEND", "UPDATE", "WRITE"]

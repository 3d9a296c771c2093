"""Plans and writes that keep what a task holds, and what is shuffled, small on large tables."""

from __future__ import annotations

import pyarrow.dataset as ds
from pyspark.sql import DataFrameWriter

from strata.operators.profile import first_delivery
from strata.operators.versions import change_counts
from strata.plans import versioning
from strata.plans.versioning import one_row_per_key
from strata.sources import lake


def below_the_exchanges(df) -> str:
    """The steps of the plan that run before rows are dealt out."""
    return df._jdf.queryExecution().executedPlan().toString().rpartition("Exchange hashpartitioning")[2]


def test_months_are_written_without_sorting(spark, tmp_path, monkeypatch):
    setting, write, seen = "spark.sql.maxConcurrentOutputFileWriters", DataFrameWriter.parquet, []
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path: (
        seen.append(int(spark.conf.get(setting))), write(self, path))[1])
    rows, before = spark.range(100).selectExpr("id", "id % 6 AS month"), spark.conf.get(setting)
    lake.write_months(rows, str(tmp_path / "months"), ["month"])
    lake.write_table(rows, str(tmp_path / "table"), ["month"])
    assert min(seen) >= 6 and spark.conf.get(setting) == before
    for name in ("months", "table"):
        assert spark.read.parquet(str(tmp_path / name)).selectExpr("id", "month").exceptAll(rows).count() == 0


def test_several_tasks_can_read_a_written_file(spark, tmp_path):
    rows = spark.range(0, 5_000_000, 1, 1).selectExpr("xxhash64(id) AS value", "1 AS month")
    lake.write_months(rows, str(tmp_path / "months"), ["month"])
    lake.write_table(rows, str(tmp_path / "table"))
    for name in ("months", "table"):
        file, = ds.dataset(str(tmp_path / name), format="parquet").get_fragments()
        assert file.num_row_groups > 1 and file.count_rows() == 5_000_000


def test_one_landed_row_per_key_is_sorted_after_dealing_out(spark):
    rows = spark.range(9).selectExpr("id AS trip_id", "'a' AS source_file", "id AS tpep_dropoff_datetime",
                                     "id AS total_amount", "id AS fare_amount")
    assert "Sort" not in below_the_exchanges(first_delivery(rows))


def test_one_version_row_per_key_is_sorted_after_dealing_out(spark):
    rows = spark.range(9).selectExpr("id AS trip_id", "id AS dropoff_datetime", "id AS total_amount", "id AS fare_amount")
    assert "Sort" not in below_the_exchanges(one_row_per_key(rows))


def test_more_version_rows_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(versioning, "ROWS_SORTED_TOGETHER", 10)
    for rows, tasks in ((9, 2), (95, 10), (950, 95)):
        df = spark.range(rows).selectExpr("id AS trip_id", "id AS dropoff_datetime", "id AS total_amount", "id AS fare_amount")
        once = one_row_per_key(df.union(df.limit(0)))
        assert once.rdd.getNumPartitions() == tasks and once.count() == rows


def test_versions_are_compared_by_hashes(spark):
    old = spark.range(9).selectExpr("id AS trip_id", "repeat('x', 100) AS text")
    counts = change_counts(old, old.selectExpr("trip_id + 1 AS trip_id", "if(trip_id = 3, 'y', text) AS text"), "trip_id")
    assert "xxhash64" in below_the_exchanges(counts)
    assert tuple(counts.first()) == (1, 1, 1)

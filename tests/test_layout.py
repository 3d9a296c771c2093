"""Keys, file layout, file checks and the zone CSV reader."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from strata.operators import keys, layout
from strata.sources import files
from strata.sources.tables import read_table
from strata.plans import taxi
from tests.compare import rows_of_spark


def test_ranked_keys_are_consecutive_across_partitions(spark):
    df = spark.range(0, 20_000).select((F.col("id") * 7 % 20_011).alias("customer_id"))
    out = keys.ranked_keys(df, "customer_id", "k", 100).collect()
    by_id = sorted(out, key=lambda r: r["customer_id"])
    assert [r["k"] for r in by_id] == list(range(101, 101 + len(by_id)))


def test_ranked_keys_on_two_columns(spark):
    df = spark.range(0, 3_000).select((F.col("id") % 7).alias("a"), (F.col("id") % 101).alias("b"))
    out = sorted(keys.ranked_keys(df, ["a", "b"], "k").collect(), key=lambda r: (r["a"], r["b"]))
    assert [r["k"] for r in out] == list(range(1, 3_001))
    assert all((x["a"], x["b"]) <= (y["a"], y["b"]) for x, y in zip(out, out[1:]))


def test_consecutive_ids_over_thousands_of_partitions(spark):
    numbered = keys.consecutive_ids(spark.range(0, 9000, 1, 3000), "n")
    assert numbered.agg({"n": "max"}).first()[0] == numbered.select("n").distinct().count() == 9000


def test_mean_just_below_half_a_cent_rounds_down(spark):
    from pyspark.sql import functions as F

    from strata.functions.money import mean_half_up
    row = spark.range(1).select(mean_half_up(F.lit(2_000_000), F.lit(4_000_001)).alias("low"),
                                mean_half_up(F.lit(-1), F.lit(2)).alias("tie")).first()
    assert (str(row.low), str(row.tie)) == ("0.00", "-0.01")


def test_consecutive_ids_have_no_gaps(spark):
    df = spark.range(0, 5_000, numPartitions=7)
    ids = sorted(r["n"] for r in keys.consecutive_ids(df, "n").collect())
    assert ids == list(range(1, 5_001))


def test_compaction_keeps_every_row(spark, sf001, tmp_path):
    silver = taxi.silver(spark, sf001)
    src = str(tmp_path / "small")
    silver.repartition(12).write.parquet(src)
    out, before, after = layout.compact(spark, src, str(tmp_path / "big"))
    assert after < before
    assert rows_of_spark(out) == rows_of_spark(silver)
    with pytest.raises(ValueError):
        layout.compact(spark, src, src)
    again, before, after = layout.compact(spark, src, str(tmp_path / "same"), target_file_bytes=1)
    assert before == after == 12 and not (tmp_path / "same").exists()
    assert rows_of_spark(again) == rows_of_spark(silver)


def test_zorder_narrows_files(spark, sf01, tmp_path):
    dim = read_table(spark, sf01, "customer_dim")
    cols = ["is_current", "city"]
    layout.zorder_write(dim, cols, str(tmp_path / "z"), 8)
    dim.orderBy(F.rand(3)).repartition(8).write.parquet(str(tmp_path / "r"))
    clustered = layout.per_file_ranges(spark, str(tmp_path / "z"), cols)
    random_ = layout.per_file_ranges(spark, str(tmp_path / "r"), cols)
    def total(df):
        return df.agg(F.sum("distinct_combinations")).collect()[0][0]

    assert total(clustered) < total(random_)
    assert rows_of_spark(spark.read.parquet(str(tmp_path / "z"))) == rows_of_spark(dim)


def test_source_file_checks(spark, tmp_path):
    folder = tmp_path / "src"
    folder.mkdir()
    floor = files.MIN_SOURCE_BYTES
    with open(folder / "trips_2024-01.parquet", "wb") as f:
        f.truncate(floor)  # exactly the floor: passes
    with open(folder / "trips_2024-02.parquet", "wb") as f:
        f.truncate(floor - 1)
    open(folder / "trips_2024-03.parquet", "wb").close()  # empty
    open(folder / "other.parquet", "wb").close()
    expected = files.expected_monthly_files("2024-01", "2024-04")
    got = {r["source_file"]: (r["bytes"], r["passed"]) for r in
           files.check_source_files(spark, str(folder), expected).collect()}
    assert got == {"trips_2024-01.parquet": (floor, True),
                   "trips_2024-02.parquet": (floor - 1, False),
                   "trips_2024-03.parquet": (0, False), "trips_2024-04.parquet": (None, False)}


def test_table_detail_counts_files_on_disk(spark, sf001, tmp_path):
    path = str(tmp_path / "t")
    read_table(spark, sf001, "customer_dim").repartition(3).write.parquet(path)
    open(os.path.join(path, "part-empty.parquet"), "wb").close()
    row = files.table_detail(spark, {"t": path}).collect()[0]
    on_disk = [f for f in os.listdir(path) if not f.startswith(("_", "."))]
    assert row["num_files"] == len(on_disk)
    assert row["size_bytes"] == sum(os.path.getsize(os.path.join(path, f)) for f in on_disk)


def test_checked_broadcast_only_broadcasts_small_sides(spark):
    from strata.session import checked_broadcast
    small, big = spark.range(100), spark.range(3_000)
    joined = big.join(checked_broadcast(small), "id")
    assert "BroadcastHashJoin" in joined._jdf.queryExecution().executedPlan().toString()
    refused = big.join(checked_broadcast(small.withColumn("x", F.lit(1)), limit_rows=10), "id")
    assert "broadcast" not in refused._jdf.queryExecution().optimizedPlan().toString()

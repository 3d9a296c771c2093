"""The versioned trip table: update, compare, append with a new column, dedupe, time travel.

Version 0 holds the clean trips with even trip ids; version 1 raises vendor
1's fares and totals by ten percent; version 2 appends the odd trip ids with a
new ``payment_method`` column; version 3 replaces the table with its own
deduplicated content. Each version is written beside the others under a fresh
folder of the session's shared directory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.labels import PAYMENT_NAMES, label_of
from strata.operators.versions import VersionedTable, rename_and_add, set_where
from strata.plans.taxi import silver
from strata.session import run_dir, shared_dir

UPLIFT = "1.10"  # the fare and total rise applied to vendor 1 in version 1
ROWS_SORTED_TOGETHER = 500_000  # by one task, to remove copies


class DuplicateKeyError(ValueError):
    """A key with two different rows where one row per key is required."""


def raise_vendor_fares(df: DataFrame, vendor_id: int = 1) -> DataFrame:
    """fare and total x 1.10 for one vendor, exact in decimal, half up to cents."""
    def uplift(c: str):
        exact = F.col(c).cast("decimal(18,2)") * F.lit(UPLIFT).cast("decimal(3,2)")
        return F.round(exact, 2).cast("double")
    return set_where(df, F.col("vendor_id") == vendor_id,
                     {"fare_amount": uplift("fare_amount"), "total_amount": uplift("total_amount")})


def with_payment_method(df: DataFrame) -> DataFrame:
    return df.withColumn("payment_method", label_of(F.col("payment_type"), PAYMENT_NAMES))


def one_row_per_key(df: DataFrame, key: str = "trip_id") -> DataFrame:
    """Identical rows once; of differing rows, the latest dropoff, then total, then fare,
    then the smallest remaining columns in table order.

    Rows are dealt out by key first, to as many tasks as their number calls for, since each
    task sorts its rows. ``df`` is read twice: pass a stored table."""
    tasks = max(2, -(-df.count() // ROWS_SORTED_TOGETHER))
    ranked = ["dropoff_datetime", "total_amount", "fare_amount"]
    order = [F.desc_nulls_last(c) for c in ranked]
    order += [F.asc_nulls_last(c) for c in df.columns if c not in ranked and c != key]
    w = Window.partitionBy(key).orderBy(*order)
    return df.repartition(tasks, F.col(key)).withColumn("_rn", F.row_number().over(w)).filter(
        F.col("_rn") == 1).drop("_rn")


def snapshot_diff(old: DataFrame, new: DataFrame, key: str = "trip_id") -> DataFrame:
    """Old and new fare per key present in both versions, with the exact difference.

    Rows of one key have to be copies. Each side is partitioned by key once, for the
    removal of copies, the grouping and the join.
    """
    def one_per_key(df: DataFrame, side: str, **values: Column) -> DataFrame:
        return df.repartition(F.col(key)).distinct().groupBy(key).agg(
            (F.count(F.lit(1)) > 1).alias(f"_{side}_differ"), *[F.max(c).alias(n) for n, c in values.items()])

    fare = F.col("fare_amount").cast("decimal(18,2)")
    old_f = one_per_key(old, "old", old_fare=fare)
    new_f = one_per_key(new, "new", new_fare=fare, vendor_id=F.col("vendor_id"))
    shared_dir(old.sparkSession)
    j = new_f.join(old_f, key, "full").checkpoint()
    for side in ("old", "new"):
        dupes = j.filter(f"_{side}_differ").limit(1).collect()
        if dupes:
            raise DuplicateKeyError(f"{side} version has several rows for {key} {dupes[0][key]}")
    both = F.col("_old_differ").isNotNull() & F.col("_new_differ").isNotNull() & F.col(key).isNotNull()
    return j.filter(both).select(key, "vendor_id", "old_fare", "new_fare",
                    (F.col("new_fare") - F.col("old_fare")).cast("decimal(18,2)").alias(
                        "fare_difference"))


def build_versions(spark: SparkSession, data_dir: str, upto: int = 3) -> VersionedTable:
    """Write versions 0..upto of the trip table into a fresh folder."""
    table = VersionedTable(spark, run_dir(spark, "versioned_trips"))
    clean = silver(spark, data_dir)
    table.write(clean.filter(F.col("trip_id") % 2 == 0), "WRITE")
    if upto >= 1:
        table.write(raise_vendor_fares(table.read(0)), "UPDATE")
    if upto >= 2:
        v1 = table.read(1)
        odd = with_payment_method(clean.filter(F.col("trip_id") % 2 == 1))
        table.write(v1.unionByName(odd, allowMissingColumns=True), "APPEND")
    if upto >= 3:
        table.write(one_row_per_key(table.read(2)), "OVERWRITE")
    return table


def update_where(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_versions(spark, data_dir, upto=1).read(1)


def join_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    t = build_versions(spark, data_dir, upto=1)
    return snapshot_diff(t.read(0), t.read(1))


def append_merge_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_versions(spark, data_dir, upto=2).read(2)


def overwrite_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_versions(spark, data_dir, upto=3).read(3)


def read_version(spark: SparkSession, data_dir: str, n: int = 1) -> DataFrame:
    return build_versions(spark, data_dir, upto=3).read(n)


def version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_versions(spark, data_dir, upto=3).history("trip_id")


def alter_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    v2 = build_versions(spark, data_dir, upto=2).read(2)
    return rename_and_add(v2, {"payment_method": "payment_name"}, {"tip_rate": T.DoubleType()})

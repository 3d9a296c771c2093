"""Customer dimension jobs over ``customer_dim`` and ``customer_updates``.

The type 2 replay merges all pending staging batches in one pass, writes the
result as a new version of a versioned table and logs every applied batch
date with that version, so a stopped replay resumes with the batches not yet
logged and no batch is ever applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators import scd
from strata.operators.quality import report_and_enforce, union_all
from strata.operators.versions import VersionedTable
from strata.session import path_exists, run_dir
from strata.sources.tables import read_table

FIRST_BATCH = "2024-01-01"
AS_OF_DAY = "2024-03-31"


def dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_dim").select(*scd.DIM_COLUMNS)


def updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_updates")


def max_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return scd.max_key(dim(spark, data_dir))


def assign_sequential_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return scd.new_customer_keys(dim(spark, data_dir), updates(spark, data_dir))


def new_customers_in_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return scd.first_seen(dim(spark, data_dir), updates(spark, data_dir))


def changed_customers_in_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    d = dim(spark, data_dir)
    staged = scd.batch_rows(updates(spark, data_dir), FIRST_BATCH)
    scd.validate_batch(d, staged, FIRST_BATCH)
    return scd.changed_customers(d, staged)


def merge_matched_update(spark: SparkSession, data_dir: str) -> DataFrame:
    d = dim(spark, data_dir)
    staged = scd.batch_rows(updates(spark, data_dir), FIRST_BATCH)
    scd.validate_batch(d, staged, FIRST_BATCH)
    return scd.close_changed(d, staged, FIRST_BATCH)


def scd2_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first staging batch applied, written once as a new version and read back."""
    table = VersionedTable(spark, run_dir(spark, "customer_dim_scd2"))
    table.write(dim(spark, data_dir), "WRITE")
    staged = scd.batch_rows(updates(spark, data_dir), FIRST_BATCH)
    table.write(scd.scd2_apply(table.read(0), staged, FIRST_BATCH), f"BATCH {FIRST_BATCH}")
    return table.read(1)


BATCH_LOG_SCHEMA = T.StructType([
    T.StructField("batch_date", T.DateType(), False),
    T.StructField("version", T.IntegerType(), False),
])


def applied_batches(table: VersionedTable) -> DataFrame:
    """The batch log: each applied batch date and the dimension version holding it."""
    path = f"{table.root}/_batches"
    if not path_exists(table.spark, path):
        return table.spark.createDataFrame([], BATCH_LOG_SCHEMA)
    return table.spark.read.schema(BATCH_LOG_SCHEMA).parquet(path)


def replay(table: VersionedTable, initial: DataFrame, staged_updates: DataFrame) -> DataFrame:
    """Apply every batch not yet in the batch log, in date order; return the dimension.

    All pending batches are merged in one pass (``scd.scd2_merge``) and
    written as one new version; the log then records each batch date with
    that version. A stop before the log is written leaves the batches pending,
    so a rerun applies them again from the last logged version; a rerun after
    completion finds nothing pending and writes nothing. The dimension after
    any single batch stays readable with ``scd.after_batch``.
    """
    spark = table.spark
    if table.latest() is None:
        table.write(initial, "WRITE")
    log = applied_batches(table)
    last = log.agg(F.max("version")).collect()[0][0]
    current = table.read(0 if last is None else int(last))
    pending = staged_updates.join(log.select("batch_date"), "batch_date", "left_anti")
    dates = [r["batch_date"] for r in pending.select("batch_date").distinct().collect()]
    if not dates:
        return current
    first, final = min(dates).isoformat(), max(dates).isoformat()
    n = table.write(scd.scd2_merge(current, pending), f"BATCHES {first}..{final}")
    spark.createDataFrame([(d, n) for d in sorted(dates)], BATCH_LOG_SCHEMA).coalesce(1) \
        .write.mode("append").parquet(f"{table.root}/_batches")
    return table.read(n)


def replayed(spark: SparkSession, data_dir: str) -> DataFrame:
    table = VersionedTable(spark, run_dir(spark, "customer_dim_replay"))
    return replay(table, dim(spark, data_dir), updates(spark, data_dir))


def scd2_replay_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return replayed(spark, data_dir)


def scd2_delete_handling(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type 2 dimension after all batches of the feed that also marks deleted customers."""
    table = VersionedTable(spark, run_dir(spark, "customer_dim_deletes"))
    return replay(table, dim(spark, data_dir), read_table(spark, data_dir, "customer_changes"))


def scd2_as_of_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return scd.as_of(replayed(spark, data_dir), AS_OF_DAY)


def integrity_report(dimension: DataFrame) -> DataFrame:
    return union_all([
        v.select(F.lit(name).alias("check"), F.col("v").alias("observed"),
                 (F.col("v") == 0).alias("passed"))
        for name, v in scd.integrity_checks(dimension)
    ])


def scd2_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity_report(replayed(spark, data_dir))


def replay_and_check(table: VersionedTable, initial: DataFrame, staged_updates: DataFrame,
                     report: str) -> DataFrame:
    """``replay``, then the integrity report written to ``report``; GateFailed if a check fails."""
    dimension = replay(table, initial, staged_updates)
    report_and_enforce(integrity_report(dimension), report, "type 2 dimension")
    return dimension


def current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return dim(spark, data_dir).filter(F.col("is_current"))


def merge_type1(table: VersionedTable, staged: DataFrame) -> DataFrame:
    """Upserts staged batches into the stored type 1 dimension, by ``customer_id``.

    Without a staged row later than what is stored, no version is written.
    """
    stored = table.read(table.latest())
    later = staged.join(stored.select("customer_id", "updated_on"), "customer_id", "left").filter(
        F.col("updated_on").isNull() | (F.col("batch_date") > F.col("updated_on")))
    if later.isEmpty():
        return stored
    return table.read(table.write(scd.scd1_apply(stored, staged), "UPSERT"))


def scd1_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type 1 dimension as stored after all staged batches."""
    table = VersionedTable(spark, run_dir(spark, "customer_dim_scd1"))
    table.write(current_rows(spark, data_dir).select(
        "customer_id", *scd.ATTRIBUTES, F.lit(None).cast("date").alias("updated_on")), "WRITE")
    return merge_type1(table, updates(spark, data_dir))


def scd3_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    return scd.scd3_apply(current_rows(spark, data_dir), updates(spark, data_dir))



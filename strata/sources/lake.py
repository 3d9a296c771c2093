"""Layered lake storage: landing bronze, month-by-month silver, published gold.

Bronze is written with dynamic partition overwrite and each silver month
replaces only its own folder, so landing or cleaning a month replaces that
month only and reruns are idempotent. Writes need no shuffle and no sort: each
task writes one file per partition it holds, all of them side by side.
"""

from __future__ import annotations

import datetime as dt
import logging
import re
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators import clean
from strata.session import path_exists
from strata.sources.files import list_files
from strata.sources.tables import TRIPS_SCHEMA

log = logging.getLogger("strata.lake")


# Partitions that a task writes side by side; with more, it sorts the rest of its rows by partition.
OPEN_PARTITIONS = 24
# Bytes of a row group, the least of a file that a task can read by itself. A writer holds one in memory.
ROW_GROUP_BYTES = 16 * 1024 * 1024


def replacing(df: DataFrame) -> DataFrameWriter:
    """A writer that replaces what it writes over, in files that several tasks can read."""
    return df.write.mode("overwrite").option("parquet.block.size", ROW_GROUP_BYTES)


@contextmanager
def writing_side_by_side(spark: SparkSession) -> Iterator[None]:
    """Within this block, tasks write their partitions without holding all their rows to sort them."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(OPEN_PARTITIONS))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def write_months(df: DataFrame, path: str, cols: list[str]) -> None:
    """Write ``df`` partitioned by ``cols``, replacing only the partitions it holds."""
    with writing_side_by_side(df.sparkSession):
        replacing(df).option("partitionOverwriteMode", "dynamic").partitionBy(
            *cols).parquet(path)


def _record_landings(spark: SparkSession, bronze: str, rows: list[tuple]) -> None:
    periods = [(*r, f"{r[0]:04d}-{r[1]:02d}") for r in rows]
    schema = T.StructType([*LANDING_SCHEMA.fields, T.StructField("period", T.StringType(), False)])
    write_months(spark.createDataFrame(periods, schema).coalesce(1), f"{bronze}/_landings", ["period"])


def land(raw: DataFrame, bronze: str, deliveries: dict[tuple[int, int], str] | None = None) -> DataFrame:
    """Land raw rows unchanged under year=/month= taken from each row's file name.

    Before rows are written, their months are recorded as pending, and afterwards
    with their row count and the id of this landing. So a landing that stops midway
    leaves its months pending, to be landed again, and a month with a new id has
    to be cleaned again. ``deliveries`` names the delivered file of each month; a
    month among them without rows is emptied.
    """
    spark, deliveries = raw.sparkSession, deliveries or {}
    fy, fm = clean.file_period(F.col("source_file"))
    landed = raw.withColumn("year", fy).withColumn("month", fm)
    months = sorted({(r["year"], r["month"]) for r in landed.select("year", "month").distinct().collect()
                     if None not in r} | deliveries.keys())
    if months:
        _record_landings(spark, bronze, [(y, m, None, uuid.uuid4().hex, None) for y, m in months])
    write_months(landed, bronze, ["year", "month"])
    written = F.format_string("%04d-%02d", "year", "month").isin([f"{y:04d}-{m:02d}" for y, m in months])
    counts = {(r["year"], r["month"]): r["count"] for r in read_bronze(spark, bronze).filter(written).groupBy(
        "year", "month").count().collect()} if months else {}
    done = [(y, m, counts.get((y, m), 0), uuid.uuid4().hex, deliveries.get((y, m))) for y, m in months]
    if done:
        _record_landings(spark, bronze, done)
    for year, month, rows, *_ in done:
        log.info("bronze %04d-%02d: %d rows", year, month, rows)
    return read_bronze(spark, bronze)


def _all_landings(spark: SparkSession, bronze: str) -> DataFrame:
    path = f"{bronze}/_landings"
    if not path_exists(spark, path):
        return spark.createDataFrame([], LANDING_SCHEMA)
    return spark.read.schema(LANDING_SCHEMA).parquet(path).select(*LANDING_SCHEMA.fieldNames())


def landings(spark: SparkSession, bronze: str) -> DataFrame:
    """The last landing of each month, if it is complete: year, month, rows, landing id and delivered file."""
    return _all_landings(spark, bronze).filter(F.col("rows").isNotNull())


def land_deliveries(spark: SparkSession, folder: str, bronze: str) -> list[tuple[int, int]]:
    """Land the monthly files of ``folder`` that are new or were delivered again; returns their months.

    A file is known by its name, size and time of writing, as recorded with its month.
    """
    known = {r["delivery"] for r in landings(spark, bronze).collect()}
    changed = {}
    for entry in list_files(spark, folder):
        period = re.search(r"(\d{4})-(\d{2})", entry.name)
        delivery = f"{entry.name} {entry.size} {entry.modified_ms}"
        if period and delivery not in known:
            changed[int(period[1]), int(period[2])] = (delivery, entry.path)
    if changed:
        rows = spark.read.schema(TRIPS_SCHEMA).parquet(*[path for _, path in changed.values()])
        for year, month in changed.keys() - {(r[0], r[1]) for r in rows.select(
                *clean.file_period(F.col("source_file"))).distinct().collect()}:
            rows.limit(0).write.mode("overwrite").parquet(f"{bronze}/year={year}/month={month}")
        land(rows, bronze, {month: delivery for month, (delivery, _) in changed.items()})
    return sorted(changed)


def land_missing(raw: DataFrame, bronze: str) -> None:
    """Land those months of ``raw`` that have no complete landing yet."""
    year, month = clean.file_period(F.col("source_file"))
    names = raw.select("source_file", year.alias("year"), month.alias("month")).distinct()
    missing = [r["source_file"] for r in names.join(
        landings(raw.sparkSession, bronze), ["year", "month"], "left_anti").collect()]
    if missing:
        land(raw.filter(F.col("source_file").isin(missing)), bronze)


def read_bronze(spark: SparkSession, bronze: str) -> DataFrame:
    return spark.read.parquet(bronze)


def landed_months(spark: SparkSession, bronze: str) -> list[tuple[int, int]]:
    """(year, month) partitions present in bronze, from the folder names alone."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{bronze.rstrip('/')}/year=*/month=*")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    months = set()
    for status in fs.globStatus(pattern) or []:
        if status.isDirectory():
            path = status.getPath()
            months.add((int(path.getParent().getName().split("=", 1)[1]),
                        int(path.getName().split("=", 1)[1])))
    return sorted(months)


LANDING_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType(), False),
    T.StructField("month", T.IntegerType(), False),
    T.StructField("rows", T.LongType(), True),  # null while the landing is not complete
    T.StructField("landing", T.StringType(), False),
    T.StructField("delivery", T.StringType(), True),
])

PROGRESS_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType(), False),
    T.StructField("month", T.IntegerType(), False),
    T.StructField("rows_in", T.LongType(), False),
    T.StructField("kept", T.LongType(), False),
    T.StructField("removed", T.LongType(), False),
    T.StructField("written_at", T.TimestampNTZType(), False),
    T.StructField("landing", T.StringType(), True),
])

# Cores for each month cleaned at the same time; a month writes only its own folders.
CORES_PER_MONTH = 2


def progress(spark: SparkSession, silver: str) -> DataFrame:
    """The progress log: one row per cleaned month (rows in, kept, removed, time, landing)."""
    path = f"{silver}/_progress"
    if not path_exists(spark, path):
        return spark.createDataFrame([], PROGRESS_SCHEMA)
    return spark.read.schema(PROGRESS_SCHEMA).parquet(path).select(*PROGRESS_SCHEMA.fieldNames())


def clean_month(spark: SparkSession, bronze: str, silver: str, quarantine: str | None,
                year: int, month: int, landing: str | None = None) -> tuple:
    """Clean one landed month into its own silver (and quarantine) folder; log it."""
    month_rows = read_bronze(spark, bronze).filter(
        (F.col("year") == year) & (F.col("month") == month))
    std = clean.standardize(month_rows, F.col("year"), F.col("month"))
    obs = Observation(f"silver_{year}_{month}")
    kept = std.observe(obs, F.count(F.lit(1)).alias("rows_in"),
                       F.count_if(clean.is_valid()).alias("kept")).filter(
        clean.is_valid()).select(*clean.SILVER_COLUMNS).drop("pickup_year", "pickup_month")
    # the period rule keeps only pickups of the landed month, so the month is one folder
    replacing(kept).parquet(
        f"{silver}/pickup_year={year}/pickup_month={month}")
    stats = obs.get
    if quarantine:
        rejects = clean.quarantined_trips(month_rows.drop("year", "month"))
        replacing(rejects).parquet(f"{quarantine}/year={year}/month={month}")
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    row = (year, month, int(stats["rows_in"]), int(stats["kept"]),
           int(stats["rows_in"]) - int(stats["kept"]), now, landing)
    spark.createDataFrame([row], PROGRESS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        f"{silver}/_progress/period={year:04d}-{month:02d}")
    log.info("silver %04d-%02d: %d in, %d kept, %d removed", *row[:5])
    return row


def clean_months(spark: SparkSession, bronze: str, silver: str, quarantine: str | None = None,
                 months: list[tuple[int, int]] | None = None, redo: bool = False,
                 parallel: int | None = None) -> DataFrame:
    """Clean bronze into silver one landed month at a time.

    Each month is read with a partition filter, cleaned against its own
    period, written over its own silver folder (and its rejects into the
    quarantine, by landed month), and then logged with rows in, kept and
    removed. Months already logged for their latest landing are skipped unless
    ``redo``: a restart after a stop does the months not yet written, and a month
    that was landed anew is cleaned anew. Because a month writes only its own
    folders, up to ``parallel`` months run at once, by default as many as the
    session's cores allow.
    """
    parallel = parallel or spark.sparkContext.defaultParallelism // CORES_PER_MONTH
    todo = months if months is not None else landed_months(spark, bronze)
    recorded = _all_landings(spark, bronze).collect()
    landed = {(r["year"], r["month"]): r["landing"] for r in recorded}
    todo = [m for m in todo if m not in {(r["year"], r["month"]) for r in recorded if r["rows"] is None}]
    done = {(r["year"], r["month"], r["landing"]) for r in progress(spark, silver).collect()}
    pending = [(y, m) for y, m in todo if redo or (y, m, landed.get((y, m))) not in done]
    if pending:
        with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(pending)))) as pool:
            for f in [pool.submit(clean_month, spark, bronze, silver, quarantine, y, m,
                                  landed.get((y, m)))
                      for y, m in pending]:
                f.result()
    return read_silver(spark, silver)


def carry_months(spark: SparkSession, source: str, target: str,
                 change: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> list[tuple[int, int]]:
    """Bring ``target`` up to date with ``source``, month by month; returns the months written.

    Both hold pickup_year=/pickup_month= folders with a progress log. Only months whose
    landing is not yet that of the source are read, changed and replaced, and each is
    logged after its rows, so that a stopped run is completed by the next.
    """
    done = {(r["year"], r["month"], r["landing"]) for r in progress(spark, target).collect()}
    pending = [r for r in sorted(progress(spark, source).collect()) if (r["year"], r["month"], r["landing"]) not in done]

    def carry(r: Row) -> tuple[int, int]:
        folder = f"pickup_year={r['year']}/pickup_month={r['month']}"
        rows = spark.read.option("basePath", source).parquet(f"{source}/{folder}")
        replacing(change(rows).drop("pickup_year", "pickup_month")).parquet(f"{target}/{folder}")
        spark.createDataFrame([r], PROGRESS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            f"{target}/_progress/period={r['year']:04d}-{r['month']:02d}")
        return r["year"], r["month"]

    # a month writes only its own folders, so several are carried at once
    with ThreadPoolExecutor(max_workers=max(1, spark.sparkContext.defaultParallelism // CORES_PER_MONTH)) as pool:
        return list(pool.map(carry, pending))


def read_silver(spark: SparkSession, silver: str) -> DataFrame:
    """Silver as read back (month folders), in silver column order."""
    return spark.read.option("basePath", silver).parquet(
        f"{silver}/pickup_year=*/pickup_month=*").select(*clean.SILVER_COLUMNS)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` in full and return it as read back."""
    w = replacing(df).option("partitionOverwriteMode", "static")
    if partition_by:
        w = w.partitionBy(*partition_by)
    with writing_side_by_side(df.sparkSession):
        w.parquet(path)
    back = df.sparkSession.read.parquet(path)
    return back.select(*df.columns) if partition_by else back

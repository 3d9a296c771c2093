"""Physical layout of Parquet tables: compaction, Z-order clustering, retention listing.

Rewrites always go to a new location; the source is only read, so a failed
rewrite leaves the table as it was.
"""

from __future__ import annotations

import datetime as dt
import logging
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources.files import list_files

log = logging.getLogger("strata.layout")

TARGET_FILE_BYTES = 128 * 1024 * 1024


def compact(spark: SparkSession, source: str, target: str,
            target_file_bytes: int = TARGET_FILE_BYTES) -> tuple[DataFrame, int, int]:
    """Rewrite the Parquet files under ``source`` into fewer files under ``target``.

    The file count is sized from the bytes on disk; rows are spread evenly
    by a round-robin repartition. Files that are large enough already are left
    where they are. Returns (rows read back, files before, files after).
    """
    if source.rstrip("/") == target.rstrip("/"):
        raise ValueError("compaction must write to a new location")
    before = list_files(spark, source)
    total = sum(f.size for f in before)
    n = max(1, math.ceil(total / target_file_bytes))
    if n >= len(before):
        log.info("%s: %d files are large enough, nothing to compact", source, len(before))
        return spark.read.parquet(source), len(before), len(before)
    spark.read.parquet(source).repartition(n).write.mode("errorifexists").parquet(target)
    after = list_files(spark, target)
    log.info("%s: %d files compacted into %d", source, len(before), len(after))
    return spark.read.parquet(target), len(before), len(after)


def _sampled_bounds(df: DataFrame, col: str, buckets: int) -> list:
    n = df.count()
    if n == 0:
        return []
    fraction = min(1.0, 50.0 * buckets / n)
    values = sorted(r[0] for r in df.select(col).sample(fraction=fraction, seed=11)
                    .dropna().collect())
    step = max(1, len(values) // buckets)
    return sorted(set(values[i] for i in range(step, len(values), step)))


def order_bucket(col: str, bounds: list) -> Column:
    """Index of the order-preserving bucket of ``col`` (NULL sorts first, in bucket 0)."""
    expr = F.lit(0)
    for i, b in enumerate(bounds):
        expr = F.when(F.col(col) >= F.lit(b), F.lit(i + 1)).otherwise(expr)
    return expr


def zorder_key(df: DataFrame, cols: list[str], bits: int = 8) -> Column:
    """Interleave the bits of each column's order bucket into one sortable long.

    Booleans use one bit; other columns are cut into 2^bits buckets at
    sampled boundaries, which keeps text order (hashing would destroy it).
    """
    parts = []
    for c in cols:
        if isinstance(df.schema[c].dataType, T.BooleanType):
            parts.append((F.coalesce(F.col(c).cast("int"), F.lit(0)), 1))
        else:
            parts.append((order_bucket(c, _sampled_bounds(df, c, 2 ** bits)), bits))
    z = F.lit(0).cast("long")
    width = max(b for _, b in parts)
    pos = 0
    for i in range(width):
        for expr, b in parts:
            if i < b:
                bit = F.shiftright(expr.cast("long"), b - 1 - i).bitwiseAND(1)
                z = z.bitwiseOR(F.shiftleft(bit, 62 - pos))
                pos += 1
    return z


def zorder_write(df: DataFrame, cols: list[str], target: str, files: int) -> None:
    """Write ``df`` as ``files`` files clustered jointly on ``cols``."""
    keyed = df.withColumn("_z", zorder_key(df, cols))
    keyed.repartitionByRange(files, "_z").sortWithinPartitions("_z").drop("_z") \
        .write.mode("errorifexists").parquet(target)


def per_file_ranges(spark: SparkSession, path: str, cols: list[str]) -> DataFrame:
    """Minimum and maximum of ``cols`` per data file, and distinct value combinations."""
    df = spark.read.parquet(path).withColumn("file", F.input_file_name())
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    aggs.append(F.count_distinct(F.struct(*cols)).alias("distinct_combinations"))
    return df.groupBy("file").agg(*aggs)


RETENTION_SCHEMA = T.StructType([
    T.StructField("version", T.IntegerType(), False),
    T.StructField("path", T.StringType(), False),
    T.StructField("size_bytes", T.LongType(), False),
    T.StructField("written_at", T.TimestampNTZType(), False),
    T.StructField("expires_at", T.TimestampNTZType(), False),
    T.StructField("expired", T.BooleanType(), False),
])


def retention_candidates(spark: SparkSession, audit: DataFrame, version_path,
                         retention: dt.timedelta = dt.timedelta(days=7),
                         now: dt.datetime | None = None) -> DataFrame:
    """Data files of every version but the latest, flagged when past retention.

    A dry run: lists files a cleanup would delete (``expired``); deletes nothing.
    A version expires ``retention`` after the next version replaced it.
    """
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    versions = sorted((r["version"], r["written_at"]) for r in audit.collect())
    rows = []
    for (v, written_at), (_, superseded_at) in zip(versions, versions[1:]):
        expires = superseded_at + retention
        for f in list_files(spark, version_path(v)):
            rows.append((v, f.path, f.size, written_at, expires, now >= expires))
    return spark.createDataFrame(rows, RETENTION_SCHEMA)

"""Session helpers: where jobs write, how small sides are broadcast.

Every job that writes (landing, versions, streaming sinks, clustered copies)
writes under the cluster's shared checkpoint folder, read from the session
(``spark.checkpoint.dir`` or the folder set with ``setCheckpointDir``). Only a
local session without one gets a fresh temporary folder, the way tests run.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest side, in rows and in estimated bytes, that is broadcast to every task.
BROADCAST_ROW_LIMIT = 1_000_000
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables of this session."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster job needs a shared folder for its tables"
        )
    local = tempfile.mkdtemp(prefix="strata-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this block, the shuffle files of each write are deleted when it ends, not when memory runs low."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def local_path(path: str) -> str | None:
    """Plain file-system path of ``path`` when it is local, else None."""
    if path.startswith("file:"):
        return "/" + path[len("file:"):].lstrip("/")
    if "://" in path:
        return None
    return path


def _row_width(df: DataFrame) -> int:
    """Rough bytes per row from the schema (text and nested values counted generously)."""
    width = 0
    for field in df.schema.fields:
        t = field.dataType
        if isinstance(t, (T.BooleanType, T.ByteType)):
            width += 1
        elif isinstance(t, (T.ShortType, T.IntegerType, T.FloatType, T.DateType)):
            width += 4
        elif isinstance(t, (T.LongType, T.DoubleType, T.TimestampType, T.TimestampNTZType)):
            width += 8
        elif isinstance(t, T.DecimalType):
            width += 16
        else:
            width += 64
    return width + 16


def checked_broadcast(df: DataFrame, limit_rows: int = BROADCAST_ROW_LIMIT,
                      limit_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Broadcast ``df`` only after checking its size; larger sides take a shuffle join.

    The side is counted (cheap for the lookups this is used on: zones,
    calendars, staged keys, coefficient tables) and its size estimated from
    the row count and schema, so an unexpectedly large side is never shipped
    to every executor.
    """
    n = df.count()
    fits = n <= limit_rows and n * _row_width(df) <= limit_bytes
    return F.broadcast(df) if fits else df


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local or Hadoop)."""
    lp = local_path(path)
    if lp is not None:
        return os.path.exists(lp)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


# Target bytes per shuffle partition and per input split at scale.
PARTITION_BYTES = 256 * 1024 * 1024


def scale_settings(input_bytes: int, cores: int) -> dict[str, str]:
    """Session settings sized for a job reading ``input_bytes`` on ``cores`` cores.

    Shuffle partitions start at about one per 256 MiB of input (at least two
    per core) and adaptive execution coalesces small ones, splits skewed
    ones (a hot key such as the busiest pickup zone) and turns joins whose
    built side proves small at run time into broadcast joins.
    """
    partitions = max(2 * cores, -(-input_bytes // PARTITION_BYTES))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES // 2),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES // 2),
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.session.timeZone": "UTC",
    }


def configure(spark: SparkSession, input_bytes: int, cores: int | None = None) -> dict[str, str]:
    """Apply ``scale_settings`` to the session; returns what was set."""
    cores = cores or spark.sparkContext.defaultParallelism
    settings = scale_settings(input_bytes, cores)
    for key, value in settings.items():
        spark.conf.set(key, value)
    return settings

"""Versioned tables on plain Parquet: one folder per version plus an audit table.

A write never touches an existing version: each attempt writes a folder of its
own under ``root/version=n/``, with its own schema, and ``root/_audit`` is an
ordinary Parquet table with one row per version (operation, rows, time,
folder). A version exists once its audit row does, so what a stopped write left
behind is never read and does not stand in the way of the next attempt. This gives
time travel, schema evolution per version and a queryable history; it does
not give concurrent writers or atomic multi-table commits (one writer per
table is assumed, which also lets a table object read its audit once and
keep track of the versions it writes).
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.session import path_exists

AUDIT_SCHEMA = T.StructType([
    T.StructField("version", T.IntegerType(), False),
    T.StructField("operation", T.StringType(), False),
    T.StructField("rows", T.LongType(), False),
    T.StructField("written_at", T.TimestampNTZType(), False),
    T.StructField("folder", T.StringType(), True),
])


CHANGES_SCHEMA = "version int, key string, inserted long, updated long, deleted long"


class VersionError(LookupError):
    """A version that was never written."""


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._folders: dict[int, str] | None = None  # loaded from the audit once, then kept current

    def _known(self) -> dict[int, str]:
        if self._folders is None:
            self._folders = {int(r["version"]): r["folder"] or f"version={r['version']}"
                             for r in self.audit().select("version", "folder").collect()}
        return self._folders

    @property
    def audit_path(self) -> str:
        return f"{self.root}/_audit"

    def version_path(self, n: int) -> str:
        return f"{self.root}/{self._known()[n]}"

    def audit(self) -> DataFrame:
        if not path_exists(self.spark, self.audit_path):
            return self.spark.createDataFrame([], AUDIT_SCHEMA)
        return self.spark.read.schema(AUDIT_SCHEMA).parquet(self.audit_path)

    def latest(self) -> int | None:
        known = self._known()
        return max(known) if known else None

    def write(self, df: DataFrame, operation: str) -> int:
        """Write ``df`` as the next version and record it; returns the version number."""
        last = self.latest()
        n = 0 if last is None else last + 1
        attempt = uuid.uuid4().hex
        folder = f"version={n}/{attempt}"
        obs = Observation(f"version_{n}_{attempt}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(
            f"{self.root}/{folder}")
        rows = int(obs.get["rows"])
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        entry = self.spark.createDataFrame([(n, operation, rows, now, folder)], AUDIT_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self.audit_path)
        self._known()[n] = folder
        return n

    def read(self, n: int) -> DataFrame:
        """The table as written at version ``n``."""
        if n not in self._known():
            raise VersionError(f"version {n} of {self.root} was never written")
        return self.spark.read.parquet(self.version_path(n))

    def history(self, key: str) -> DataFrame:
        """Versions newest first, with rows and inserted/updated/deleted key counts.

        Versions never change, so each one is compared with the one before it only
        once; the counts are kept beside the audit.
        """
        path = f"{self.root}/_changes"
        counted: dict[int, tuple] = {}
        if path_exists(self.spark, path):
            stored = self.spark.read.schema(CHANGES_SCHEMA).parquet(path).filter(F.col("key") == key)
            counted = {r["version"]: tuple(r) for r in stored.collect()}
        missing = [n for n in sorted(self._known()) if n not in counted]
        if missing:
            parts = [change_counts(self.read(n - 1) if n else None, self.read(n), key).select(
                F.lit(n).alias("version"), F.lit(key).alias("key"), "inserted", "updated", "deleted")
                for n in missing]
            new = reduce(DataFrame.unionByName, parts).collect()
            self.spark.createDataFrame(new, CHANGES_SCHEMA).coalesce(1).write.mode("append").parquet(path)
            counted |= {r["version"]: tuple(r) for r in new}
        counts = self.spark.createDataFrame(list(counted.values()), CHANGES_SCHEMA)
        return self.audit().join(F.broadcast(counts), "version").select(
            "version", "operation", "rows", "inserted", "updated", "deleted", "written_at"
        ).orderBy(F.desc("version"))


def _signature(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Per key: number of distinct rows and an order-free hash of them.

    Rows are told apart by their hashes, so only these are shuffled.
    """
    cols = [F.col(c) for c in columns]
    row_hash = F.xxhash64(*cols, *[c.isNull() for c in cols])
    # partitioned by key first, so that the comparison of rows, the grouping and the join share one shuffle
    return df.select(key, row_hash.alias("_row")).repartition(F.col(key)).distinct().groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col("_row").cast("decimal(38,0)")).alias("_h"))


def change_counts(old: DataFrame | None, new: DataFrame, key: str) -> DataFrame:
    """Distinct keys inserted, updated (different rows) and deleted from old to new."""
    if old is None:
        return new.agg(F.count_distinct(key).cast("bigint").alias("inserted")).select(
            "inserted", F.lit(0).cast("bigint").alias("updated"),
            F.lit(0).cast("bigint").alias("deleted"))
    common = [c for c in old.columns if c in new.columns and c != key]
    a = _signature(old, key, common).select(key, F.col("_n").alias("_on"), F.col("_h").alias("_oh"))
    b = _signature(new, key, common).select(key, F.col("_n").alias("_nn"), F.col("_h").alias("_nh"))
    j = a.join(b, key, "full")
    in_old, in_new = F.col("_on").isNotNull(), F.col("_nn").isNotNull()
    changed = ~(F.col("_on") == F.col("_nn")) | ~(F.col("_oh") == F.col("_nh"))
    return j.agg(
        F.count_if(in_new & ~in_old).cast("bigint").alias("inserted"),
        F.count_if(in_new & in_old & changed).cast("bigint").alias("updated"),
        F.count_if(in_old & ~in_new).cast("bigint").alias("deleted"),
    )


def set_where(df: DataFrame, cond: Column, updates: dict[str, Column]) -> DataFrame:
    """UPDATE ... SET ... WHERE as one projection; every expression sees the old row."""
    return df.select(*[
        F.when(cond, updates[c]).otherwise(F.col(c)).alias(c) if c in updates else F.col(c)
        for c in df.columns
    ])


def rename_and_add(df: DataFrame, renames: dict[str, str],
                   additions: dict[str, T.DataType]) -> DataFrame:
    """Rename columns and add nullable ones; missing or clashing names raise."""
    for old, new in renames.items():
        if old not in df.columns:
            raise KeyError(f"cannot rename missing column {old!r}")
        if new in df.columns:
            raise KeyError(f"cannot rename {old!r} to existing column {new!r}")
        df = df.withColumnRenamed(old, new)
    for name, dtype in additions.items():
        if name in df.columns:
            raise KeyError(f"column {name!r} already exists")
        df = df.withColumn(name, F.lit(None).cast(dtype))
    return df

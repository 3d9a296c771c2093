"""Reloading dimensions into a relational database over JDBC.

Each table is emptied and refilled in one Spark JDBC write: ``overwrite``
with ``truncate`` keeps the table's definition (types, keys, grants) and
replaces its rows, so a rerun never doubles them. Connection settings are
parameters; the JDBC driver jar must be on the cluster's classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def reload_tables(tables: dict[str, DataFrame], url: str, properties: dict[str, str],
                  batch_size: int = 10_000, partitions: int = 4) -> None:
    """Truncate and bulk-insert each (name -> rows) table at ``url``."""
    for name, df in tables.items():
        (df.repartition(partitions).write.mode("overwrite")
         .option("truncate", "true").option("batchsize", batch_size)
         .jdbc(url, name, properties=properties))


def loaded_rows(spark: SparkSession, names: list[str], url: str,
                properties: dict[str, str]) -> DataFrame:
    """Row count of each table as read back from the database."""
    parts = [spark.read.jdbc(url, name, properties=properties).agg(
        F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

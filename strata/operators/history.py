"""Type 2 dimensions from change feeds, and the version of a row that was valid at a given time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def versions(feed: DataFrame, key: str, changed: str) -> DataFrame:
    """Every version in a change feed with ``valid_from``, ``valid_to`` and ``is_current``.

    Rows that agree in ``key`` and time are one version. It is valid until the next
    one of its key; the last one has no end.
    """
    once = feed.dropDuplicates([key, changed]).withColumnRenamed(changed, "valid_from")
    end = F.lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from"))
    return once.withColumn("valid_to", end).withColumn("is_current", F.col("valid_to").isNull())


def with_valid_version(rows: DataFrame, at: str, key: str, dimension: DataFrame, dimension_key: str,
                       values: dict[str, str]) -> DataFrame:
    """``rows`` with the ``values`` (new name to column) of the version valid at ``at``, null if there is none.

    Rows and versions are put in order of time, and each version is carried
    forward to the rows after it. The order is cut into days, so a key with very many
    rows is spread over many tasks; each day begins with the version that was valid
    at its midnight, found among the few versions and days of the key.
    """
    version = dimension.select(F.col(dimension_key).alias("_key"), F.col("valid_from").alias("_at"),
                               F.struct(*[F.col(c).alias(n) for n, c in values.items()]).alias("_version"))
    known = rows.filter(F.col(key).isNotNull() & F.col(at).isNotNull()).select(
        F.col(key).alias("_key"), F.col(at).alias("_at"), F.struct("*").alias("_row"))
    midnight = F.to_date("_at").cast("timestamp_ntz")
    days = known.select("_key", midnight.alias("_at")).distinct().withColumn("_opens", F.lit(True))
    # a version from midnight on is already valid at midnight
    order = Window.partitionBy("_key").orderBy("_at", F.col("_opens").asc_nulls_first())
    opening = days.unionByName(version, allowMissingColumns=True).withColumn(
        "_version", F.last("_version", ignorenulls=True).over(order)).filter("_opens").drop("_opens")
    events = known.withColumn("_kind", F.lit(2)).unionByName(
        version.withColumn("_kind", F.lit(1)), allowMissingColumns=True).unionByName(
        opening.withColumn("_kind", F.lit(0)), allowMissingColumns=True)
    within_day = Window.partitionBy("_key", F.to_date("_at")).orderBy("_at", "_kind")
    found = events.withColumn("_version", F.last("_version", ignorenulls=True).over(within_day)).filter("_kind = 2")
    others = rows.filter(F.col(key).isNull() | F.col(at).isNull())
    return found.select("_row.*", *[f"_version.{n}" for n in values]).unionByName(others, allowMissingColumns=True)

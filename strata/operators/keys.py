"""Surrogate keys without a single-partition window.

``ROW_NUMBER() OVER (ORDER BY id)`` with no PARTITION BY pulls every row into
one task. Both operators here number rows in parallel instead:

* ``consecutive_ids``: in the order of the input's partitions. Rows are counted
  per partition, and each row gets the count of all partitions before its own
  plus its place within it.
* ``ranked_keys``: ordered by columns. Rows are first dealt out and sorted by
  ranges of those columns, written once, and then numbered in that order.

Only one count per partition is brought together, never rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import shared_dir

_PART_BITS = 33  # monotonically_increasing_id puts the partition id above bit 33


def consecutive_ids(df: DataFrame, name: str, start: int = 1) -> DataFrame:
    """Add ``name`` numbering the rows start, start+1, ... without gaps.

    The numbering follows the input's partition layout, which is stable for
    a deterministic scan; the count pass and the numbering pass see the same
    partitions, as with ``zipWithIndex``.
    """
    tagged = df.withColumn("_mid", F.monotonically_increasing_id()).withColumn(
        "_part", F.shiftright("_mid", _PART_BITS))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tagged.groupBy("_part").count().select(
        "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    place = F.col("_mid").bitwiseAND((1 << _PART_BITS) - 1)
    # one small row per partition, so this side is always fit to broadcast
    return tagged.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_before") + place + F.lit(start)).cast("bigint")).drop("_mid", "_part", "_before")


def ranked_keys(df: DataFrame, order_cols: str | list[str], name: str,
                base: Column | int = 0) -> DataFrame:
    """Add ``name`` = base + rank by ``order_cols`` (1, 2, ...); ties numbered arbitrarily."""
    cols = [order_cols] if isinstance(order_cols, str) else list(order_cols)
    shared_dir(df.sparkSession)
    # written once: ranges are sampled, so a second pass could cut them elsewhere
    ordered = df.repartitionByRange(*cols).sortWithinPartitions(*cols).checkpoint()
    base_col = base if isinstance(base, Column) else F.lit(base)
    return consecutive_ids(ordered, "_rank").withColumn(
        name, (base_col + F.col("_rank")).cast("bigint")).drop("_rank")

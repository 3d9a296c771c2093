"""Live current-state table of delivery orders from the status feed.

A streaming aggregation keeps, per order_id, the row with the greatest
``updated_at`` in the state store (``max_by``): a row that is not later than
the stored one changes nothing, whatever order the feed arrives in. Each
micro-batch's changed orders are written to their own ``batch_id=`` folder
(overwritten on replay), and the table is each order's row from the highest
batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.delivery import ORDER_COLUMNS, normalize_status
from strata.sources.tables import ORDERS_SCHEMA
from strata.streaming.trips import (batch_folder_writer, latest_by_batch, prefer_rocksdb,
                                    read_file_stream, run_to_end)


def order_state_stream(spark: SparkSession, source: str, pattern: str, sink: str,
                       checkpoint: str) -> DataFrame:
    prefer_rocksdb(spark)
    feed = read_file_stream(spark, source, pattern, ORDERS_SCHEMA)
    state = feed.groupBy("order_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in ORDER_COLUMNS]), F.col("updated_at")).alias("r"))
    rows = state.select(*[F.col(f"r.{c}").alias(c) for c in ORDER_COLUMNS])
    q = (rows.writeStream.outputMode("update").foreachBatch(batch_folder_writer(sink))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_end(q)
    return normalize_status(latest_by_batch(spark, sink, ["order_id"]))

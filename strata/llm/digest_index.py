"""Exact deduplication against a persistent digest index.

The index is a table bucketed and sorted by text digest. New documents are
reduced to one candidate per digest, a sort-merge anti join finds the digests
the index does not hold yet, and those are appended. The index side of the join
is never shuffled, however many batches it has taken in; each bucket is at most sorted
again where it has come to hold several files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.batches import cut, join_by_hot_key, read_documents

INDEX_SCHEMA = "digest string, keep_id long"


def text_digest(text: Column) -> Column:
    """SHA-256 in lower-case hex of a text with each run of ASCII white space as one space."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256)


def create_index(spark: SparkSession, table: str, buckets: int) -> int:
    """An empty index table, unless it exists; returns the number of buckets it has."""
    if not spark.catalog.tableExists(table):
        (spark.createDataFrame([], INDEX_SCHEMA).write.format("parquet")
         .bucketBy(buckets, "digest").sortBy("digest").saveAsTable(table))
        return buckets
    return int(spark.sql(f"DESCRIBE EXTENDED {table}").filter("col_name = 'Num Buckets'").first()["data_type"])


def deduplicate(docs: DataFrame, index: str, buckets: int | None = None) -> DataFrame:
    """Adds the new texts of ``docs`` to ``index`` and tells for each document which one stays.

    Returns ``doc_id``, ``keep_id`` (document that stays for this text),
    ``group_size`` (rows of this batch with the text), ``kept`` and
    ``text_sha256``. A text that the index already holds keeps the document of
    the earlier batch; otherwise the smallest ``doc_id`` stays. Null text counts
    as empty. Of rows that repeat an id and its text one is kept; a null id
    stays only if the text has no other. Running a batch again adds nothing and
    gives the same rows. Other columns of ``docs`` are not read. ``buckets`` counts
    for a new index only.
    """
    spark = docs.sparkSession
    buckets = create_index(spark, index, buckets or int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = cut(docs.select("doc_id", text_digest(F.col("text")).alias("digest"))
               .groupBy("digest", "doc_id").agg(F.count("*").alias("copies")))
    groups = cut(rows.groupBy("digest").agg(F.min("doc_id").alias("first_id"),
                                            F.sum("copies").alias("group_size")))
    known = spark.table(index)
    (groups.join(known.hint("merge"), "digest", "left_anti")
     .select("digest", F.col("first_id").alias("keep_id"))
     .repartition(buckets, "digest")
     .write.mode("append").format("parquet").bucketBy(buckets, "digest").sortBy("digest")
     .saveAsTable(index))
    spark.catalog.refreshTable(index)
    # the index has one row per digest, so every group finds exactly its own
    decided = groups.join(spark.table(index).hint("merge"), "digest")
    total = groups.agg(F.sum("group_size")).first()[0] or 0
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return (join_by_hot_key(rows, decided, "digest", "group_size", total)
            .select("doc_id", "keep_id", "group_size",
                    F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"),
                    "digest")
            .select("doc_id", "keep_id", "group_size", (kept & (F.col("copy") == 1)).alias("kept"),
                    F.col("digest").alias("text_sha256")))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates among all documents, against a new index."""
    return deduplicate(read_documents(spark, data_dir), f"digest_index_{uuid.uuid4().hex}")

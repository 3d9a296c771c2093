"""A training corpus from raw documents, in five stages.

Toxic documents go, one document of each group of near-duplicates stays,
documents with benchmark passages go, sources are mixed to their target sizes,
and what is left is stored as token ids. Each stage is written before the next
begins. Given the folder of a run that was stopped, the pipeline goes on with the
first stage that is not finished. Column ``path`` of the result names the folder of
the token ids, which ``token_store.read_token_ids`` reads for training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import decontaminate, mixing, simhash, token_store, toxicity
from strata.session import path_exists, run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a model of the ``labels`` table does not call toxic."""
    return toxicity.drop_toxic(docs, toxicity.fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_one_of_each_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the ``benchmark`` table."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.take_copies(docs)


def store_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The stored token table: one row per document and copy, with the ``path`` of the ids."""
    path = run_dir(spark, "tokens")
    return token_store.store_tokens(docs, path=path).withColumn("path", F.lit(path))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix_sources),
    ("tokens", store_tokens),
]


def run(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """All stages over the ``documents`` table; the result of the last.

    Each stage is written below ``folder``, by default a new one. Stages finished
    there are read, not run again; what a stopped attempt left is passed over.
    """
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), folder or run_dir(spark, "corpus")
    for name, stage in STAGES:
        attempt, path = 0, f"{folder}/{name}/attempt-0"
        while path_exists(spark, path) and not path_exists(spark, f"{path}/_SUCCESS"):
            attempt += 1
            path = f"{folder}/{name}/attempt-{attempt}"
        if not path_exists(spark, path):
            stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Repeated lines across documents, by sharded minimal perfect hashes.

Lines that stand in several documents are put into shards by their hash. Each
shard becomes a minimal perfect hash, which numbers its n lines from 0 to n-1 in
about three bits per line, and three plain arrays in that order: a fingerprint
of the line, how often it occurs, and the first document that holds it. The
lines of the documents then look themselves up in the arrays of their shard; no
table of lines is joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.batches import LEAST_HOT_ROWS, MOST_HOT_KEYS, cut, read_documents

MIN_CHARS = 10
# Lines that look themselves up in one shard, about.
SHARD_LINES = 300_000
NO_ID = (1 << 63) - 1  # stands for a null doc_id, which is never a line's first document

_SPACE = " \t\n\v\f\r"
_A_TO_Z = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _mix(high: np.ndarray, low: np.ndarray, level: int) -> np.ndarray:
    x = high ^ (low * np.uint64(2 * level + 0x9E3779B97F4A7C15))
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


class PerfectHash:
    """Numbers n distinct 128-bit keys (two uint64 arrays) from 0 to n-1.

    On each level the keys are hashed into twice as many bits as there are
    keys; those alone on their bit are placed there, the others go on to the
    next level. A key's number is the count of set bits before its own.
    """

    def __init__(self, high: np.ndarray, low: np.ndarray):
        self.levels: list[tuple[int, np.ndarray, np.ndarray]] = []
        placed = 0
        while len(high):
            size = -(-2 * len(high) // 64) * 64
            bit = (_mix(high, low, len(self.levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(bit, minlength=size) == 1
            words = np.packbits(alone, bitorder="little").view(np.uint64)
            counts = np.bitwise_count(words).astype(np.int64)
            self.levels.append((size, words, placed + np.cumsum(counts) - counts))
            placed += int(counts.sum())
            rest = ~alone[bit]
            high, low = high[rest], low[rest]

    def numbers(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """The number of each key; any number or -1 for keys that were not built in."""
        found, left = np.full(len(high), -1, np.int64), np.arange(len(high))
        for level, (size, words, before) in enumerate(self.levels):
            bit = _mix(high[left], low[left], level) % np.uint64(size)
            word, shift = (bit >> np.uint64(6)).astype(np.int64), bit & np.uint64(63)
            hit = (words[word] >> shift & np.uint64(1)).astype(bool)
            below = words[word] & ((np.uint64(1) << shift) - np.uint64(1))
            found[left[hit]] = (before[word] + np.bitwise_count(below))[hit]
            left = left[~hit]
        return found


class LineShard:
    """A perfect hash with its arrays: fingerprint, count and first document of each line."""

    def __init__(self, high: np.ndarray, low: np.ndarray, counts: np.ndarray, first: np.ndarray):
        self.hash = PerfectHash(high, low)
        order = np.argsort(self.hash.numbers(high, low))
        self.fingerprints = (low[order] >> np.uint64(32)).astype(np.uint32)
        self.counts = np.minimum(counts[order], 0xFFFFFFFF).astype(np.uint32)
        self.first = first[order]

    def first_documents(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """First document of each line; the largest number for lines that are not in the shard."""
        if not len(self.first):
            return np.full(len(high), NO_ID)
        number = self.hash.numbers(high, low)
        known = (number >= 0) & (self.fingerprints[number] == (low >> np.uint64(32)).astype(np.uint32))
        return np.where(known, self.first[number], NO_ID)


def line_key(line: Column) -> Column:
    """A line without ASCII white space at its ends and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(_SPACE)), _A_TO_Z, _A_TO_Z.lower())


def _lines(docs: DataFrame) -> DataFrame:
    """Every line long enough to count, with its place in the text and two independent hashes."""
    lines = docs.select("id", "text_hash", F.posexplode(F.split("text", "\n", -1)).alias("place", "line"))
    keys = lines.select("id", "text_hash", "place", line_key(F.col("line")).alias("key"))
    return keys.filter(F.length("key") >= MIN_CHARS).select(
        "id", "text_hash", "place", F.xxhash64("key").alias("high"), F.xxhash64(F.lit(1), "key").alias("low"))


def _look_up(lines: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
    """Lines of one shard that an earlier document holds too."""
    unsigned = lambda frame, name: frame[name].to_numpy(np.int64).view(np.uint64)
    built = LineShard(unsigned(shard, "key_high"), unsigned(shard, "key_low"), shard["n"].to_numpy(np.int64),
                      shard["first"].to_numpy(np.int64))
    first = built.first_documents(unsigned(lines, "high"), unsigned(lines, "low"))
    return lines.loc[first < lines["id"].to_numpy(np.int64), ["id", "text_hash", "place"]]


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Places (``id``, ``text_hash``, ``place``) of lines that an earlier document holds too.

    ``docs`` has ``id``, ``text_hash`` and ``text``. Lines with so many
    occurrences that they would fill a shard alone are few (see
    ``MOST_HOT_KEYS``); those are sent to all tasks instead.
    """
    lines = cut(_lines(docs))
    counted = lines.groupBy("high", "low").agg(
        F.min("id").alias("first"), F.max("id").alias("last"), F.count("*").alias("n"))
    repeated = cut(counted.filter(F.col("first") < F.col("last")).drop("last"))
    total = lines.count()
    hot_from = max(LEAST_HOT_ROWS, total // MOST_HOT_KEYS)
    hot = F.broadcast(repeated.filter(F.col("n") > hot_from).select("high", "low", "first"))
    shard = F.pmod("high", F.lit(-(-total // SHARD_LINES) or 1)).alias("shard")
    dealt = lines.join(hot, ["high", "low"], "left_anti").select("*", shard)
    index = repeated.filter(F.col("n") <= hot_from).select(
        shard, F.col("high").alias("key_high"), F.col("low").alias("key_low"), "first", "n")
    cold = dealt.groupBy("shard").cogroup(index.groupBy("shard")).applyInPandas(
        _look_up, "id long, text_hash long, place int")
    return cold.unionByName(lines.join(hot, ["high", "low"]).filter(F.col("first") < F.col("id"))
                            .select("id", "text_hash", "place"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_lines``, ``n_dropped`` and ``kept_text`` of every row of ``docs``.

    A line of at least ``MIN_CHARS`` characters that several documents hold
    stays only in the one with the smallest ``doc_id``, there as often as it
    occurs. White space at its ends and the case of A-Z don't count. Null or
    empty text is one empty line. Rows that share an id are one document; a null
    id never comes first. Other columns are not read.
    """
    docs = docs.select("doc_id", F.coalesce("doc_id", F.lit(NO_ID)).alias("id"),
                       F.coalesce("text", F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    # a set: rows that repeat an id and its text name the same places
    dropped = repeated_lines(docs).groupBy("id", "text_hash").agg(F.collect_set("place").alias("places"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, places in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                lines, places = text.split("\n"), set(places or ())
                counts.append(len(lines))
                removed.append(len(places))
                kept.append("\n".join(x for i, x in enumerate(lines) if i not in places) if places else text)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.string())], names=["doc_id", "n_lines", "n_dropped", "kept_text"])

    return (docs.join(dropped, ["id", "text_hash"], "left").select("doc_id", "text", "places")
            .mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()},"
                             " n_lines long, n_dropped long, kept_text string"))


def line_deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts of all documents, with a digest of the lines that stay."""
    return drop_repeated_lines(read_documents(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))

"""Tokenised corpora as files of coded token ids.

Documents are put in order, tokenised, closed with an end id and written as
segments: rows of a Parquet table, each with whole documents, a directory of
their ids and lengths, and their token ids as independently coded blocks
(see ``id_coder``). Segments can be read in any order and in parallel.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm import id_coder
from strata.llm.batches import chunks, read_documents
from strata.session import run_dir

END_ID = 0
SEGMENT_IDS = 1_000_000
CACHED_PIECES = 200_000
ENCODED_TOGETHER = 5_000

SEGMENT_SCHEMA = ("part int, segment int, doc_ids array<long>, doc_lengths array<long>, data binary,"
                  " block_sizes array<int>, block_sums array<long>")

# White space in the tokenizer's sense; a text can be cut where a run of it begins, since byte-level
# vocabularies never join a word to the white space after it.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
PIECE = re.compile(rf"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")


class PieceEncoder:
    """Token ids of texts, as little-endian 32-bit integers, by any file of the tokenizers library.

    With a byte-level vocabulary each word with the white space before it is
    encoded once and remembered, which gives the same ids as encoding the whole
    text; other vocabularies encode whole texts.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        before = self.tokenizer.pre_tokenizer
        self.by_piece = (self.tokenizer.normalizer is None and self.tokenizer.post_processor is None
                         and type(before).__name__ == "ByteLevel" and not before.add_prefix_space)
        self.known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        coded = []
        for at in range(0, len(texts), ENCODED_TOGETHER):
            found = self.tokenizer.encode_batch_fast(texts[at:at + ENCODED_TOGETHER], add_special_tokens=False)
            coded += [np.array(e.ids, "<u4").tobytes() for e in found]
        return coded

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.by_piece:
            return self._encode(texts)
        if len(self.known) > CACHED_PIECES:
            self.known.clear()
        cut = [PIECE.findall(t) for t in texts]
        new = list(set().union(*cut).difference(self.known))
        self.known.update(zip(new, self._encode(new)))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in cut]


@cache
def piece_encoder(tokenizer_file: str) -> PieceEncoder:
    """One encoder for all tasks that a Python worker runs, so that what one has learned serves the next."""
    return PieceEncoder(tokenizer_file)


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Writes the token ids of all ``docs`` to ``path``, in ascending order of ``doc_id``.

    Null text counts as empty and is stored as the end id alone. Null ids come
    first; rows that share an id are ordered by their text.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = piece_encoder(tokenizer_file), TaskContext.get().partitionId()
        ids: list[int] = []
        tokens: list[bytes] = []
        held = segment = 0

        def close() -> pa.RecordBatch:
            nonlocal ids, tokens, held, segment
            data, sizes, sums = id_coder.encode(np.frombuffer(b"".join(tokens), "<u4"))
            row = {"part": part, "segment": segment, "doc_ids": ids,
                   "doc_lengths": [len(t) // 4 for t in tokens], "data": data,
                   "block_sizes": sizes, "block_sums": sums}
            ids, tokens, held, segment = [], [], 0, segment + 1
            return pa.RecordBatch.from_pylist([row], schema=arrow)

        for batch in batches:
            names = batch.column(0).to_pylist()
            for a, b, texts in chunks(batch.column(1)):
                for name, coded in zip(names[a:b], encoder.encode(texts)):
                    ids.append(name)
                    tokens.append(coded + end)
                    held += len(coded) // 4 + 1
                    if held >= SEGMENT_IDS:
                        yield close()
        if tokens:
            yield close()

    arrow = pa.schema([("part", pa.int32()), ("segment", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                       ("doc_lengths", pa.list_(pa.int64())), ("data", pa.binary()),
                       ("block_sizes", pa.list_(pa.int32())), ("block_sums", pa.list_(pa.int64()))])
    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
     .sortWithinPartitions("doc_id", "text").mapInArrow(run, SEGMENT_SCHEMA)
     .write.option("parquet.block.size", 8 << 20).parquet(path))


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: ``doc_id``, ``start`` (ids stored before it), ``n_tokens`` and ``ids_crc32``.

    All blocks are decoded and checked; a block that doesn't match its checksum
    raises an error. ``n_tokens`` counts the end id, and the checksum covers the
    document's ids as little-endian 32-bit integers.
    """
    stored = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    sizes = stored.select("part", "segment", F.aggregate("doc_lengths", F.lit(0).cast("long"),
                                                         lambda a, x: a + x).alias("ids"))
    # ids before each part, over a few rows per part, then before each segment within its part
    parts = sizes.groupBy("part").agg(F.sum("ids").alias("ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("part_start"))
    before = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    begins = (sizes.withColumn("inside", F.coalesce(F.sum("ids").over(before), F.lit(0))).join(parts, "part")
              .select("part", "segment", (F.col("part_start") + F.col("inside")).alias("begin")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                lengths = np.array(row["doc_lengths"], np.int64)
                ends = np.cumsum(lengths)
                ids = id_coder.decode(row["data"], row["block_sizes"], row["block_sums"], int(ends[-1]))
                sums = [zlib.crc32(ids[b - n:b].tobytes()) for b, n in zip(ends.tolist(), lengths.tolist())]
                n = len(lengths)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, row["part"], np.int32)), pa.array(np.full(n, row["segment"], np.int32)),
                     pa.array(row["doc_ids"], pa.int64()), pa.array(ends - lengths), pa.array(lengths),
                     pa.array(sums, pa.int64())],
                    names=["part", "segment", "doc_id", "inside", "n_tokens", "ids_crc32"])

    read = stored.mapInArrow(run, "part int, segment int, doc_id long, inside long, n_tokens long, ids_crc32 long")
    return read.join(begins, ["part", "segment"]).select(
        "doc_id", (F.col("begin") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id`` and ``ids`` (the end id included) of every stored document, for training.

    Blocks are decoded and checked one segment at a time.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                bounds = np.cumsum([0, *row["doc_lengths"]])
                ids = id_coder.decode(row["data"], row["block_sizes"], row["block_sums"], int(bounds[-1]))
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), lists], names=["doc_id", "ids"])

    return spark.read.schema(SEGMENT_SCHEMA).parquet(path).mapInArrow(run, "doc_id long, ids array<int>")


def store_tokens(docs: DataFrame, tokenizer_file: str | None = None, path: str | None = None) -> DataFrame:
    """Writes ``docs`` to a new token table at ``path``, by default in the shared folder, and reads it back.

    The tokenizer file defaults to ``byte_bpe_50k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    spark = docs.sparkSession
    path = path or run_dir(spark, "tokens")
    write_tokens(docs, path, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_table(spark, path)


def stored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token table of all documents."""
    return store_tokens(read_documents(spark, data_dir))

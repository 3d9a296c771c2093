"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

Two 64-bit fingerprints that differ in at most ``radius`` bits agree outside
some ``radius`` of the eight bytes. Each distinct fingerprint is therefore sent
to one shard per choice of bytes left free, under its masked bit pattern: every
close pair meets in a shard, and no shard can hold more than the patterns of
the free bytes. Inside, fingerprints are sorted by Gray rank, so that
neighbours differ in few bits. Runs of them form nodes that carry the bits all
members share, nodes form upper nodes, and a search leaves out every node whose
shared bits already differ too much.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.batches import cut, join_by_hot_key, read_documents, with_text_columns
from strata.llm.components import connected_components

SHINGLE_WORDS = 3
RADIUS = 2
HASH_SEED = 42
BLOCKS = 8  # of eight bits each
NODE_SIZE = 16
# Pairs compared at once, to bound memory.
PAIRS_AT_ONCE = 2_000_000


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of ``text``, repeats included; 0 for a text without words.

    Only A-Z are lower-cased; words are separated by ASCII white space.
    """
    parts = text.encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    ends = np.cumsum(lengths + 1) - 1
    begins = ends - lengths
    width = min(words, len(parts))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        [digest(joined[a:b], HASH_SEED) for a, b in
         zip(begins[:len(parts) - width + 1].tolist(), ends[width - 1:].tolist())], np.dtype("<u8"))
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        part = hashes[at:at + 65_536]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            0, dtype=np.int64)
    bits = np.packbits(counts * 2 > len(hashes), bitorder="little")
    return int(bits.view("<u8")[0])


def gray_rank(value: Column) -> Column:
    """Position of a bit pattern in the Gray sequence, in which neighbours differ by one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        value = value.bitwiseXOR(F.shiftrightunsigned(value, shift))
    return value


def _masks(radius: int) -> list[int]:
    """Patterns with ``radius`` of the eight bytes cleared, as signed 64-bit numbers."""
    full = (1 << 64) - 1
    masks = [full & ~sum(0xFF << 8 * b for b in free) for free in combinations(range(BLOCKS), radius)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each count n its index n times, and beside it 0 to n-1."""
    index = np.repeat(np.arange(len(counts)), counts)
    return index, np.arange(len(index)) - np.repeat(np.cumsum(counts) - counts, counts)


def close_pairs(values: np.ndarray, group: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (i, j), i < j, of values of one group that differ in 1 to ``radius`` bits.

    ``values`` lie group by group, in Gray order. The levels of the index are
    built from the bottom; the search starts with each value against the top
    nodes of its group and goes down where the shared bits allow it.
    """
    levels = []  # (first child, number of children, bits all share, which bits those are)
    first = np.arange(len(values))
    shared, mask, owner = values, np.full(len(values), ~np.uint64(0)), group
    while len(owner) and (owner[1:] == owner[:-1]).any():
        begins = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        sizes = np.diff(np.r_[begins, len(owner)])
        which, place = _spread(sizes)
        heads = np.flatnonzero(place % NODE_SIZE == 0)
        both = np.bitwise_and.reduceat(shared, heads)
        any_set = np.bitwise_or.reduceat(shared, heads)
        agreed = np.bitwise_and.reduceat(mask, heads) & ~(both ^ any_set)
        levels.append((heads, np.diff(np.r_[heads, len(owner)]), shared, mask))
        shared, mask, owner = both & agreed, agreed, owner[heads]
    if not levels:
        return
    _, top = np.unique(group, return_inverse=True)  # one top node per group, in order
    step = max(1, PAIRS_AT_ONCE // NODE_SIZE ** 2)
    for at in range(0, len(values), step):
        query = np.arange(at, min(at + step, len(values)))
        node = top[query]
        for heads, sizes, shared, mask in reversed(levels):
            which, place = _spread(sizes[node])
            query, node = query[which], heads[node][which] + place
            near = np.bitwise_count((values[query] ^ shared[node]) & mask[node]) <= radius
            query, node = query[near], node[near]
        later = query < node
        yield query[later], node[later]


def link_fingerprints(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) between all distinct fingerprints (column ``fp``) at most ``radius`` bits apart."""
    masks = _masks(radius)
    sent = (fingerprints.select("fp", F.posexplode(F.array(*[F.lit(m) for m in masks])).alias("shard", "mask"))
            .select("shard", F.col("fp").bitwiseAND(F.col("mask")).alias("pattern"), "fp"))
    ordered = (sent.repartition("shard", "pattern").withColumn("rank", gray_rank(F.col("fp")))
               .sortWithinPartitions("shard", "pattern", "rank").select("shard", "pattern", "fp"))
    # a pair that differs within fewer bytes meets in several shards; the first of them reports it
    free = np.array([[bool((~m >> 8 * b) & 0xFF) for b in range(BLOCKS)] for m in masks])

    def first_shard(differs: np.ndarray) -> np.ndarray:
        fits = (free[None, :, :] | ~differs[:, None, :]).all(2)
        return fits.argmax(1)

    def search(shard: np.ndarray, pattern: np.ndarray, fp: np.ndarray) -> Iterator[pa.RecordBatch]:
        new = np.r_[True, (shard[1:] != shard[:-1]) | (pattern[1:] != pattern[:-1])]
        alone = new & np.r_[new[1:], True]
        group, values, shard = np.cumsum(new)[~alone], fp[~alone].view(np.uint64), shard[~alone]
        for i, j in close_pairs(values, group, radius):
            differs = (values[i] ^ values[j]).view(np.uint8).reshape(-1, 8) != 0
            codes = np.packbits(differs, axis=1, bitorder="little")[:, 0]
            kinds, kind = np.unique(codes, return_inverse=True)
            bits = np.unpackbits(kinds[:, None], axis=1, bitorder="little").astype(bool)
            mine = first_shard(bits)[kind] == shard[i] if len(kinds) else np.zeros(0, bool)
            yield pa.RecordBatch.from_arrays(
                [pa.array(values[i][mine].view(np.int64)), pa.array(values[j][mine].view(np.int64))],
                names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last group of a batch may go on in the next
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = [np.asarray(c) for c in batch.columns]
            if held is not None:
                rows = [np.concatenate(x) for x in zip(held, rows)]
            shard, pattern, _ = rows
            last = int(np.flatnonzero((shard != shard[-1]) | (pattern != pattern[-1]))[-1]) + 1 if (
                (shard != shard[-1]) | (pattern != pattern[-1])).any() else 0
            if last:
                yield from search(*[x[:last] for x in rows])
            held = [x[last:] for x in rows]
        if held is not None:
            yield from search(*held)

    return ordered.mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over
    fingerprints at most ``radius`` bits apart, the document itself included.
    Null text counts as empty; texts without words share the fingerprint zero
    and link like any other. Rows with a null id take part and get the id of
    their component, null if it has none. Other columns are not read.
    """
    def compute(texts: list[str]) -> dict:
        prints = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64)
        return {"fp": pa.array(prints.view(np.int64))}

    rows = cut(with_text_columns(docs, ["doc_id"], "text", "fp long", compute))
    prints = cut(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")))
    roots = connected_components(link_fingerprints(prints, radius))
    placed = cut(prints.join(roots, prints.fp == roots.node, "left")
                 .select("fp", "first_id", "n", F.coalesce("root", "fp").alias("root")))
    components = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = placed.join(components, "root").select("fp", "n", "component_id")
    total = placed.agg(F.sum("n")).first()[0] or 0
    return join_by_hot_key(rows, groups, "fp", "n", total).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Rows of ``docs``, with all their columns: the document with the smallest id of each group.

    Rows that share an id are one document, of which one row stays. A row with a
    null id stays only if no document with an id is in its group.
    """
    # ids made from texts lie above all others
    made = F.xxhash64("text").bitwiseAND((1 << 62) - 1).bitwiseOR(1 << 62)
    packed = docs.select(F.coalesce(F.col("doc_id").cast("long"), made).alias("doc_id"), "text",
                         F.struct("*").alias("row"))
    kept = (near_duplicates(packed, shingle_words, radius).filter("doc_id = component_id")
            .select("doc_id").distinct())
    first = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.xxhash64("row.text")))
    return (packed.select("doc_id", "row").join(kept, "doc_id").withColumn("place", first)
            .filter("place = 1").select("row.*"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups among all documents."""
    return near_duplicates(read_documents(spark, data_dir))

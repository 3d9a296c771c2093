"""Benchmark passages inside documents, by SimHash windows and an exact check.

A benchmark item can stand anywhere in a document, so documents are compared by
windows as long as the item. Windows are laid wherever the document shares a
word shingle with the item, so that both line up; a window that shares none
can't be similar. Each window's SimHash is looked up in a multi-index: the
fingerprint is split into bytes, and within ``RADIUS`` bits some byte differs in
at most ``RADIUS // 8`` bits, so looking up all such bytes misses nothing. What
is found is then compared by its shingles.

Items are looked up and compared twice: with all shingles alike, which finds near
copies whatever else the benchmark holds, and with shingles of many items counting
less, which finds an item by its own words where common phrases around them differ.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from strata.llm.batches import code_points, filter_by_text, read_documents, with_text_columns

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RADIUS = 20
# Items that are held in memory at once; a larger benchmark takes several passes.
ITEMS_AT_ONCE = 50_000

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


@cache
def _symbols() -> np.ndarray:
    """A random number for each letter or digit, alike for both cases; 0 for all that separates words."""
    numbers = np.random.default_rng(11).integers(1, 1 << 63, 0x3000, np.uint64)
    table = np.zeros(0x3000, np.uint64)
    for i in range(len(table)):
        if chr(i).isalnum():
            table[i] = numbers[min(ord(chr(i).lower()[0]), 0x2FFF)]
    return table


@cache
def _powers(n: int, base: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.cumprod(np.r_[np.uint64(1), np.full(n - 1, np.uint64(base))])


def _scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ x >> np.uint64(33)


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of ``texts`` in order, and where each text's words begin.

    Words are runs of letters and digits; their case doesn't count. Characters
    beyond U+3000 are words of their own.
    """
    points, begins = code_points(texts)
    wide = points >= 0x3000
    symbols = np.where(wide, points.astype(np.uint64) * _BASE, _symbols()[np.minimum(points, 0x2FFF)])
    inside = symbols > 0
    starts = np.flatnonzero(inside & ~np.r_[False, inside[:-1] & ~wide[:-1] & ~wide[1:]])
    ends = np.flatnonzero(inside & ~np.r_[inside[1:] & ~wide[1:] & ~wide[:-1], False]) + 1
    size = 1 << max(10, int(len(points)).bit_length())
    sums = np.r_[np.uint64(0), np.cumsum(symbols * _powers(size, int(_BASE))[:len(points)])]
    words = (sums[ends] - sums[starts]) * _powers(size, int(_INVERSE))[starts]
    return _scramble(words), np.searchsorted(starts, np.r_[begins, len(points)])


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` words."""
    n = max(0, len(words) - width + 1)
    mixed = np.zeros(n, np.uint64)
    for k in range(width):
        mixed = _scramble(mixed * np.uint64(3) + words[k:k + n])
    return mixed


def simhash(hashes: np.ndarray, weights: np.ndarray) -> np.uint64:
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(weights @ bits * 2 > weights.sum(), bitorder="little").view(np.uint64)[0]


class PrintIndex:
    """Fingerprints by each of their bytes."""

    def __init__(self, prints: np.ndarray):
        self.prints = prints
        values = np.arange(256, dtype=np.uint8)
        close = np.bitwise_count(values[:, None] ^ values[None, :]) <= RADIUS // 8
        own = prints.view(np.uint8).reshape(-1, 8)
        order = [np.argsort(own[:, b], kind="stable") for b in range(8)]
        bounds = [np.searchsorted(own[order[b], b], np.arange(257)) for b in range(8)]
        self.near = [[[order[b][bounds[b][v]:bounds[b][v + 1]] for v in np.flatnonzero(close[value])]
                      for value in range(256)] for b in range(8)] if len(prints) else []

    def candidates(self, fingerprint: np.uint64) -> np.ndarray:
        """Places of all fingerprints within ``RADIUS`` bits."""
        parts = np.array([fingerprint]).view(np.uint8)
        found = np.unique(np.concatenate([x for b in range(8) for x in self.near[b][parts[b]]]))
        return found[np.bitwise_count(self.prints[found] ^ fingerprint) <= RADIUS]


class Benchmark:
    """Benchmark items with the indexes that documents are held against."""

    def __init__(self, items: list[tuple[int, str]]):
        words, begins = word_hashes([t for _, t in items])
        cut = [words[a:b] for a, b in zip(begins[:-1], begins[1:])]
        known = [(i, w) for (i, _), w in zip(items, cut) if len(w)]
        self.ids = [i for i, _ in known]
        self.sizes = np.array([len(w) for _, w in known], np.int64)
        self.widths = np.minimum(self.sizes, SHINGLE_WORDS)
        self.shingles = [shingles(w, int(k)) for (_, w), k in zip(known, self.widths)]
        # where each shingle stands: sorted by hash, with item and place
        flat = np.concatenate(self.shingles) if known else np.zeros(0, np.uint64)
        item = np.repeat(np.arange(len(known)), [len(s) for s in self.shingles])
        place = np.concatenate([np.arange(len(s)) for s in self.shingles]) if known else item
        order = np.argsort(flat, kind="stable")
        self.flat, self.item, self.place = flat[order], item[order], place[order]
        # a shingle of many items tells little about one
        self.distinct, inverse = np.unique(flat, return_inverse=True)
        # and items alike count once
        texts: dict[bytes, int] = {}
        alike = np.array([texts.setdefault(s.tobytes(), len(texts)) for s in self.shingles], np.int64)
        pairs = np.unique(np.stack([inverse, alike[item]]), axis=1) if known else np.zeros((2, 0), np.int64)
        self.weight = 1 / np.maximum(1, np.bincount(pairs[0], minlength=len(self.distinct)))
        self.seen = np.zeros(1 << 20, bool)
        self.seen[flat >> np.uint64(44)] = True
        self.plain = PrintIndex(np.array([simhash(s, np.ones(len(s))) for s in self.shingles], np.uint64))
        self.weighted = PrintIndex(np.array([simhash(s, self.weigh(s)) for s in self.shingles], np.uint64))

    def weigh(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.distinct):
            return np.ones(len(hashes))
        at = np.minimum(np.searchsorted(self.distinct, hashes), len(self.distinct) - 1)
        return np.where(self.distinct[at] == hashes, self.weight[at], 1.0)

    def candidates(self, window: np.ndarray) -> np.ndarray:
        """Items whose fingerprint, plain or weighted, is close to that of a window's shingles."""
        return np.union1d(self.plain.candidates(simhash(window, np.ones(len(window)))),
                          self.weighted.candidates(simhash(window, self.weigh(window))))

    def similarity(self, item: int, hashes: np.ndarray) -> float:
        """Jaccard similarity of an item's shingles and a window's, repeats included: plain or weighted, the greater."""
        both, inverse = np.unique(np.concatenate([self.shingles[item], hashes]), return_inverse=True)
        n = len(self.shingles[item])
        a = np.bincount(inverse[:n], minlength=len(both))
        b = np.bincount(inverse[n:], minlength=len(both))
        shared, all_of_them = np.minimum(a, b), np.maximum(a, b)
        if not shared.any():
            return 0.0
        weight = self.weigh(both)
        return float(max(shared.sum() / all_of_them.sum(), weight @ shared / (weight @ all_of_them)))

    def passages(self, texts: list[str]) -> list[dict[int, float]]:
        """For each text, the benchmark items that it holds with their greatest similarity."""
        words, begins = word_hashes(texts)
        found: list[dict[int, float]] = [{} for _ in texts]
        for width in np.unique(self.widths).tolist():
            hashes = shingles(words, width)
            at = np.flatnonzero(self.seen[hashes >> np.uint64(44)])
            first = np.searchsorted(self.flat, hashes[at], "left")
            counts = np.searchsorted(self.flat, hashes[at], "right") - first
            which = np.repeat(np.arange(len(at)), counts)
            entry = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts) + first[which]
            item, position = self.item[entry], at[which]
            owner = np.searchsorted(begins, position, "right") - 1
            # a window lies where the item would begin, inside the text
            start = np.clip(position - self.place[entry], begins[owner],
                            np.maximum(begins[owner], begins[owner + 1] - self.sizes[item]))
            fits = (self.widths[item] == width) & (position + width <= begins[owner + 1])
            for text, begin, size in np.unique(
                    np.stack([owner, start, self.sizes[item]], axis=1)[fits], axis=0).tolist():
                end = min(begin + size, int(begins[text + 1])) - width + 1
                window = hashes[begin:end]
                for k in self.candidates(window).tolist():
                    if self.widths[k] == width and (alike := self.similarity(k, window)) >= SIMILARITY:
                        name = self.ids[k]
                        found[text][name] = max(alike, found[text].get(name, 0.0))
        return found


def benchmark_blocks(items: DataFrame) -> list[Benchmark]:
    """The items with text, in blocks of about ``ITEMS_AT_ONCE``; each block is held against all documents."""
    items = items.select("item_id", "text").filter(F.col("text").isNotNull())
    blocks = -(-items.count() // ITEMS_AT_ONCE)
    held = lambda rows: Benchmark([(r.item_id, r.text) for r in sorted(rows, key=_by_text)])
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, blocks)))
    return [held(items.filter(block == b).collect()) for b in range(blocks)]


def _by_text(row: Row) -> tuple[str, int]:
    return row.text, -1 if row.item_id is None else row.item_id


def find_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id`` and ``similarity`` of every benchmark item that a document holds.

    A document holds an item if a window of the item's length has a similarity of
    ``SIMILARITY`` or more over shingles of five words (of all words, for shorter
    items), counted plainly or with shingles of many items weighing less. Documents without one give no row; null or empty
    texts and items hold nothing. Other columns are not read.
    """
    found = None
    for benchmark in benchmark_blocks(items):
        def compute(texts: list[str], benchmark: Benchmark = benchmark) -> dict:
            made = [[{"item_id": i, "similarity": s} for i, s in sorted(
                x.items(), key=lambda p: (p[0] is None, p[0]))] for x in benchmark.passages(texts)]
            return {"found": pa.array(made, pa.list_(pa.struct([("item_id", pa.int64()),
                                                                ("similarity", pa.float64())])))}

        part = with_text_columns(docs, ["doc_id"], "text",
                                 "found array<struct<item_id: long, similarity: double>>", compute)
        found = part if found is None else found.unionByName(part)
    if found is None:
        return docs.select("doc_id", F.lit(0).cast("long").alias("item_id"),
                           F.lit(0.0).alias("similarity")).filter(F.lit(False))
    return found.select("doc_id", F.explode("found").alias("f")).select("doc_id", "f.item_id", "f.similarity")


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Rows of ``docs``, with all their columns, that hold no benchmark item."""
    for benchmark in benchmark_blocks(items):
        docs = filter_by_text(docs, "text", lambda texts, benchmark=benchmark: np.array(
            [not x for x in benchmark.passages(texts)], bool))
    return docs


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of the ``benchmark`` table inside all documents."""
    return find_passages(read_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))

"""How text filters act together: what each removes, in every order of applying them.

A document's measures come from one pass of a finite-state transducer over its
UTF-8 bytes. A table gives, for the state (between words, or inside one) and the
next byte, what the byte is: the start or the end of a word, a code point, a
capital, a symbol. The words found go into a hash table, where a word counts as
known only after its bytes were compared with those in its slot.

The filters that a text fails make up its pattern. Patterns are counted per
source, and from those counts follow the results of all orders of the filters.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.batches import cut, read_documents, with_text_columns

FILTERS = "ABCDE"
LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITAL_PERCENT = 2
SYMBOLS = b"#$%&*|"

# What a byte is, as bits of the transducer's output.
WORD_START, WORD_END, CODE_POINT, CAPITAL, SYMBOL = 1, 2, 4, 8, 16
_BETWEEN, _INSIDE = 0, 256  # states, as offsets into the table


def _outputs() -> np.ndarray:
    """Output bits for each state and byte; the byte alone sets the next state."""
    byte = np.arange(256)
    space = np.isin(byte, list(b" \t\n\v\f\r"))
    what = np.where(byte & 0xC0 != 0x80, CODE_POINT, 0)
    what |= np.where((byte >= ord("A")) & (byte <= ord("Z")), CAPITAL, 0)
    what |= np.where(np.isin(byte, list(SYMBOLS)), SYMBOL, 0)
    return np.concatenate([what | np.where(space, 0, WORD_START), what | np.where(space, WORD_END, 0)]
                          ).astype(np.uint8)


_OUTPUT = _outputs()
_NEXT_STATE = np.where(np.isin(np.arange(256), list(b" \t\n\v\f\r")), _BETWEEN, _INSIDE).astype(np.uint16)


def _same_bytes(data: np.ndarray, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Whether the ``length`` bytes from each place in ``a`` equal those from ``b``."""
    same, left = np.ones(len(a), bool), np.arange(len(a))
    for i in range(int(length.max(initial=0))):
        left = left[length[left] > i]
        equal = data[a[left] + i] == data[b[left] + i]
        same[left[~equal]] = False
        left = left[equal]
        if not len(left):
            break
    return same


def distinct_words(data: np.ndarray, start: np.ndarray, end: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Marks the words (byte spans) that are the first of their kind put into the hash table of ``text``.

    All texts share one table of open slots. Every word tries its slot: one that
    finds it free takes it, one that finds its own bytes and text there is a
    repetition, and the others go on to the next slot.
    """
    length = end - start
    # a word's hash is the difference of two running sums over its bytes, brought to a common power
    powers = np.cumprod(np.full(len(data) + 1, 0x9E3779B97F4A7C15, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * powers[1:])])
    mixed = (sums[end] - sums[start]) * powers[len(data) - start] ^ text.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    size = 1 << max(4, int(2 * len(start)).bit_length())
    slot = ((mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(32)).astype(np.int64) % size
    table, first, left = np.full(size, -1), np.zeros(len(start), bool), np.arange(len(start))
    while len(left):
        free = left[table[slot[left]] < 0]
        table[slot[free]] = free
        held = table[slot[left]]
        first[left[held == left]] = True
        same = (text[held] == text[left]) & (length[held] == length[left])
        same[same] = _same_bytes(data, start[held[same]], start[left[same]], length[left[same]])
        left = left[~same]
        slot[left] = (slot[left] + 1) % size
    return first


def measures(texts: list[str]) -> dict[str, np.ndarray]:
    """Words, distinct words, code points, capitals and symbols of each text."""
    coded = [t.encode("utf-8", "surrogatepass") + b"\n" for t in texts]  # ends a word, and is no word itself
    data = np.frombuffer(b"".join(coded), np.uint8)
    lengths = np.fromiter(map(len, coded), np.int64, len(coded))
    begins = np.cumsum(lengths) - lengths
    state = np.concatenate([[_BETWEEN], _NEXT_STATE[data[:-1]]]).astype(np.uint16)
    output = _OUTPUT[state + data]
    start, end = np.flatnonzero(output & WORD_START), np.flatnonzero(output & WORD_END)
    text = np.searchsorted(begins, start, side="right") - 1
    count = lambda bit: np.add.reduceat((output & bit > 0).astype(np.int64), begins)
    return {
        "words": np.bincount(text, minlength=len(texts)),
        "distinct_words": np.bincount(text[distinct_words(data, start, end, text)], minlength=len(texts)),
        "code_points": count(CODE_POINT) - 1,
        "capitals": count(CAPITAL),
        "symbols": count(SYMBOL),
    }


def text_failures(texts: list[str]) -> dict[str, np.ndarray]:
    """The filters on a text by itself (A to D) that each text fails, as bits."""
    if not texts:
        return {"failed": np.zeros(0, np.int32)}
    m = measures(texts)
    failed = (m["words"] < LEAST_WORDS) * 1
    failed |= (100 * m["distinct_words"] < LEAST_DISTINCT_PERCENT * m["words"]) * 2
    failed |= (100 * m["capitals"] > MOST_CAPITAL_PERCENT * m["code_points"]) * 4
    failed |= (m["symbols"] > 0) * 8
    return {"failed": failed.astype(np.int32)}


def failure_patterns(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part``, ``failed`` (bits of the filters failed), and how many documents, good and toxic ones.

    Documents with the same text are first counted by id and source, so that a
    text with very many copies is a few rows by the time its smallest id is sought.
    """
    last = (1 << 63) - 1  # stands for a null id, which is smaller than no other
    docs = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"),
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"), "text")
    checked = with_text_columns(docs, ["doc_id", "part", "digest"], "text", "failed int", text_failures)
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    copies = cut(checked.join(marks, "doc_id", "left")
              .groupBy("digest", F.coalesce("doc_id", F.lit(last)).alias("id"), "part", "failed",
                       F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic"))
              .agg(F.count("*").alias("n"))
              .groupBy("digest", "part", "failed", "good", "toxic")
              .agg(F.sum("n").alias("n"), F.min("id").alias("id"), F.min_by("n", "id").alias("n_first")))
    first = copies.groupBy("digest").agg(F.min("id").alias("first"))
    stays = F.when(F.col("id") == F.col("first"), F.col("n_first")).otherwise(0)
    split = copies.join(first, "digest").select("part", "good", "toxic", F.explode(F.array(
        F.struct("failed", stays.alias("n")),
        F.struct((F.col("failed") + 16).alias("failed"), (F.col("n") - stays).alias("n")))).alias("s"))
    return split.groupBy("part", "s.failed").agg(
        F.sum("s.n").alias("n"), F.sum(F.col("s.n") * F.col("good")).alias("good"),
        F.sum(F.col("s.n") * F.col("toxic")).alias("toxic"))


COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def all_orders(counts: np.ndarray) -> pd.DataFrame:
    """Every order and step for one part; ``counts`` has documents, good and toxic ones per pattern."""
    fails = (np.arange(32)[:, None] >> np.arange(5) & 1).astype(bool)
    n, good, toxic = counts.T
    removed_by, rows = dict.fromkeys(range(5), 0), []
    for order in permutations(range(5)):
        left = np.ones(32, bool)
        for step, number in enumerate(order, 1):
            hit = left & fails[:, number]
            redundant = n[fails[:, number] & ~left].sum()
            left = left & ~hit
            removed_by[number] += n[hit].sum()
            rows.append(("".join(FILTERS[i] for i in order), step, n[left].sum(), n[hit].sum(), redundant,
                         n[1 << number], good[hit].sum(), toxic[hit].sum(), number))
    out = pd.DataFrame(rows, columns=["filter_order", "step", *COUNTS])
    return out.assign(shapley=out["shapley"].map(removed_by))


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each step of each order of the five filters removes, per source.

    A document fails A with few words, B if words repeat much, C with many
    capitals, D with any of ``SYMBOLS``, and E if a smaller ``doc_id`` has the
    same text. One row per ``part`` (the source; null is the empty string),
    ``filter_order`` and ``step``: documents ``kept`` after it, ``removed`` by it,
    ``redundant`` (they fail it too, but were gone), ``unique_fails`` (they fail
    nothing else), labelled ones lost, and ``shapley``, the documents that the
    filter removes over all orders. Null text is empty; no documents, no rows.
    Rows that share an id and a text don't count as copies of each other.
    """
    patterns = failure_patterns(docs, labels).groupBy("part").agg(
        F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("cells"))

    def report(batches):
        for batch in batches:
            for part, cells in zip(batch["part"], batch["cells"]):
                counts = np.zeros((32, 3), np.int64)
                for cell in cells:
                    counts[cell["failed"]] = cell["n"], cell["good"], cell["toxic"]
                yield all_orders(counts).assign(part=part)[["part", "filter_order", "step", *COUNTS]]

    return patterns.mapInPandas(report, "part string, filter_order string, step int, "
                                + ", ".join(f"{c} long" for c in COUNTS))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all documents with their labels."""
    return audit(read_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))

"""Mixing sources to target sizes by entropy balancing.

Every document gets a rate, the expected number of copies of it in the mix,
between 0 and ``MOST_COPIES``. Of all rates that bring each source to its target
number of words, the ones closest in entropy to the documents' own starting
rates are wanted. Their dual is a smooth convex problem with one multiplier per
source: a rate is its starting rate tilted exponentially by the multiplier, as a
logistic share of the most copies allowed. Newton steps over distributed sums
solve it, and the rates are then rounded to whole copies.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.batches import cut, read_documents

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MOST_COPIES = 2
NEWTON_STEPS = 60
TOLERANCE = 1e-5
# Documents that are rounded together; a larger source is split at random into such parts.
ROUND_TOGETHER = 20_000


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    words = F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\x20\x09-\x0D]+", "w")
    return F.length(F.regexp_replace(words, r"[\x20\x09-\x0D]+", "")).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = TOTAL_SHARE,
                   most: float = MOST_COPIES) -> DataFrame:
    """Adds ``target`` to a table of sources (``source``, ``source_size``).

    Sources in order of their names, null last, take the weights in turn and
    share ``share`` of the total size. A source can take ``most`` times its own
    size; what exceeds that is shared among the others by weight until none is
    above. In order of size per weight, the sources that stop there come first,
    so the level of the rest follows from running sums.
    """
    weight = F.array(*[F.lit(float(w)) for w in weights])
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sizes = sizes.withColumn("weight", F.element_at(weight, (place % len(weights) + 1).cast("int")))
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    full = F.col("source_size") * float(most)
    left = (F.sum("source_size").over(everything) * float(share)
            - F.coalesce(F.sum(full).over(before), F.lit(0.0)))
    heavier = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = sizes.withColumn("level", left / heavier).withColumn(
        "open", F.col("level") * F.col("weight") < full)
    # the first source that does not stop sets the level for itself and all after it
    final = F.min(F.when(F.col("open"), F.struct(F.col("source_size") / F.col("weight"), "level"))).over(everything)
    return level.withColumn("final", final["level"]).select(
        "source", "source_size",
        F.least(full, F.coalesce(F.col("final") * F.col("weight"), full)).alias("target"))


def _rate(start: Column, multiplier: Column, most: float) -> Column:
    """Copies for a starting rate, tilted by the multiplier and bounded by ``most``."""
    odds = start / (F.lit(float(most)) - start) * F.exp(multiplier)
    return F.lit(float(most)) * odds / (F.lit(1.0) + odds)


def balance(cells: DataFrame, targets: DataFrame, most: float = MOST_COPIES) -> DataFrame:
    """``source`` and ``multiplier`` that bring every source to its target.

    ``cells`` holds the words (``words``) of each source at each starting rate
    (``start``), which is all that the sums of a Newton step need. The first
    multiplier is the one that would be right if all documents of the source
    started from their mean rate. Steps are kept within 2, so that none leads
    far off where the sums hardly change.
    """
    cells = cut(cells.join(targets.select("source", "target"), cells.source.eqNullSafe(targets.source))
                .select(cells.source, "start", "words", "target"))
    log_odds = lambda rate: F.log(rate / (F.lit(float(most)) - rate))
    inside = lambda rate: F.greatest(F.lit(1e-6), F.least(F.lit(most - 1e-6), rate))
    words = F.greatest(F.sum("words"), F.lit(1))
    state = cut(cells.groupBy("source", "target").agg(
        (log_odds(inside(F.col("target") / words))
         - log_odds(inside(F.sum(F.col("words") * F.col("start")) / words))).alias("multiplier")))
    for _ in range(NEWTON_STEPS):
        joined = cells.alias("c").join(state.alias("s"), F.expr("c.source <=> s.source"))
        rate = _rate(F.col("c.start"), F.col("s.multiplier"), most)
        sums = joined.groupBy("c.source", "c.target", "s.multiplier").agg(
            F.sum(F.col("words") * rate).alias("reached"),
            F.sum(F.col("words") * rate * (1 - rate / float(most))).alias("slope"),
            F.sum("words").alias("words"))
        miss = F.col("target") - F.col("reached")
        step = F.greatest(F.lit(-2.0), F.least(F.lit(2.0), miss / F.greatest("slope", F.lit(1e-12))))
        off = F.abs(miss) / F.greatest("words", F.lit(1.0))
        state = cut(sums.select("source", "target", off.alias("off"), F.when(
            off > TOLERANCE, F.col("multiplier") + step).otherwise(F.col("multiplier")).alias("multiplier")))
        if (state.agg(F.max("off")).first()[0] or 0) <= TOLERANCE:
            return state.select("source", "multiplier")
    raise RuntimeError(f"the mix is not balanced after {NEWTON_STEPS} steps; are the starting rates too extreme?")


def _round_copies(rows: pd.DataFrame, most: int) -> pd.DataFrame:
    """Whole copies whose words add up to the rates' words, off by less than the smallest document."""
    rows = rows.sort_values(["size", "doc_id", "text_hash"], ascending=[False, True, True], kind="stable")
    copies, owed = [], 0.0
    for size, rate in zip(rows["size"].tolist(), rows["rate"].tolist()):
        owed += size * rate
        taken = min(most, max(0, round(owed / size))) if size else round(rate)
        owed -= taken * size
        copies.append(taken)
    return rows.assign(copies=copies)


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = TOTAL_SHARE,
        most: int = MOST_COPIES, start: Column | None = None) -> DataFrame:
    """How many copies of every document the mix takes.

    Returns ``doc_id``, ``text_hash``, ``source``, ``size`` (words),
    ``source_size``, ``target``, ``copies`` and ``taken`` (copies x size), one
    row per row of ``docs``. ``start`` is a starting rate between 0 and ``most``,
    1 unless given. Null text has no words, and a null source is a source of its
    own. The same input always gives the same mix; rows that repeat an id and a
    text are interchangeable.
    """
    begin = F.least(F.lit(most - 1e-6), F.greatest(F.lit(1e-6), (F.lit(1.0) if start is None else start)))
    rows = cut(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "source",
                           word_count(F.col("text")).alias("size"), begin.cast("double").alias("start")))
    cells = cut(rows.groupBy("source", "start").agg(F.sum("size").alias("words"), F.count("*").alias("n")))
    sizes = cells.groupBy("source").agg(F.sum("words").alias("source_size"), F.sum("n").alias("n"))
    targets = cut(source_targets(sizes, weights, share, most))
    solved = balance(cells, targets, most)
    per_source = cut(targets.alias("t").join(solved.alias("m"), F.expr("t.source <=> m.source"))
                     .join(sizes.alias("z"), F.expr("t.source <=> z.source"))
                     .select("t.source", "t.source_size", "t.target", "m.multiplier", "z.n"))
    part = F.pmod(F.xxhash64("doc_id", "text_hash"), F.ceil(F.col("n") / ROUND_TOGETHER))
    rated = rows.alias("r").join(per_source.alias("p"), F.expr("r.source <=> p.source")).select(
        "r.doc_id", "r.text_hash", "r.source", "r.size", "p.source_size", "p.target",
        _rate(F.col("r.start"), F.col("p.multiplier"), most).alias("rate"), part.alias("part"))

    def rounded(rows: pd.DataFrame) -> pd.DataFrame:
        return _round_copies(rows, most)[["doc_id", "text_hash", "source", "size", "source_size", "target", "copies"]]

    types = {f.name: f.dataType.simpleString() for f in rated.schema}
    schema = ", ".join(f"{c} {types[c]}" for c in ["doc_id", "text_hash", "source", "size", "source_size", "target"])
    return (rated.groupBy("source", "part").applyInPandas(rounded, schema + ", copies long")
            .withColumn("taken", F.col("copies") * F.col("size")))


def take_copies(docs: DataFrame, **how: object) -> DataFrame:
    """Rows of ``docs``, with all their columns, each as often as ``mix`` takes it."""
    same = Window.partitionBy("doc_id", "text_hash")
    copies = mix(docs, **how).filter("copies > 0").select("doc_id", "text_hash", "copies", F.row_number().over(
        same.orderBy(F.desc("copies"))).alias("place")).alias("c")
    packed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row"))
    rows = packed.withColumn("place", F.row_number().over(same.orderBy(F.xxhash64("row.source")))).alias("r")
    return (rows.join(copies, F.expr("r.doc_id <=> c.doc_id and r.text_hash = c.text_hash and r.place = c.place"))
            .select("r.row", F.explode(F.sequence(F.lit(1), F.col("c.copies").cast("int")))).select("row.*"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents over their sources."""
    return mix(read_documents(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")

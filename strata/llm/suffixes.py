"""Passages that occur more than once in a corpus, removed byte by byte with a sorted suffix array.

A string of ``LENGTH`` bytes that starts at two places is repeated, and all its
bytes go. Places are brought next to each other by sorting suffixes, on samples:

* Sampled suffixes begin at cuts, which the bytes before them decide, so that equal
  strings are cut alike. The string from cut to cut is a symbol. Triples of symbols
  are sorted and named by their rank, triples of those names get new names, and so
  on until a name stands for about ``LENGTH`` bytes.
* Every other suffix is merged in by its bytes up to a cut and that cut's name.
* Suffixes that begin with the same ``LENGTH`` bytes now are neighbours.

Only text that can matter is sorted. Each string holds an anchor, the least hash
among its first places. Strings with the same anchor at about the same distance
share a gram, and where no gram occurs twice, nothing is repeated. Strings around
one anchor that are equal as a whole are known to be repeated, and one copy of them
stands for all in the sort. What is left is looked at again with closer distances,
so that the sort gets the places around the ends of repeated passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.batches import chunks, read_documents
from strata.session import freeing_shuffles, run_dir

LENGTH = 200
ANCHOR_AMONG = 128  # places at the start of a string that its anchor is chosen from
WIDTHS = (ANCHOR_AMONG, 16)  # distances to the anchor taken together, at the first look and the next
ROWS_TOGETHER = 100_000  # handed over at once
CUT_BYTES = 8       # bytes that decide on a cut after them; about every eighth place is one
LONGEST_SYMBOL = 32  # without a cut for so long, every place is one
SETTLED = CUT_BYTES + LONGEST_SYMBOL  # from here on, equal strings are cut alike
TAIL = LENGTH + LONGEST_SYMBOL + 1
TRIPLINGS = 3  # 27 symbols of about eight bytes

_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))


def _eights(data: np.ndarray) -> np.ndarray:
    """A hash of the eight bytes from each place on."""
    x = np.ndarray(max(0, len(data) - 7), "<u8", data, 0, (1,)) * _ODD
    return (x ^ x >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)


def _joined(texts: list[bytes]) -> tuple[bytes, np.ndarray]:
    """``texts`` end to end, and where each of them begins; last comes where all end."""
    return b"".join(texts), np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)


def _first_places(begins: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first ``places`` places of each of the joined texts, and the number of the text that each is in."""
    places = np.maximum(places, 0)
    text = np.repeat(np.arange(len(places)), places)
    return np.arange(len(text)) + (begins[:-1] - np.cumsum(places) + places)[text], text


def anchored_ranges(data: bytes, begins: np.ndarray, places: np.ndarray,
                    width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ranges of places (text, first, last) whose strings share a gram, and where that begins.

    They have the same anchor, and their distances to it, divided by ``width``, are the same whole number.
    ``data`` holds texts that begin at ``begins``; of each, the first ``places`` places count.
    """
    place, text = _first_places(begins, places)
    if not len(place):
        return (np.zeros(0, np.int64),) * 4
    hashes = _eights(np.frombuffer(data, np.uint8))
    least = hashes & ~np.uint64(0xFFFFFFFF) | np.arange(len(hashes), dtype=np.uint64)
    reach = 1
    while reach < ANCHOR_AMONG:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    anchor = (least[place] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    gram = anchor - (anchor - place) // width * width
    new = np.flatnonzero((gram[1:] != gram[:-1]) | (anchor[1:] != anchor[:-1])) + 1
    first, last = np.concatenate([[0], new]), np.concatenate([new - 1, [len(place) - 1]])
    return text[first], place[first], place[last], gram[first]


def _longs(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False).astype(np.int64)


def _together(parts: Iterator[list], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Columns made text by text, as few record batches; the first column's length counts."""
    held, rows = [], 0

    def joined() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(
            np.concatenate(c) if isinstance(c[0], np.ndarray) else list(chain.from_iterable(c))) for c in zip(*held)], names=names)

    for columns in parts:
        if len(columns[0]):
            held.append(columns)
            rows += len(columns[0])
        if rows >= ROWS_TOGETHER:
            yield joined()
            held, rows = [], 0
    if held:
        yield joined()


def _anchors(docs: DataFrame, width: int, whole: bool) -> DataFrame:
    """The gram of each range; if ``whole``, also where its strings are and a digest of all their bytes."""
    fields = ["gram", "id", "text_hash", "first", "last", "region"] if whole else ["gram"]
    size = LENGTH - width + 1

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            ids, hashes, places = (_longs(batch.column(i)) for i in (0, 1, 3))
            for a, b, texts in chunks(batch.column(2)):
                data, begins = _joined(texts)
                text, first, last, begin = anchored_ranges(data, begins, places[a:b], width)
                view = memoryview(data)
                gram = np.array([xxhash.xxh3_64_intdigest(view[p:p + size]) for p in begin.tolist()], np.uint64)
                columns = [gram.view(np.int64)]
                if whole:
                    columns += [ids[a:b][text], hashes[a:b][text], first - begins[text], last - begins[text], [
                        xxhash.xxh3_128_digest(view[p:q + LENGTH]) for p, q in zip(first.tolist(), last.tolist())]]
                yield columns

    types = "gram long, id long, text_hash long, first long, last long, region binary" if whole else "gram long"
    return docs.select("id", "text_hash", "text", "places").mapInArrow(lambda batches: _together(ranges(batches), fields), types)


def cuts(data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places that begin a symbol, from ``SETTLED`` on in each of the joined texts, and the text that each is in."""
    place, text = _first_places(begins, np.diff(begins))
    inside = place - begins[text]
    natural = np.zeros(len(data), bool)
    natural[CUT_BYTES:] = _eights(data)[:-1] >> np.uint64(61) == 0
    natural &= inside >= CUT_BYTES
    apart = place + text * LONGEST_SYMBOL  # so that no text is near the last cut of the one before
    since = apart - np.maximum.accumulate(np.where(natural, apart, -LONGEST_SYMBOL))
    found = np.flatnonzero((natural | (since >= LONGEST_SYMBOL)) & (inside >= SETTLED))
    return found, text[found]


def _stored(rows: DataFrame) -> DataFrame:
    """``rows`` written as a compressed table to the shared folder, where checkpoints are not compressed."""
    spark, folder = rows.sparkSession, run_dir(rows.sparkSession, "suffixes")
    with freeing_shuffles(spark):
        rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def _passages(docs: DataFrame, regions: DataFrame) -> DataFrame:
    """The text around ``regions``: ``id``, ``text_hash``, ``begin``, ``places`` that strings start at, and ``body``."""
    grouped = regions.groupBy("id", "text_hash").agg(F.array_sort(F.collect_set(F.struct("first", "last"))).alias("r"))
    texts = docs.join(grouped, ["id", "text_hash"]).select("id", "text_hash", "text", "r")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text_hash, text, ranges in zip(*(c.to_pylist() for c in batch.columns)):
                joined: list[list[int]] = []
                for r in ranges:
                    if joined and r["first"] == joined[-1][1] + 1:
                        joined[-1][1] = r["last"]
                    else:
                        joined.append([r["first"], r["last"]])
                rows += [(doc, text_hash, first, last - first + 1, text[first:last + TAIL]) for first, last in joined]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 5, [pa.int64()] * 4 + [pa.binary()])],
                names=["id", "text_hash", "begin", "places", "body"])

    # repeated rows give the same passages
    return texts.mapInArrow(run, "id long, text_hash long, begin long, places long, body binary").dropDuplicates(
        ["id", "text_hash", "begin"])


def _symbols(passages: DataFrame) -> DataFrame:
    """``passage``, ``i`` and ``triple``: the bytes from each cut to the next, with the two symbols after them.

    ``used`` tells if a place's bytes end at that cut.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passages, places = _longs(batch.column(0)), _longs(batch.column(1))
            for a, b, bodies in chunks(batch.column(2)):
                data, begins = _joined(bodies)
                at, text = cuts(np.frombuffer(data, np.uint8), begins)
                number, end = np.arange(len(at)), begins[text + 1]
                end[:-1] = np.minimum(end[:-1], at[1:])
                symbols = pa.array([data[p:q] for p, q in zip(at.tolist(), end.tolist())], pa.binary())
                following = np.searchsorted(text, text, "right")  # the first symbol of the next passage
                after = [symbols.take(pa.array(number + n, mask=number + n >= following)) for n in (1, 2)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(passages[a:b][text]), pa.array((number - np.searchsorted(text, text)).astype(np.int32)),
                     pa.array(at - begins[text] < places[a:b][text] + SETTLED + LONGEST_SYMBOL),
                     pa.StructArray.from_arrays([symbols, *after], names=["name", "second", "third"])],
                    names=["passage", "i", "used", "triple"])

    return passages.select("passage", "places", "body").mapInArrow(
        run, "passage long, i int, used boolean, triple struct<name: binary, second: binary, third: binary>")


def suffix_names(triples: DataFrame, triplings: int = TRIPLINGS) -> DataFrame:
    """``passage``, ``i`` and ``name``: the order of the suffixes that begin at each ``used`` symbol.

    ``triples`` has the same columns, but in place of names each symbol with the two after it.
    Suffixes are told apart by their first 3 to the power of ``triplings`` symbols.
    """
    order = Window.partitionBy("passage").orderBy("i")
    for n in range(triplings):
        step = 3 ** n
        # beyond the end of a passage stands null, which sorts before all names
        if n:
            triples = symbols.select("passage", "i", "used", F.struct(
                "name", F.lead("name", step).over(order).alias("second"),
                F.lead("name", 2 * step).over(order).alias("third")).alias("triple"))
        triples = _stored(triples if n < triplings - 1 else triples.filter("used"))
        # numbers within ranges of the sorted triples keep their order, with gaps between the ranges
        named = triples.select("triple").distinct().repartitionByRange("triple").sortWithinPartitions(
            "triple").withColumn("name", F.monotonically_increasing_id())
        digest = [F.xxhash64("triple").alias("d"), F.hash("triple").alias("e")]  # joined by these, texts stay where they are
        symbols = triples.select("passage", "i", "used", *digest).join(
            named.select("name", *digest), ["d", "e"]).select("passage", "i", "used", "name")
    return symbols


def _suffixes(named: DataFrame) -> DataFrame:
    """One row for each place in ``named`` passages: its bytes up to a cut, the cut's name, and its whole string."""
    def places_of(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            passages, places = _longs(batch.column(0)), _longs(batch.column(1))
            for a, b, bodies in chunks(batch.column(2)):
                data, begins = _joined(bodies)
                data = np.frombuffer(data, np.uint8)
                start, text = _first_places(begins, places[a:b])
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(
                    (data + np.uint64(1)) * np.cumprod(np.full(len(data), _ODD)))])
                back = np.cumprod(np.full(len(data), _INVERSE))[start]
                hashed = lambda end: (sums[end] - sums[start]) * back  # the same wherever the bytes stand
                at, cut_in = cuts(data, begins)
                following = np.searchsorted(at, start + SETTLED)
                left = hashed(at[following]) ^ (at[following] - start).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
                lists = batch.column(3).slice(a, b - a)
                sizes = _longs(pc.list_value_length(lists))
                # names are those of each passage's first cuts
                shift = np.cumsum(sizes) - sizes - np.searchsorted(cut_in, np.arange(b - a))
                yield [left.view(np.int64), _longs(lists.flatten())[following + shift[text]], hashed(start + LENGTH).view(np.int64),
                       passages[a:b][text], start - begins[text]]

    return named.mapInArrow(lambda batches: _together(places_of(batches), ["before", "name", "string", "passage", "place"]),
                            "before long, name long, string long, passage long, place long")


def _equal_neighbours(suffixes: DataFrame) -> DataFrame:
    """``passage`` and ``place`` of suffixes that begin with the same string as a neighbour in order.

    The order is dealt over tasks by ranges. Each task also reports its first and
    last suffix, and these few are compared once more across tasks.
    """
    def compare(rows: pa.Table, first: bool, last: bool) -> Iterator[pa.RecordBatch]:
        string = rows["string"].to_numpy()
        same = string[1:] == string[:-1]
        found = np.concatenate([same, [False]]) | np.concatenate([[False], same])
        edge = np.zeros(len(string), bool)
        edge[0], edge[-1] = first, last
        marked = rows.append_column("found", pa.array(found)).append_column("edge", pa.array(edge))
        yield from marked.filter(pa.array(found | edge)).to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None  # the last suffix so far
        for batch in batches:
            if batch.num_rows:
                rows = pa.Table.from_batches([before, batch] if before else [batch])
                yield from compare(rows, before is None, False)
                before = batch.slice(batch.num_rows - 1)
        if before:
            yield from compare(pa.Table.from_batches([before]), False, True)

    order = ["before", "name", "string"]
    compared = _stored(suffixes.repartitionByRange("before", "name").sortWithinPartitions(*order).mapInArrow(
        run, "before long, name long, string long, passage long, place long, found boolean, edge boolean"))
    all_edges = Window.orderBy(*order)  # two for each task
    same = lambda other: F.coalesce(F.col("string") == other, F.lit(False))
    edges = compared.filter("edge").dropDuplicates(["passage", "place"]).withColumn(
        "found", same(F.lag("string").over(all_edges)) | same(F.lead("string").over(all_edges)))
    return compared.unionByName(edges).filter("found").select("passage", "place").distinct()


def _by_sorted_suffixes(passages: DataFrame) -> DataFrame:
    """``passage``, ``first`` and ``last`` of the runs of repeated strings in ``passages``."""
    names = suffix_names(_symbols(passages)).groupBy("passage").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("i", "name"))), lambda s: s["name"]).alias("names"))
    named = passages.join(names, "passage").select("passage", "places", "body", "names")
    found = _equal_neighbours(_stored(_suffixes(named)))
    run = F.col("place") - F.row_number().over(Window.partitionBy("passage").orderBy("place"))
    return found.withColumn("run", run).groupBy("passage", "run").agg(
        F.min("place").alias("first"), F.max("place").alias("last")).drop("run")


def repeated_strings(docs: DataFrame, widths: tuple[int, ...] = WIDTHS) -> DataFrame:
    """Where strings start that occur again anywhere: ``id``, ``text_hash``, ``first`` and ``last`` of each run.

    ``docs`` has ``id``, ``text_hash``, ``text`` as bytes, and ``places``, the number of
    strings that count, from the first on.
    """
    grams = _stored(_anchors(docs, widths[0], whole=False).groupBy("gram").count().filter("count > 1"))
    anchors = _stored(_anchors(docs, widths[0], whole=True).join(grams, "gram", "left_semi"))
    place = ["id", "text_hash", "first", "last"]  # of any one of the copies: first() takes all four from the same row
    regions = _stored(anchors.groupBy("gram", "region").agg(F.count("*").alias("n"), *[F.first(c).alias(c) for c in place]))
    whole = anchors.join(regions.filter("n > 1").select("gram", "region"), ["gram", "region"], "left_semi")
    several = regions.groupBy("gram").agg(F.count("*").alias("kinds")).filter("kinds > 1")
    passages = _stored(_passages(docs, regions.join(several, "gram", "left_semi").select(*place)).withColumn(
        "passage", F.monotonically_increasing_id()))
    if widths[1:]:
        again = passages.select(F.col("passage").alias("id"), F.lit(0).cast("long").alias("text_hash"),
                                F.col("body").alias("text"), "places")
        found = repeated_strings(again, widths[1:]).select(F.col("id").alias("passage"), "first", "last")
    else:
        found = _by_sorted_suffixes(passages)
    partly = passages.select("passage", "id", "text_hash", "begin").join(found, "passage").select(
        "id", "text_hash", (F.col("begin") + F.col("first")).alias("first"), (F.col("begin") + F.col("last")).alias("last"))
    return whole.select("id", "text_hash", "first", "last").unionByName(partly)


def _without(text: bytes, runs: list[dict] | None) -> tuple[int, int, bytes]:
    """Bytes and stretches removed from a text, and what is left."""
    kept, end, removed, spans = [], 0, 0, 0
    for run in runs or ():
        first, last = run["first"], run["last"] + LENGTH
        if first > end or not spans:
            kept.append(text[end:first])
            spans += 1
        removed += max(0, last - max(first, end))
        end = max(end, last)
    return removed, spans, b"".join([*kept, text[end:]])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes of every row of ``docs``.

    Goes: every byte of a string of ``LENGTH`` bytes that starts anywhere else too,
    in the same text or another; the first copy goes like the others. Repeated rows
    are copies of each other. Null text is empty, and short texts are never changed.
    Kept bytes may begin or end inside a character. Other columns are not read.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", F.coalesce("doc_id", F.lit(-1)).alias("id"), F.xxhash64(text).alias("text_hash"),
                       text.cast("binary").alias("text"))
    places = (F.octet_length("text") - (LENGTH - 1)).cast("long").alias("places")
    runs = _stored(repeated_strings(docs.select("id", "text_hash", "text", places)).groupBy("id", "text_hash").agg(
        F.array_sort(F.collect_set(F.struct("first", "last"))).alias("runs")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, texts in chunks(batch.column(1)):
                removed, spans, kept = zip(*map(_without, texts, batch.column(2).slice(a, b - a).to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), *(pa.array(n, pa.int64()) for n in (list(map(len, texts)), removed, spans)),
                     pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return docs.join(runs, ["id", "text_hash"], "left").select("doc_id", "text", "runs").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte counts of all documents, with a digest of the bytes that stay."""
    return remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

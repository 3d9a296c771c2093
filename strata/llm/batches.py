"""Shared helpers: running a Python function over text columns in bounded batches,
and joining rows to a per-key table when a few keys hold many of the rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import shared_dir

# Characters of text worked on at once in a task; bounds the arrays made from them.
CHUNK_CHARS = 300_000
# No more keys than this can be "hot", whatever the data (see join_by_hot_key).
MOST_HOT_KEYS = 100_000
LEAST_HOT_ROWS = 1_000


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def chunks(column: pa.Array, most: int = CHUNK_CHARS) -> Iterator[tuple[int, int, list[str]]]:
    """Row ranges of a text column of about ``most`` bytes each, with their texts; null is empty.

    A longer text has a range of its own. Only one range at a time is turned into Python strings.
    """
    sizes = pc.fill_null(pc.binary_length(column), 0).to_pylist()
    texts = lambda a, b: ["" if t is None else t for t in column.slice(a, b - a).to_pylist()]
    begin, held = 0, 0
    for i, size in enumerate(sizes):
        if held and held + size > most:
            yield begin, i, texts(begin, i)
            begin, held = i, 0
        held += size
    if begin < len(sizes):
        yield begin, len(sizes), texts(begin, len(sizes))


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All characters of ``texts`` as numbers, a newline after each text, and where each begins."""
    joined = "\n".join(texts) + "\n"
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    return points, np.concatenate([[0], np.cumsum(lengths)[:-1]]).astype(np.int64)


def with_text_columns(docs: DataFrame, keep: list[str], text: str, fields: str,
                      compute: Callable[[list[str]], dict[str, list]]) -> DataFrame:
    """Columns ``keep`` of ``docs`` with ``fields`` that ``compute`` makes from the texts.

    A null text counts as empty. ``compute`` gets the texts of some rows and
    returns one list per field.
    """
    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep) + ", " + fields

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, texts in chunks(batch.column(len(keep))):
                made = compute(texts)
                columns = [batch.column(i).slice(a, b - a) for i in range(len(keep))]
                yield pa.RecordBatch.from_arrays(
                    columns + [pa.array(v) if not isinstance(v, pa.Array) else v for v in made.values()],
                    names=keep + list(made))

    return docs.select(*keep, text).mapInArrow(run, schema)


def filter_by_text(docs: DataFrame, text: str, keep: Callable[[list[str]], np.ndarray]) -> DataFrame:
    """Rows of ``docs``, all columns as they are, whose text ``keep`` marks true."""
    place = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, texts in chunks(batch.column(place)):
                yield batch.slice(a, b - a).filter(pa.array(np.asarray(keep(texts), bool)))

    return docs.mapInArrow(run, docs.schema)


def cut(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, so that lost executors cost no rerun."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def join_by_hot_key(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Inner join of ``rows`` to ``groups``, which has one row per ``key`` and its row count ``size``.

    Keys with many rows would each land in one task. At most ``MOST_HOT_KEYS``
    keys can hold more than ``total / MOST_HOT_KEYS`` rows each, so those are
    broadcast whatever the data; all others are joined by a shuffle.
    ``rows`` is read twice: pass a checkpointed table.
    """
    hot_from = max(LEAST_HOT_ROWS, total // MOST_HOT_KEYS)
    hot = F.broadcast(groups.filter(F.col(size) > hot_from))
    cold = groups.filter(F.col(size) <= hot_from)
    return rows.join(hot, key).unionByName(
        rows.join(hot.select(key), key, "left_anti").join(cold, key))

"""File listings through the Hadoop FileSystem API: sizes, counts, presence checks.

Listing is metadata work on the driver (as Spark's own file index does); no
file content is read. Zero-length files are listed too, unlike the
``binaryFile`` source, so an empty file cannot pass a size check unnoticed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


@dataclass(frozen=True)
class FileEntry:
    path: str
    name: str
    size: int
    modified_ms: int


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_files(spark: SparkSession, root: str, data_only: bool = True) -> list[FileEntry]:
    """Every file under ``root`` (recursively); hidden and marker files skipped if data_only."""
    hpath, fs = _fs(spark, root)
    if not fs.exists(hpath):
        return []
    out, above, folders = [], len(fs.makeQualified(hpath).toString()), [hpath]
    while folders:
        for st in fs.listStatus(folders.pop()):  # listFiles would also look up the permissions of every file
            path = st.getPath().toString()
            if data_only and any(part.startswith(("_", ".")) for part in path[above:].split("/") if part):
                continue
            if st.isDirectory():
                folders.append(st.getPath())
            else:
                out.append(FileEntry(path, path.rsplit("/", 1)[1], int(st.getLen()), int(st.getModificationTime())))
    return out


def file_size(spark: SparkSession, path: str) -> int | None:
    """Size in bytes of one file, or None when it does not exist."""
    hpath, fs = _fs(spark, path)
    if not fs.exists(hpath) or not fs.getFileStatus(hpath).isFile():
        return None
    return int(fs.getFileStatus(hpath).getLen())


def matches_folder(spark: SparkSession, pattern: str) -> bool:
    """True when a folder is among what the glob ``pattern`` matches."""
    hpath, fs = _fs(spark, pattern)
    return any(status.isDirectory() for status in fs.globStatus(hpath) or [])


SOURCE_CHECK_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType(), False),
    T.StructField("bytes", T.LongType(), True),
    T.StructField("passed", T.BooleanType(), False),
])

MIN_SOURCE_BYTES = 10 * 1024 * 1024


def check_source_files(spark: SparkSession, folder: str, expected: list[str],
                       floor: int = MIN_SOURCE_BYTES) -> DataFrame:
    """One row per expected file: its size (NULL if missing) and whether it reaches ``floor``."""
    rows = []
    for name in expected:
        size = file_size(spark, f"{folder.rstrip('/')}/{name}")
        rows.append((name, size, size is not None and size >= floor))
    return spark.createDataFrame(rows, SOURCE_CHECK_SCHEMA)


def expected_monthly_files(first: str, last: str, pattern: str = "trips_{}.parquet") -> list[str]:
    """File names for every month from ``first`` to ``last`` (YYYY-MM), both included."""
    y, m = map(int, first.split("-"))
    ly, lm = map(int, last.split("-"))
    names = []
    while (y, m) <= (ly, lm):
        names.append(pattern.format(f"{y:04d}-{m:02d}"))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return names


DETAIL_SCHEMA = T.StructType([
    T.StructField("name", T.StringType(), False),
    T.StructField("format", T.StringType(), False),
    T.StructField("num_files", T.LongType(), False),
    T.StructField("size_bytes", T.LongType(), False),
    T.StructField("location", T.StringType(), False),
])


def table_detail(spark: SparkSession, tables: dict[str, str], fmt: str = "parquet") -> DataFrame:
    """Name, format, data file count, total bytes and location of each table folder."""
    rows = []
    for name, path in tables.items():
        files = list_files(spark, path)
        rows.append((name, fmt, len(files), sum(f.size for f in files), path))
    return spark.createDataFrame(rows, DETAIL_SCHEMA)

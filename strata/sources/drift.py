"""Landing files whose columns differ from the table's: renamed in case, moved, missing, new or of another type."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources.files import list_files

# Cores for each file landed at the same time; a file writes only its own folder.
CORES_PER_FILE = 2

REPORT = "source_file string, column_name string, difference string, file_type string, table_type string, misfits long, landed boolean"


def table_with_new_columns(table: T.StructType, files: dict[str, T.StructType]) -> T.StructType:
    """``table`` plus the columns that only files have, with the type in the first such file by name."""
    fields = {f.name.lower(): f for f in table}
    for name in sorted(files):
        for f in files[name]:
            fields.setdefault(f.name.lower(), T.StructField(f.name, f.dataType, True))
    return T.StructType(list(fields.values()))


def _converted(column: Column, held: T.DataType, wanted: T.DataType) -> tuple[Column, Column]:
    """A column in the wanted type, and whether its value does not survive the conversion."""
    converted = column.try_cast(wanted)
    return converted, column.isNotNull() & ~F.coalesce(converted.try_cast(held) == column, F.lit(False))


def land_drifted(spark: SparkSession, folder: str, target: str, table: T.StructType) -> DataFrame:
    """Land every Parquet file of ``folder`` as rows of one table; returns the table.

    Columns are matched by name, whatever its case and place. A missing one is null,
    and a new one is added to the table. Values keep their meaning in the table's
    types; a file with a value that doesn't fit is rejected whole. ``{target}/differences``
    tells for each file how it differs and whether it was landed. Each file has a folder
    of its own, so the order of landing doesn't matter and a file can be landed again.
    """
    paths = {e.name: e.path for e in list_files(spark, folder)}
    files = {name: spark.read.parquet(path) for name, path in paths.items()}
    wanted = table_with_new_columns(table, {n: df.schema for n, df in files.items()})

    def land(name: str) -> list[tuple]:
        rows = files[name]
        held = {f.name.lower(): f for f in rows.schema}
        columns, misfits, differences = [], {}, []
        for place, f in enumerate(wanted):
            own = held.get(f.name.lower())
            if own is None:
                columns.append(F.lit(None).cast(f.dataType).alias(f.name))
                differences.append((f.name, "missing", None, f))
                continue
            column = F.col(f"`{own.name}`")
            if own.dataType != f.dataType:
                column, misfit = _converted(column, own.dataType, f.dataType)
                misfits[f.name] = F.count_if(misfit).alias(f.name)
                differences.append((f.name, "type", own, f))
            columns.append(column.alias(f.name))
            for found, what in ((f.name not in table.names, "new"), (own.name != f.name, "name"),
                                (rows.columns.index(own.name) != place, "place")):
                if found:
                    differences.append((f.name, what, own, f))
        counts = rows.agg(*misfits.values()).first().asDict() if misfits else {}
        fits = not any(counts.values())
        if fits:
            rows.select(*columns).write.mode("overwrite").parquet(f"{target}/rows/file={name}")
        return [(name, column, what, own and own.dataType.simpleString(), f.dataType.simpleString(),
                    counts.get(column, 0) if what == "type" else 0, fits) for column, what, own, f in differences]

    with ThreadPoolExecutor(max_workers=max(1, spark.sparkContext.defaultParallelism // CORES_PER_FILE)) as pool:
        report = [difference for found in pool.map(land, sorted(files)) for difference in found]
    spark.createDataFrame(report, REPORT).coalesce(1).write.mode("overwrite").parquet(f"{target}/differences")
    return spark.read.schema(wanted).option("recursiveFileLookup", True).parquet(f"{target}/rows")

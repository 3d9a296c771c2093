"""The published taxi lakehouse: land, clean, gate, build gold, expose, refresh.

Jobs write under a folder of the session's shared directory (a fresh one per
call unless ``root`` is given), and stages hand data to each other only
through written tables.
"""

from __future__ import annotations

import logging
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.money import exact_sum
from strata.operators import delivery, dimensions, layout, quality, star
from strata.plans.versioning import build_versions
from strata.plans.taxi import silver as silver_rows
from strata.sources import lake, warehouse
from strata.sources import files
from strata.sources.files import list_files
from strata.sources.files import table_detail as describe_tables
from strata.sources.tables import TRIPS_SCHEMA, ZONES_SCHEMA, read_table, table_path, trips, zones
from strata.session import path_exists, run_dir

log = logging.getLogger("strata.lakehouse")

def _root(spark: SparkSession, root: str | None, job: str) -> str:
    return root.rstrip("/") if root else run_dir(spark, job)


def land_checked_files(spark: SparkSession, folder: str, expected: list[str], bronze: str,
                       floor: int = files.MIN_SOURCE_BYTES) -> DataFrame:
    """Check the expected monthly files, land only those that pass; return the check report.

    A missing, empty or undersized file is reported and not landed; the
    months already in bronze are left as they were.
    """
    report = files.check_source_files(spark, folder, expected, floor)
    passed = [f"{folder.rstrip('/')}/{r['source_file']}" for r in report.filter("passed").collect()]
    if passed:
        lake.land(spark.read.schema(TRIPS_SCHEMA).parquet(*passed), bronze)
    return report


def ingest_bronze(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = _root(spark, root, "lakehouse")
    return lake.land(trips(spark, data_dir), f"{root}/bronze/taxi_trips")


def bronze_to_silver(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Land the months that bronze lacks, then clean every month that silver lacks or has an older landing of."""
    root = _root(spark, root, "lakehouse")
    bronze = f"{root}/bronze/taxi_trips"
    lake.land_missing(trips(spark, data_dir), bronze)
    return lake.clean_months(spark, bronze, f"{root}/silver/taxi_trips",
                             quarantine=f"{root}/silver/quarantine")


QUARANTINE_COLUMNS = ["trip_id", "source_file", "tpep_pickup_datetime", "tpep_dropoff_datetime",
                      "passenger_count", "trip_distance", "fare_amount", "total_amount", "reasons"]


def quarantine_rejected_trips(spark: SparkSession, data_dir: str,
                              root: str | None = None) -> DataFrame:
    """Rows cleaning rejected, as written beside silver in the same run."""
    root = _root(spark, root, "lakehouse")
    bronze_to_silver(spark, data_dir, root)
    return spark.read.parquet(f"{root}/silver/quarantine").select(*QUARANTINE_COLUMNS)


def publish_gold(spark: SparkSession, silver: DataFrame, zone_lookup: DataFrame,
                 gold: str) -> dict[str, DataFrame]:
    """Write the enriched fact (partitioned by pickup month) and the six dimensions."""
    out = {"fact_taxi_trips_enriched": lake.write_table(
        star.enrich_trips(silver, zone_lookup), f"{gold}/fact_taxi_trips_enriched",
        ["pickup_year", "pickup_month"])}
    for name, df in dimensions.gold_dimensions(spark, zone_lookup).items():
        out[name] = lake.write_table(df, f"{gold}/{name}")
    return out


def inventory(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and columns of each table as read back, plus a TOTAL row of rows."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).alias("columns"))
        for name, df in tables.items()]
    listing = quality.union_all(parts)
    total = listing.agg(F.sum("rows").cast("bigint").alias("rows")).select(
        F.lit("TOTAL").alias("table_name"), "rows", F.lit(None).cast("int").alias("columns"))
    return listing.unionByName(total)


def _silver_and_gold(spark: SparkSession, data_dir: str, root: str | None):
    root = _root(spark, root, "lakehouse")
    silver = bronze_to_silver(spark, data_dir, root)
    gold = publish_gold(spark, silver, zones(spark, data_dir), f"{root}/gold")
    return root, silver, gold


def silver_to_gold(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    _, _, gold = _silver_and_gold(spark, data_dir, root)
    for r in inventory(gold).collect():
        log.info("gold %s: %s rows, %s columns", r["table_name"], r["rows"], r["columns"])
    return gold["fact_taxi_trips_enriched"]


def table_inventory(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    _, _, gold = _silver_and_gold(spark, data_dir, root)
    return inventory(gold)


def partition_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Silver rows per pickup month, counted on the table as read back."""
    silver = bronze_to_silver(spark, data_dir, root)
    return silver.groupBy("pickup_year", "pickup_month").agg(F.count(F.lit(1)).alias("trips"))


def load_dimensions(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Replace dim_location, dim_date and dim_time in full; returns dim_location."""
    root = _root(spark, root, "dimensions")
    lake.write_table(dimensions.dim_date(spark), f"{root}/dim_date")
    lake.write_table(dimensions.dim_time(spark), f"{root}/dim_time")
    return lake.write_table(dimensions.dim_location(zones(spark, data_dir)), f"{root}/dim_location")


def register_views(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Create or replace vw_* views over the gold tables; count rows through each view.

    The views are kept in the catalog, so with a shared metastore other sessions see them too.
    """
    root, _, gold = _silver_and_gold(spark, data_dir, root)
    names = []
    for name in gold:
        view = "vw_fact_taxi_trips" if name.startswith("fact_") else f"vw_{name}"
        spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.`{root}/gold/{name}`")
        names.append(view)
    return quality.union_all([
        spark.sql(f"SELECT '{v}' AS view_name, count(*) AS rows FROM {v}") for v in names])


def save_as_table(spark: SparkSession, data_dir: str, database: str = "lake",
                  table: str = "silver_trips", root: str | None = None) -> DataFrame:
    """Publish clean trips as ``database.table`` (dropped and recreated) and read it back.

    Each publication writes a folder of its own, so it can be repeated under one
    ``root``; files of earlier ones stay until they are cleaned up.
    """
    root = _root(spark, root, "catalog")
    silver = bronze_to_silver(spark, data_dir, f"{root}/lake")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}/{database}.db'")
    spark.sql(f"DROP TABLE IF EXISTS {database}.{table}")
    # an external table: dropping an earlier definition leaves its files alone
    silver.write.format("parquet").option("path", f"{root}/{database}.db/{table}/{uuid.uuid4().hex}").saveAsTable(
        f"{database}.{table}")
    return spark.table(f"{database}.{table}")


STAGES = ["ingest_bronze", "bronze_to_silver", "silver_gate", "silver_to_gold", "gold_gate"]

STAGE_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType(), True),
    T.StructField("stage", T.StringType(), False),
    T.StructField("status", T.StringType(), False),
    T.StructField("rows_out", T.LongType(), True),
    T.StructField("seconds", T.DoubleType(), False),
])


def refresh(spark: SparkSession, data_dir: str, root: str,
            silver_floor: int = quality.SILVER_ROW_FLOOR, run_id: str | None = None) -> DataFrame:
    """Run the stages in order, stopping at the first failed gate.

    Each finished stage is appended to ``root/_stages`` under ``run_id``. Given
    the id of an earlier run, its stages logged as done are skipped and it
    resumes at the first one that is not (a failed gate is evaluated again); a
    new id, the default, takes in the data as it is now. Gates write their
    reports to ``root/_gates``; clean trips reach silver only after they passed. Returns one row per stage: done, failed or skipped.
    """
    run_id = run_id or uuid.uuid4().hex
    log.info("refresh %s", run_id)
    stage_log = f"{root}/_stages"
    done = {}
    if path_exists(spark, stage_log):
        for r in spark.read.schema(STAGE_LOG_SCHEMA).parquet(stage_log).collect():
            if r["status"] == "done" and r["run_id"] == run_id:
                done[r["stage"]] = r["rows_out"]
    bronze, silver_path, gold_path = (f"{root}/bronze/taxi_trips", f"{root}/silver/taxi_trips",
                                      f"{root}/gold")
    cleaned = f"{root}/cleaned/taxi_trips"  # readers see silver, which gets these rows once they pass the gate

    def gate(stage: str, report: DataFrame) -> bool:
        try:
            quality.report_and_enforce(report, f"{root}/_gates/{run_id}/{stage}", stage)
        except quality.GateFailed as failure:
            log.error("%s", failure)
            return False
        return True

    def run(stage: str):
        if stage == "ingest_bronze":
            return lake.land(trips(spark, data_dir), bronze).count(), True
        if stage == "bronze_to_silver":
            return lake.clean_months(spark, bronze, cleaned,
                                     quarantine=f"{root}/silver/quarantine").count(), True
        if stage == "silver_gate":
            passed = gate(stage, quality.silver_gate(lake.read_silver(spark, cleaned), silver_floor))
            if passed:
                lake.carry_months(spark, cleaned, silver_path)
            return None, passed
        if stage == "silver_to_gold":
            gold = publish_gold(spark, lake.read_silver(spark, silver_path),
                                zones(spark, data_dir), gold_path)
            return gold["fact_taxi_trips_enriched"].count(), True
        fact = spark.read.parquet(f"{gold_path}/fact_taxi_trips_enriched")
        return None, gate(stage, quality.gold_gate(lake.read_silver(spark, silver_path), fact, silver_floor))

    results, stopped = [], False
    for stage in STAGES:
        if stopped:
            results.append((stage, "skipped", None))
            continue
        if stage in done:
            results.append((stage, "done", done[stage]))
            continue
        t0 = time.time()
        rows, ok = run(stage)
        status = "done" if ok else "failed"
        seconds = time.time() - t0
        log.info("stage %s %s in %.1fs, rows %s", stage, status, seconds, rows)
        spark.createDataFrame([(run_id, stage, status, rows, seconds)], STAGE_LOG_SCHEMA).coalesce(1) \
            .write.mode("append").parquet(stage_log)
        results.append((stage, status, rows))
        stopped = not ok
    schema = "stage string, status string, rows_out bigint"
    return spark.createDataFrame(results, schema)


def lakehouse_refresh(spark: SparkSession, data_dir: str, root: str | None = None,
                      run_id: str | None = None) -> DataFrame:
    return refresh(spark, data_dir, _root(spark, root, "lakehouse_refresh"), run_id=run_id)


def refresh_deliveries(spark: SparkSession, folder: str, zone_lookup: DataFrame, root: str) -> DataFrame:
    """Take in the monthly files of ``folder`` that are new or changed, through all layers.

    Bronze, silver and the gold fact replace the months of these files and leave all
    others as they are. Run again after a stop, it completes the same months; without
    new files it writes nothing. Returns the rows and revenue of every month, and
    whether this run wrote it.
    """
    bronze, silver, fact = (f"{root}/bronze/taxi_trips", f"{root}/silver/taxi_trips",
                            f"{root}/gold/fact_taxi_trips_enriched")
    lake.land_deliveries(spark, folder, bronze)
    lake.clean_months(spark, bronze, silver, quarantine=f"{root}/silver/quarantine")

    def enrich(month: DataFrame) -> DataFrame:
        # keys are unique within one write, so the month goes above their usual range
        number = F.shiftleft((F.col("pickup_year") - 2000) * 12 + F.col("pickup_month").cast("long"), 51)
        return star.enrich_trips(month, zone_lookup).withColumn(
            "trip_surrogate_key", number + F.col("trip_surrogate_key"))

    written = lake.carry_months(spark, silver, fact, enrich)
    if written:
        for name, df in dimensions.gold_dimensions(spark, zone_lookup).items():
            lake.write_table(df, f"{root}/gold/{name}")
    month = lambda year, number: F.format_string("%04d-%02d", year, number).alias("month")
    landed = lake.landings(spark, bronze).select(month("year", "month"), F.col("rows").alias("bronze_rows"))
    kept = lake.progress(spark, silver).select(month("year", "month"), F.col("kept").alias("silver_rows"))
    sold = spark.read.parquet(fact).groupBy(month("pickup_year", "pickup_month")).agg(
        F.count(F.lit(1)).alias("fact_rows"), exact_sum("fare_amount").alias("revenue"))
    return landed.join(kept, "month", "left").join(sold, "month", "left").select(
        "month", "bronze_rows", F.coalesce("silver_rows", F.lit(0)).alias("silver_rows"),
        F.coalesce("fact_rows", F.lit(0)).alias("fact_rows"),
        F.coalesce("revenue", F.lit(0).cast("decimal(18,2)")).alias("revenue"),
        F.col("month").isin([f"{y:04d}-{m:02d}" for y, m in written]).alias("refreshed"))


def publish_build(silver: DataFrame, zone_lookup: DataFrame, root: str) -> int:
    """Write gold as a new build under ``root`` and make it the current one for all tables at once.

    A build counts from the moment it is listed in ``{root}/builds``, after all its
    tables are written. Returns its number.
    """
    spark, listed = silver.sparkSession, f"{root}/builds"
    last = spark.read.parquet(listed).agg(F.max("build")).first()[0] if path_exists(spark, listed) else 0
    tables = {"fact_taxi_trips": star.enrich_trips(silver, zone_lookup), **dimensions.gold_dimensions(spark, zone_lookup)}
    for name, df in tables.items():
        lake.write_table(df, f"{root}/{name}/build={last + 1}")
    spark.createDataFrame([(last + 1,)], "build int").coalesce(1).write.mode("append").parquet(listed)
    return last + 1


def create_gold_views(spark: SparkSession, root: str, database: str) -> list[str]:
    """Create the views ``vw_*`` of ``database`` that show the current build of each gold table under ``root``.

    They are kept in the catalog and read the number of the current build with each
    query, so they need not be created again after a rebuild, though it does no harm.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    names = ["fact_taxi_trips", *dimensions.gold_dimensions(spark, spark.createDataFrame([], ZONES_SCHEMA))]
    for name in names:
        spark.sql(f"CREATE OR REPLACE VIEW {database}.vw_{name} AS SELECT * EXCEPT (build) FROM parquet.`{root}/{name}` "
                  f"WHERE build = (SELECT max(build) FROM parquet.`{root}/builds`)")
    return [f"vw_{name}" for name in names]


def zorder_cluster(spark: SparkSession, data_dir: str, root: str | None = None,
                   least_files: int = 8) -> DataFrame:
    """Customer dimension rewritten into files clustered on (is_current, city).

    There are as many files as its size calls for, ``least_files`` or more.
    """
    root = _root(spark, root, "zorder")
    size = sum(f.size for f in list_files(spark, table_path(data_dir, "customer_dim")))
    files = max(least_files, -(-size // layout.TARGET_FILE_BYTES))
    cols = ["is_current", "city"]
    layout.zorder_write(read_table(spark, data_dir, "customer_dim"), cols,
                        f"{root}/customer_dim", files)
    ranges = layout.per_file_ranges(spark, f"{root}/customer_dim", cols)
    ranges.write.mode("overwrite").parquet(f"{root}/customer_dim_file_ranges")
    return spark.read.parquet(f"{root}/customer_dim")


def retention_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry run of cleanup over the versioned trip table: files of superseded versions."""
    table = build_versions(spark, data_dir, upto=3)
    return layout.retention_candidates(spark, table.audit(), table.version_path)


def table_detail(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    return describe_tables(spark, tables)


def create_star_tables(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Create both star schemas' typed tables, load the two facts, report every table.

    The facts are loaded with ``insertInto`` so the declared types (and
    VARCHAR lengths) apply; dimensions stay empty here and are reported by
    ``conform_schema`` where their text would not fit.
    """
    root = _root(spark, root, "warehouse")
    columns = warehouse.create_star_tables(spark, root)
    loads = {
        "taxi_dw.fact_taxi_trips": star.keyed_trips(silver_rows(spark, data_dir)),
        "food_dw.fact_deliveries": delivery.delivery_fact(delivery.current_orders(
            read_table(spark, data_dir, "delivery_orders"))),
    }
    for table, df in loads.items():
        target = spark.table(table)
        df.select(*[F.col(f.name).cast(f.dataType) for f in target.schema]).write.insertInto(
            table, overwrite=True)
    counts = quality.union_all([
        spark.table(f"{db}.{t}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(db).alias("database"), F.lit(t).alias("table_name"), "rows")
        for db, tables in warehouse.SCHEMAS.items() for t in tables])
    shape = columns.groupBy("database", "table_name").agg(
        F.count(F.lit(1)).alias("columns"),
        F.max(F.when(F.col("key") == "primary", F.col("column_name"))).alias("primary_key"),
        F.count_if(F.col("key").startswith("foreign")).alias("foreign_keys"))
    return shape.join(counts, ["database", "table_name"])

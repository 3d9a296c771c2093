"""Data-quality checks and gates.

A check suite is one aggregate over one scan: every check contributes a
column, and the single result row is unpivoted into (check, observed, passed)
rows with ``stack``. Gates evaluate every check before raising, so one report
shows all failures. Key checks pre-aggregate by key before any join, so a key
that holds a large share of the rows never makes one task do the join work.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import checked_broadcast


@dataclass(frozen=True)
class Check:
    """A named aggregate and the rule that decides whether its value passes."""

    name: str
    observed: Column  # an aggregate expression
    rule: str = "zero"  # "zero", "above:<n>", "warn"


class GateFailed(RuntimeError):
    """Raised after reporting when at least one check of a gate fails."""


def _passed(rule: str) -> Column:
    obs = F.col("observed")
    if rule == "zero":
        return obs == 0
    if rule.startswith("above:"):
        return obs > int(rule.split(":", 1)[1])
    if rule == "warn":
        return F.lit(True)
    raise ValueError(f"unknown rule {rule!r}")


def run_checks(df: DataFrame, checks: list[Check], group_by: list[Column] | None = None,
               name_col: str = "check") -> DataFrame:
    """Evaluate ``checks`` in one aggregate; one output row per (group, check)."""
    aggs = [c.observed.cast("bigint").alias(f"_c{i}") for i, c in enumerate(checks)]
    one = df.groupBy(*group_by).agg(*aggs) if group_by else df.agg(*aggs)
    keys = [g for g in one.columns if not g.startswith("_c")]
    stack = ", ".join(f"'{c.name}', _c{i}" for i, c in enumerate(checks))
    long = one.selectExpr(*[f"`{k}`" for k in keys],
                          f"stack({len(checks)}, {stack}) AS (`{name_col}`, observed)")
    passed = None
    for c in checks:
        cond = F.col(name_col) == c.name
        passed = F.when(cond, _passed(c.rule)) if passed is None else passed.when(cond, _passed(c.rule))
    return long.select(*keys, name_col, "observed", passed.alias("passed"))


def enforce(report: DataFrame, what: str = "gate") -> DataFrame:
    """Raise GateFailed when any row of ``report`` did not pass; else return it."""
    failed = report.filter(~F.col("passed")).collect()
    if failed:
        raise GateFailed(f"{what}: {len(failed)} check(s) failed: {[r.asDict() for r in failed]}")
    return report


def report_and_enforce(report: DataFrame, path: str, what: str = "gate") -> DataFrame:
    """Write the whole report to ``path``, then fail the job if any check did not pass."""
    report.write.mode("overwrite").parquet(path)
    return enforce(report.sparkSession.read.parquet(path), what)


def one_row(*aggregates: DataFrame) -> DataFrame:
    """Columns of several one-row aggregates side by side, as one row."""
    merged = aggregates[0]
    for a in aggregates[1:]:
        merged = merged.unionByName(a, allowMissingColumns=True)
    return merged.agg(*[F.max(c).alias(c) for c in merged.columns])


def count_if(cond: Column) -> Column:
    """Rows for which ``cond`` is true; NULL never counts."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def _pos_violation(c: str) -> Column:
    v = F.col(c)
    return count_if(~F.isnan(v.cast("double")) & (v <= 0))


# --- gates --------------------------------------------------------------

SILVER_ROW_FLOOR = 2_000_000


def silver_gate(silver: DataFrame, floor: int = SILVER_ROW_FLOOR) -> DataFrame:
    """Nine checks per pickup period of clean trips."""
    period = F.format_string("%04d-%02d", F.col("pickup_year"), F.col("pickup_month"))
    staged = silver.withColumn("period", period).withColumn(
        "_py", F.col("pickup_year")).withColumn("_pm", F.col("pickup_month"))
    checks = [
        Check("min_rows", F.count(F.lit(1)), f"above:{floor}"),
        Check("fare_positive", _pos_violation("fare_amount")),
        Check("distance_positive", _pos_violation("trip_distance")),
        Check("passengers_positive", count_if(F.col("passenger_count") <= 0)),
        Check("passengers_not_null", F.count_if(F.col("passenger_count").isNull())),
        Check("year", count_if(F.year("pickup_datetime") != F.col("_py"))),
        Check("month", count_if(F.month("pickup_datetime") != F.col("_pm"))),
        Check("pickup_before_dropoff",
              count_if(F.col("pickup_datetime") >= F.col("dropoff_datetime"))),
        Check("duration_positive", count_if(F.col("trip_duration_mins") <= 0)),
    ]
    return run_checks(staged, checks, group_by=[F.col("period")])


def gold_gate(silver: DataFrame, fact: DataFrame, floor: int = SILVER_ROW_FLOOR,
              accepted_vendors: tuple[int, ...] = (1, 2)) -> DataFrame:
    """Silver floors, fact/silver parity, vendor and fare checks; borough NULLs warn."""
    s = silver.agg(
        F.count(F.lit(1)).alias("s_rows"),
        _pos_violation("fare_amount").alias("s_fare"),
        _pos_violation("trip_distance").alias("s_dist"),
    )
    g = fact.agg(
        F.count(F.lit(1)).alias("g_rows"),
        F.count_if(F.col("vendor_id").isNull()).alias("g_vendor_null"),
        F.count_if(F.col("fare_amount").isNull()).alias("g_fare_null"),
        count_if(F.col("vendor_id").isNotNull() & ~F.col("vendor_id").isin(*accepted_vendors)).alias(
            "g_vendor_bad"),
        F.count_if(F.col("pickup_borough").isNull()).alias("g_borough_null"),
    )
    both = one_row(s, g)
    checks = [
        Check("silver_min_rows", F.first("s_rows"), f"above:{floor}"),
        Check("silver_fare_positive", F.first("s_fare")),
        Check("silver_distance_positive", F.first("s_dist")),
        Check("row_parity", F.first(F.col("g_rows") - F.col("s_rows"))),
        Check("vendor_not_null", F.first("g_vendor_null")),
        Check("fare_not_null", F.first("g_fare_null")),
        Check("vendor_accepted", F.first("g_vendor_bad")),
        Check("pickup_borough_null", F.first("g_borough_null"), "warn"),
    ]
    return run_checks(both, checks)


# --- single checks ------------------------------------------------------

def min_rows(tables: dict[str, DataFrame], floor: int = SILVER_ROW_FLOOR) -> DataFrame:
    parts = [
        df.agg(F.count(F.lit(1)).alias("observed")).select(
            F.lit(name).alias("table_name"), "observed")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("observed") > floor)


def rule_violations(raw: DataFrame) -> DataFrame:
    pax = F.col("passenger_count")
    checks = [
        Check("fare_not_positive", _pos_violation("fare_amount")),
        Check("total_not_positive", _pos_violation("total_amount")),
        Check("distance_not_positive", _pos_violation("trip_distance")),
        Check("passengers_not_positive", count_if(pax <= 0)),
        Check("passengers_over_six", count_if(pax > 6)),
        Check("pickup_not_before_dropoff",
              count_if(F.col("tpep_pickup_datetime") >= F.col("tpep_dropoff_datetime"))),
    ]
    return run_checks(raw, checks, name_col="rule")


def not_null(df: DataFrame) -> DataFrame:
    checks = [Check(c, F.count_if(F.col(c).isNull())) for c in df.columns]
    return run_checks(df, checks, name_col="column_name").withColumnRenamed("observed", "nulls")


# Accepted values of the trip feed's code columns.
ACCEPTED_TRIP_CODES = {
    "VendorID": [1, 2],
    "RatecodeID": [1, 2, 3, 4, 5, 6],
    "payment_type": [1, 2, 3, 4, 5, 6],
    "store_and_fwd_flag": ["N", "Y"],
}


def accepted_values(df: DataFrame, accepted: dict[str, list] = ACCEPTED_TRIP_CODES) -> DataFrame:
    checks = [
        Check(c, count_if(F.col(c).isNotNull() & ~F.col(c).isin(*vals)))
        for c, vals in accepted.items()
    ]
    return run_checks(df, checks, name_col="column_name").withColumnRenamed(
        "observed", "violations")


def row_parity(silver: DataFrame, fact: DataFrame) -> DataFrame:
    s = silver.agg(F.count(F.lit(1)).alias("silver_rows"))
    g = fact.agg(F.count(F.lit(1)).alias("gold_rows"))
    return one_row(s, g).withColumn("passed", F.col("silver_rows") == F.col("gold_rows"))


def primary_key(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Repeated non-NULL key values and NULL keys of one table."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.count_if(F.col(key).isNotNull() & (F.col("_n") > 1)).cast("bigint").alias(
            "duplicate_keys"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias(
            "null_keys"),
    ).select(
        F.lit(table_name).alias("table_name"), F.lit(key).alias("key_column"), "duplicate_keys",
        "null_keys", ((F.col("duplicate_keys") == 0) & (F.col("null_keys") == 0)).alias("passed"),
    )


def foreign_key(child: DataFrame, child_name: str, child_col: str, parent: DataFrame,
                parent_name: str, parent_col: str, small_parent: bool = False) -> DataFrame:
    """Child rows and distinct values whose non-NULL reference has no parent row.

    The child is first reduced to (value, rows) with a partial aggregation,
    so a hot value is one row before the anti join.
    """
    refs = child.filter(F.col(child_col).isNotNull()).groupBy(
        F.col(child_col).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    keys = parent.select(F.col(parent_col).alias("_v")).distinct()
    if small_parent:
        keys = checked_broadcast(keys)
    orphans = refs.join(keys, "_v", "left_anti")
    return orphans.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count(F.lit(1)).cast("bigint").alias("orphan_keys"),
    ).select(
        F.lit(f"{child_name}.{child_col}").alias("child"),
        F.lit(f"{parent_name}.{parent_col}").alias("parent"),
        "orphan_rows", "orphan_keys", (F.col("orphan_rows") == 0).alias("passed"),
    )


def foreign_keys(child: DataFrame, child_name: str,
                 references: dict[str, tuple[DataFrame, str, str]],
                 small_parents: bool = True) -> DataFrame:
    """All foreign keys of one table checked in one scan of it.

    ``references`` maps a child column to (parent rows, parent name, parent
    column). Every reference becomes a (column, value) row with ``stack``,
    reduced map-side to (column, value, rows), then anti-joined once against
    the union of the parents' keys; values are compared as text so keys of
    any type share one join.
    """
    cols = list(references)
    stack = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in cols)
    refs = child.selectExpr(f"stack({len(cols)}, {stack}) AS (_c, _v)").filter(
        F.col("_v").isNotNull()).groupBy("_c", "_v").agg(F.count(F.lit(1)).alias("_n"))
    keys = union_all([
        parent.select(F.lit(c).alias("_c"), F.col(pcol).cast("string").alias("_v"))
        for c, (parent, _, pcol) in references.items()
    ]).distinct()
    if small_parents:
        keys = checked_broadcast(keys)
    orphans = refs.join(keys, ["_c", "_v"], "left_anti").groupBy("_c").agg(
        F.sum("_n").cast("bigint").alias("orphan_rows"),
        F.count(F.lit(1)).cast("bigint").alias("orphan_keys"))
    names = child.sparkSession.createDataFrame(
        [(c, f"{child_name}.{c}", f"{pname}.{pcol}") for c, (_, pname, pcol) in references.items()],
        "_c string, child string, parent string")
    return names.join(orphans, "_c", "left").select(
        "child", "parent",
        F.coalesce("orphan_rows", F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.coalesce("orphan_keys", F.lit(0)).cast("bigint").alias("orphan_keys"),
        F.coalesce(F.col("orphan_rows") == 0, F.lit(True)).alias("passed"))


def union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

"""Slowly changing customer dimensions (types 1, 2 and 3) from staging batches.

Type 2 keeps the business key ``customer_id`` beside the surrogate key, so a
batch can be applied any number of times: a customer whose current row
already carries the staged values is unchanged. A batch touches only the
customers it stages; the dimension itself is joined only against the staged
batch (broadcast after a size check), so applying a batch never shuffles the
whole dimension.

Types 1 and 3 apply all batches at once: the result of applying batches in
date order is a function of each customer's ordered sequence of staged values,
computed with one shuffle by customer_id instead of one job per batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.keys import ranked_keys
from strata.session import checked_broadcast, shared_dir

OPEN_END = "9999-12-31"
TRACKED = ["city", "department"]
ATTRIBUTES = ["name", "city", "department"]
DIM_COLUMNS = ["surrogate_key", "customer_id", "name", "city", "department", "start_date",
               "end_date", "is_current"]


class StagingError(ValueError):
    """A staging batch that cannot be applied (conflicting rows, dates in the past)."""


def batch_rows(updates: DataFrame, batch_date: dt.date | str) -> DataFrame:
    """The distinct staged rows of one batch."""
    return updates.filter(F.col("batch_date") == F.lit(batch_date).cast("date")).select(
        "customer_id", *ATTRIBUTES).distinct()


def _same(a: str, b: str) -> Column:
    return F.col(a).eqNullSafe(F.col(b))


def _staged_against_current(dim: DataFrame, staged: DataFrame) -> DataFrame:
    """Staged rows with the customer's current row (if any) beside them."""
    cur = dim.filter(F.col("is_current")).select(
        "customer_id",
        F.col("surrogate_key").alias("cur_key"),
        F.col("city").alias("cur_city"),
        F.col("department").alias("cur_department"),
        F.col("start_date").alias("cur_start"),
    )
    # semi-join the dimension to the staged ids (broadcast), then pair the two small sides
    ids = checked_broadcast(staged.select("customer_id").distinct())
    j = staged.join(cur.join(ids, "customer_id", "left_semi"), "customer_id", "left")
    changed = F.col("cur_key").isNotNull() & ~(_same("city", "cur_city")
                                               & _same("department", "cur_department"))
    return j.withColumn("_changed", changed).withColumn("_new", F.col("cur_key").isNull())


def validate_batch(dim: DataFrame, staged: DataFrame, effective: str) -> None:
    """Reject two different staged rows for one customer and dates before a current start."""
    j = _staged_against_current(dim, staged)
    bad = j.agg(
        (F.count(F.lit(1)) - F.count_distinct("customer_id")).alias("dupes"),
        F.count_if(F.col("cur_start") > F.lit(effective)).alias("early"),
    ).collect()[0]
    if bad["dupes"]:
        raise StagingError(f"{bad['dupes']} customer(s) staged with conflicting rows")
    if bad["early"]:
        raise StagingError(f"batch {effective} is dated before {bad['early']} current row(s)")


def changed_customers(dim: DataFrame, staged: DataFrame) -> DataFrame:
    """Staged customers whose current row differs in a tracked attribute."""
    j = _staged_against_current(dim, staged).filter("_changed")
    return j.select(
        "customer_id", F.col("cur_key").alias("surrogate_key"),
        F.col("cur_city").alias("old_city"), F.col("city").alias("new_city"),
        F.col("cur_department").alias("old_department"),
        F.col("department").alias("new_department"),
    )


def close_changed(dim: DataFrame, staged: DataFrame, effective: str) -> DataFrame:
    """The dimension with the current rows of changed customers closed at ``effective``."""
    closes = changed_customers(dim, staged).select(
        F.col("surrogate_key").alias("_close_key"))
    j = dim.join(checked_broadcast(closes), dim["surrogate_key"] == F.col("_close_key"), "left")
    hit = F.col("_close_key").isNotNull()
    return j.select(
        "surrogate_key", "customer_id", "name", "city", "department", "start_date",
        F.when(hit, F.lit(effective)).otherwise(F.col("end_date")).alias("end_date"),
        F.when(hit, F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
    )


def max_key(dim: DataFrame) -> DataFrame:
    return dim.agg(F.coalesce(F.max("surrogate_key"), F.lit(0)).cast("bigint").alias("max_key"))


def new_customer_keys(dim: DataFrame, updates: DataFrame) -> DataFrame:
    """Consecutive keys above the dimension's maximum for customers it does not hold."""
    known = dim.select("customer_id").distinct()
    new = updates.select("customer_id").distinct().join(known, "customer_id", "left_anti")
    base = int(max_key(dim).collect()[0]["max_key"])
    return ranked_keys(new, "customer_id", "surrogate_key", base).select(
        "customer_id", "surrogate_key")


def _touched_current(dim: DataFrame, staged: DataFrame) -> DataFrame:
    """Current rows of the staged customers only: a semi join against the staged ids,
    broadcast when they are few, so untouched customers are never shuffled."""
    ids = checked_broadcast(staged.select("customer_id").distinct())
    return dim.filter(F.col("is_current")).join(ids, "customer_id", "left_semi")


def validate_batches_against(dim: DataFrame, staged: DataFrame) -> None:
    """Reject conflicting staged rows and batches dated before a current row's start."""
    cur = _touched_current(dim, staged).select(
        "customer_id", F.col("start_date").alias("_cur_start"))
    per_batch = staged.groupBy("customer_id", "batch_date").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("batch_date").alias("_first"))
    j = per_batch.join(cur, "customer_id", "left")
    bad = j.agg(
        F.count_if(F.col("_rows") > 1).alias("dupes"),
        F.count_if(F.col("_cur_start") > F.date_format("_first", "yyyy-MM-dd")).alias("early"),
    ).collect()[0]
    if bad["dupes"]:
        raise StagingError(f"{bad['dupes']} (customer, batch) pair(s) with conflicting rows")
    if bad["early"]:
        raise StagingError(f"{bad['early']} staged row(s) dated before the current row's start")


def scd2_merge(dim: DataFrame, staged: DataFrame, validate: bool = True) -> DataFrame:
    """Apply staged batches (rows with ``batch_date``) to a type 2 dimension, in date order.

    Equivalent to applying the batches one after another: per customer, the
    current row followed by the staged rows in date order; a staged row opens
    a version when it is the first in the sequence or differs from the
    previous element in a tracked attribute (the previous element always
    holds the current version's tracked values). Each opened version ends
    where the customer's next one starts. Keys continue above the maximum,
    batch by batch, in customer_id order. One shuffle by customer_id.

    Staged rows may have ``is_deleted``: a deleted customer's current row is closed
    and none is opened until the customer is staged again.
    """
    gone = F.coalesce("is_deleted", F.lit(False)) if "is_deleted" in staged.columns else F.lit(False)
    staged = staged.select("customer_id", *ATTRIBUTES, "batch_date", gone.alias("_gone")).distinct()
    if validate:
        validate_batches_against(dim, staged)
    cur = _touched_current(dim, staged).select(
        "customer_id", *ATTRIBUTES, F.lit(None).cast("date").alias("batch_date"),
        F.lit(False).alias("_gone"), F.col("surrogate_key").alias("_cur_key"), F.lit(0).alias("_o"))
    seq = cur.unionByName(staged.select(
        "*", F.lit(None).cast("bigint").alias("_cur_key"), F.lit(1).alias("_o")))
    by_time = Window.partitionBy("customer_id").orderBy("_o", "batch_date")
    prev_o = F.lag("_o").over(by_time)
    differs = ~(F.col("city").eqNullSafe(F.lag("city").over(by_time))
                & F.col("department").eqNullSafe(F.lag("department").over(by_time)))
    new = prev_o.isNull() | F.lag("_gone").over(by_time) | differs
    marked = seq.withColumn("_opens", (F.col("_o") == 1) & ~F.col("_gone") & new).withColumn(
        "_cur_key_seen", F.max("_cur_key").over(Window.partitionBy("customer_id")))
    opens = marked.filter(F.col("_opens") | F.col("_gone")).withColumn(
        "start_date", F.date_format("batch_date", "yyyy-MM-dd"))
    by_start = Window.partitionBy("customer_id").orderBy("batch_date")
    nxt = F.lead("start_date").over(by_start)
    opens = opens.withColumn("end_date", F.coalesce(nxt, F.lit(OPEN_END))).withColumn(
        "is_current", nxt.isNull()).withColumn("_rank_in_customer", F.row_number().over(by_start))
    # computed once: key ranking and the broadcast size checks below each run an action on it
    shared_dir(dim.sparkSession)
    opens = opens.checkpoint()
    closes = opens.filter((F.col("_rank_in_customer") == 1) & F.col("_cur_key_seen").isNotNull()) \
        .select(F.col("_cur_key_seen").alias("_close_key"), F.col("start_date").alias("_close_at"))
    base = int(max_key(dim).collect()[0]["max_key"])
    keyed = ranked_keys(opens.filter("_opens").select("customer_id", *ATTRIBUTES, "batch_date", "start_date",
                                     "end_date", "is_current"),
                        ["batch_date", "customer_id"], "surrogate_key", base)
    new_rows = keyed.select(*DIM_COLUMNS)
    j = dim.join(checked_broadcast(closes), dim["surrogate_key"] == F.col("_close_key"), "left")
    hit = F.col("_close_key").isNotNull()
    closed = j.select(
        "surrogate_key", "customer_id", "name", "city", "department", "start_date",
        F.when(hit, F.col("_close_at")).otherwise(F.col("end_date")).alias("end_date"),
        F.when(hit, F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
    )
    return closed.unionByName(new_rows)


def scd2_apply(dim: DataFrame, staged: DataFrame, effective: str,
               validate: bool = True) -> DataFrame:
    """One batch (rows without a date) applied at ``effective``."""
    return scd2_merge(dim, staged.withColumn("batch_date", F.lit(effective).cast("date")),
                      validate)


def after_batch(dim: DataFrame, day: str) -> DataFrame:
    """The dimension as it stood right after the batch dated ``day`` was applied.

    Rows opened later are left out and rows closed later read as still open,
    which is exactly what validity dates of a type 2 table record.
    """
    d = F.lit(day)
    later_close = F.col("end_date") > d
    return dim.filter(F.col("start_date") <= d).select(
        "surrogate_key", "customer_id", "name", "city", "department", "start_date",
        F.when(later_close, F.lit(OPEN_END)).otherwise(F.col("end_date")).alias("end_date"),
        (F.col("is_current") | later_close).alias("is_current"),
    )


def as_of(dim: DataFrame, day: str) -> DataFrame:
    """The row of each customer valid on ``day``: start <= day < end."""
    d = F.lit(day).cast("date")
    return dim.filter((F.to_date("start_date") <= d) & (d < F.to_date("end_date"))).select(
        "customer_id", "surrogate_key", "name", "city", "department")


def integrity_checks(dim: DataFrame) -> list[tuple[str, DataFrame]]:
    """Named one-value DataFrames: the observed count of each integrity check."""
    dup = dim.groupBy("surrogate_key").count().agg(
        F.count_if(F.col("count") > 1).cast("bigint").alias("v"))
    cur = dim.groupBy("customer_id").agg(F.count_if("is_current").alias("c")).agg(
        F.count_if(F.col("c") != 1).cast("bigint").alias("v"))
    open_end = dim.agg(F.count_if(
        (F.col("is_current") & (F.col("end_date") != OPEN_END))
        | (~F.col("is_current") & (F.col("end_date") == OPEN_END))).cast("bigint").alias("v"))
    by_start = Window.partitionBy("customer_id").orderBy("start_date", "surrogate_key")
    nxt = dim.withColumn("_next", F.lead("start_date").over(by_start))
    gaps = nxt.agg(F.count_if(~F.col("is_current") & ~F.col("end_date").eqNullSafe(
        F.col("_next"))).cast("bigint").alias("v"))
    return [("duplicate_keys", dup), ("current_not_one", cur), ("overlaps", overlap_pairs(dim)),
            ("open_end", open_end), ("gaps", gaps)]


def overlap_pairs(dim: DataFrame) -> DataFrame:
    """Pairs of one customer's rows whose [start, end) intervals intersect.

    A sweep over start and end events per customer: at each start, the open
    intervals are exactly the earlier rows it intersects. Counts pairs without
    forming them. Empty intervals intersect nothing and are left out.
    """
    rows = dim.filter(F.col("start_date") < F.col("end_date"))
    events = rows.select("customer_id", F.col("start_date").alias("t"), F.lit(1).alias("kind")) \
        .unionByName(rows.select("customer_id", F.col("end_date").alias("t"),
                                 F.lit(-1).alias("kind")))
    # ends sort before starts at the same instant: [a, t) and [t, b) do not meet
    w = Window.partitionBy("customer_id").orderBy("t", "kind").rowsBetween(
        Window.unboundedPreceding, -1)
    active = F.coalesce(F.sum("kind").over(w), F.lit(0))
    return events.withColumn("_open", active).agg(
        F.coalesce(F.sum(F.when(F.col("kind") == 1, F.col("_open"))), F.lit(0)).cast(
            "bigint").alias("v"))


# --- types 1 and 3 ------------------------------------------------------

def validate_batches(updates: DataFrame) -> None:
    """Reject any batch that stages two different rows for one customer."""
    n = updates.select("customer_id", *ATTRIBUTES, "batch_date").distinct().groupBy(
        "customer_id", "batch_date").count().filter(F.col("count") > 1).count()
    if n:
        raise StagingError(f"{n} (customer, batch) pair(s) staged with conflicting rows")


def _sequence(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Per customer, the initial current values (order 0) then each batch's values."""
    known = F.col("updated_on") if "updated_on" in current.columns else F.lit(None).cast("date")
    start = current.select("customer_id", *ATTRIBUTES, known.alias("batch_date"), F.lit(0).alias("_o"))
    staged = updates.select("customer_id", *ATTRIBUTES, "batch_date").distinct().withColumn(
        "_o", F.lit(1))
    return start.unionByName(staged)


def scd1_apply(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Type 1: the last staged values per customer, or the initial ones if never staged.

    ``current`` may be an earlier result: its ``updated_on`` then decides, so a
    batch that is already in it, or older than what is in it, changes nothing.
    """
    validate_batches(updates)
    seq = _sequence(current, updates)
    order = F.struct(F.col("batch_date"), -F.col("_o"))
    g = seq.groupBy("customer_id").agg(
        F.max_by(F.struct(*ATTRIBUTES), order).alias("v"),
        F.max("batch_date").alias("updated_on"),
    )
    return g.select("customer_id", "v.name", "v.city", "v.department", "updated_on")


def scd3_apply(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Type 3: current city and department with the value each replaced last.

    Applying batches in order leaves, per attribute, the last staged value as
    current and, as previous, the last value in the sequence that differs
    from it (NULL when it never changed).
    """
    validate_batches(updates)
    seq = _sequence(current, updates)
    w = Window.partitionBy("customer_id").orderBy("_o", "batch_date").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    pos = F.struct(F.col("_o"), F.col("batch_date"))
    staged = seq.select(
        "*",
        *[F.last(a).over(w).alias(f"_final_{a}") for a in ATTRIBUTES],
    )
    aggs = [F.first(f"_final_{a}").alias(a) for a in ATTRIBUTES]
    for a in TRACKED:
        differs = ~F.col(a).eqNullSafe(F.col(f"_final_{a}"))
        aggs.append(F.max_by(F.when(differs, F.struct(F.col(a).alias("v"))),
                             F.when(differs, pos)).alias(f"_prev_{a}"))
    g = staged.groupBy("customer_id").agg(*aggs)
    return g.select(
        "customer_id", "name", "city", F.col("_prev_city.v").alias("previous_city"),
        "department", F.col("_prev_department.v").alias("previous_department"),
    )


def first_seen(dim: DataFrame, updates: DataFrame) -> DataFrame:
    """Customers without a dimension row, with the first batch that stages them."""
    known = dim.select("customer_id").distinct()
    return updates.groupBy("customer_id").agg(F.min("batch_date").alias("batch_date")).join(
        known, "customer_id", "left_anti")

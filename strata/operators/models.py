"""Estimation models fitted with Spark aggregations.

``fit_grouped_ols`` fits one least-squares linear model per group from
sufficient statistics: a single ``groupBy`` computes, per group, the row
count and every sum of products of the features and the label (the X'X and
X'y of the normal equations). These combine map-side, so a group holding a
large share of the rows costs no more than any other. Each group's small
system is then solved where its statistics row lives (``mapInPandas``, one
batched numpy solve per Arrow batch); prediction is a join to the
coefficient table (broadcast after a size check) plus a dot product in JVM
expressions. Groups too small to fit fall back to the model fitted on all
rows, the one system solved on the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.session import checked_broadcast, shared_dir


@dataclass(frozen=True)
class LinearModel:
    group_cols: list[str]
    features: list[str]
    coefficients: DataFrame  # group columns + _b0.._bp
    fallback: list[float]  # intercept then one weight per feature


def _stats(df: DataFrame, group_cols: list[str], features: list[str], label: str) -> DataFrame:
    x = [F.lit(1.0)] + [F.col(f).cast("double") for f in features]
    y = F.col(label).cast("double")
    aggs = [F.count(F.lit(1)).alias("_n")]
    p = len(x)
    for i in range(p):
        for j in range(i, p):
            aggs.append(F.sum(x[i] * x[j]).alias(f"_xx_{i}_{j}"))
        aggs.append(F.sum(x[i] * y).alias(f"_xy_{i}"))
    clean = df.dropna(subset=[*features, label])
    return clean.groupBy(*group_cols).agg(*aggs) if group_cols else clean.agg(*aggs)


def _solve(row, p: int, ridge: float) -> list[float]:
    """Coefficients from one row of statistics (the all-rows fallback)."""
    xtx = np.array([[row[f"_xx_{min(i, j)}_{max(i, j)}"] for j in range(p)] for i in range(p)])
    xty = np.array([row[f"_xy_{i}"] for i in range(p)])
    return [float(v) for v in _solve_many(xtx[None], xty[None], ridge)[0]]


def _solve_many(xtx: np.ndarray, xty: np.ndarray, ridge: float) -> np.ndarray:
    """Batched ridge-stabilised solves: (n, p, p) and (n, p) -> (n, p)."""
    p = xtx.shape[-1]
    scale = np.maximum(1.0, np.trace(xtx, axis1=1, axis2=2) / p)
    reg = np.eye(p)
    reg[0, 0] = 0.0  # the intercept is not shrunk
    a = xtx + ridge * scale[:, None, None] * reg[None]
    out = np.empty_like(xty)
    for i in range(len(a)):  # lstsq per group: singular groups still get an answer
        out[i] = np.linalg.lstsq(a[i], xty[i], rcond=None)[0]
    return out


def _solver(group_cols: list[str], p: int, ridge: float):
    def solve(batches):
        for pdf in batches:
            xtx = np.empty((len(pdf), p, p))
            for i in range(p):
                for j in range(i, p):
                    xtx[:, i, j] = xtx[:, j, i] = pdf[f"_xx_{i}_{j}"].to_numpy(float)
            xty = np.stack([pdf[f"_xy_{i}"].to_numpy(float) for i in range(p)], axis=1)
            beta = _solve_many(xtx, xty, ridge) if len(pdf) else np.empty((0, p))
            out = pdf[group_cols].copy()
            for i in range(p):
                out[f"_b{i}"] = beta[:, i]
            yield out
    return solve


def fit_grouped_ols(df: DataFrame, group_cols: list[str], features: list[str], label: str,
                    prior_rows: float = 5.0, ridge: float = 1e-6,
                    median_offset: bool = False) -> LinearModel:
    """One linear model per group (for unseen groups: the model over all rows).

    Each group is fitted as if it also had ``prior_rows`` average rows of the
    whole table, so small groups lean on the model over all rows and large
    ones follow their own rows.

    One pass over ``df`` computes every group's statistics, which are
    checkpointed (one row per group); the all-rows model is their sum, so it
    costs no second pass. Group systems are solved where their rows live
    (``mapInPandas``), so the number of groups is not limited by the driver.

    With ``median_offset`` each group's intercept is moved by the median of
    its training residuals (one more pass, per group and overall together),
    which lowers the absolute error when residuals are skewed: least squares
    fits the mean, absolute error favours the median.
    """
    shared_dir(df.sparkSession)
    p = len(features) + 1
    stats = _stats(df, group_cols, features, label).checkpoint()
    sums = [c for c in stats.columns if c.startswith("_")]
    overall = stats.agg(*[F.sum(c).alias(c) for c in sums]).collect()[0]
    fallback = _solve(overall, p, ridge) if overall["_n"] else [0.0] * p
    schema = T.StructType(
        [df.schema[g] for g in group_cols]
        + [T.StructField(f"_b{i}", T.DoubleType(), False) for i in range(p)])
    if group_cols:
        share = prior_rows / (overall["_n"] or 1)
        leaning = stats.select(*group_cols, *[
            (F.col(c) + F.lit(share * (overall[c] or 0.0))).alias(c) for c in sums])
        coefficients = leaning.mapInPandas(_solver(group_cols, p, ridge), schema)
    else:
        coefficients = df.sparkSession.createDataFrame([], schema)
    model = LinearModel(list(group_cols), list(features), coefficients, fallback)
    if median_offset:
        model = _shift_by_median_residual(model, df, label, prior_rows)
    return LinearModel(model.group_cols, model.features, model.coefficients.checkpoint(),
                       model.fallback)


def _shift_by_median_residual(model: LinearModel, df: DataFrame, label: str,
                              prior_rows: float) -> LinearModel:
    res = predict(model, df.dropna(subset=[*model.features, label]), "_pred").withColumn(
        "_res", F.col(label).cast("double") - F.col("_pred"))
    med = F.percentile_approx("_res", 0.5, 10_000).alias("_m")
    if not model.group_cols:
        overall = res.agg(med).collect()[0][0] or 0.0
        return LinearModel([], model.features, model.coefficients,
                           [model.fallback[0] + overall] + model.fallback[1:])
    # per group and overall in one aggregation (grouping id 0 = a group, all bits set = total)
    both = res.rollup(*model.group_cols).agg(
        med, F.count(F.lit(1)).alias("_n"), F.grouping_id().alias("_gid")).checkpoint()
    full = (1 << len(model.group_cols)) - 1
    overall = both.filter(F.col("_gid") == full).collect()[0]["_m"] or 0.0
    leaning = (F.col("_m") * F.col("_n") + overall * prior_rows) / (F.col("_n") + prior_rows)
    per_group = both.filter(F.col("_gid") == 0).select(*model.group_cols, leaning.alias("_m"))
    coef = model.coefficients.join(per_group, model.group_cols, "left").withColumn(
        "_b0", F.col("_b0") + F.coalesce(F.col("_m"), F.lit(0.0))).drop("_m")
    return LinearModel(model.group_cols, model.features, coef,
                       [model.fallback[0] + overall] + model.fallback[1:])


def predict(model: LinearModel, df: DataFrame, name: str) -> DataFrame:
    """Add ``name`` = the group's linear prediction (fallback model for unseen groups)."""
    p = len(model.features) + 1
    scored = df
    if model.group_cols:
        scored = df.join(checked_broadcast(model.coefficients), model.group_cols, "left")
    terms: list[Column] = []
    for i in range(p):
        b = F.coalesce(F.col(f"_b{i}"), F.lit(model.fallback[i])) if model.group_cols \
            else F.lit(model.fallback[i])
        x = F.lit(1.0) if i == 0 else F.coalesce(F.col(model.features[i - 1]).cast("double"),
                                                 F.lit(0.0))
        terms.append(b * x)
    pred = terms[0]
    for t in terms[1:]:
        pred = pred + t
    out = scored.withColumn(name, pred)
    return out.drop(*[f"_b{i}" for i in range(p)]) if model.group_cols else out


def mean_absolute_error(df: DataFrame, label: str, prediction: str) -> float:
    return float(df.agg(F.avg(F.abs(F.col(label) - F.col(prediction)))).collect()[0][0])


# The latest days, whose trips tell the level that demand has reached.
RECENT_DAYS = 56
# Days of a weekday's history that the zone's overall level weighs as much as.
PRIOR_DAYS = 30


def forecast_zone_demand(trips: DataFrame, zones: DataFrame, first: str, until: str, days: int) -> DataFrame:
    """Expected trips per zone of ``zones`` for each of the ``days`` from ``until`` on.

    Learns from the trips picked up from ``first`` to before ``until``; days without
    trips count as zero. Trips of a zone on a weekday are taken as Poisson counts
    whose rate has a gamma prior around the zone's mean times the weekday's share over
    all zones, so busy zones get weekdays of their own and quiet ones lean on the rest.
    All rates then rise or fall with the growth of all trips up to the last days.
    """
    begin, end = F.lit(first).cast("date"), F.lit(until).cast("date")
    counted = trips.filter((F.col("pickup_date") >= begin) & (F.col("pickup_date") < end)).groupBy(
        F.col("pickup_location_id"), F.weekday("pickup_date").alias("weekday")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("pickup_date") >= F.date_sub(end, RECENT_DAYS)).alias("late"))
    calendar = trips.sparkSession.range(1).select(F.explode(F.sequence(begin, F.date_sub(end, 1))).alias("d")).groupBy(
        F.weekday("d").alias("weekday")).agg(F.count(F.lit(1)).alias("seen"))
    length = F.datediff(end, begin)
    # few rows from here on: one per zone and weekday
    overall = F.broadcast(calendar.join(counted.groupBy("weekday").agg(
        F.sum("n").alias("all"), F.sum("late").alias("late")), "weekday", "left").select(
        "weekday", "seen", F.coalesce(F.coalesce("all", F.lit(0)) / F.col("seen") / (F.sum("all").over(Window.partitionBy()) / length),
                                      F.lit(1.0)).alias("share"),
        F.coalesce(F.sum("late").over(Window.partitionBy()) / RECENT_DAYS
                   / (F.sum("all").over(Window.partitionBy()) / length), F.lit(1.0)).alias("growth")))
    level = counted.groupBy("pickup_location_id").agg((F.sum("n") / length).alias("level"))
    ahead = zones.select(F.col("LocationID").alias("pickup_location_id"), F.explode(F.sequence(
        end, F.date_add(end, days - 1))).alias("pickup_date")).withColumn("weekday", F.weekday("pickup_date"))
    prior = F.coalesce("level", F.lit(0.0)) * F.col("share") * PRIOR_DAYS
    return (ahead.join(overall, "weekday").join(level, "pickup_location_id", "left")
            .join(counted, ["pickup_location_id", "weekday"], "left")
            .select("pickup_location_id", "pickup_date",
                    (F.col("growth") * (prior + F.coalesce("n", F.lit(0))) / (PRIOR_DAYS + F.col("seen"))).alias(
                        "predicted_trips")))

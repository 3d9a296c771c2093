"""Exact money arithmetic on top of doubles.

Sums of doubles depend on the order rows arrive in, and engines round ties
differently. Two-place measures are therefore summed as whole cents (longs)
and returned as decimals, and means are formed from whole cents with integer
half-up rounding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2(c: Column | str) -> Column:
    """Half-away-from-zero rounding to two places of the shortest decimal form (1.005 -> 1.01).

    Spark's ``round`` on a double rounds its shortest decimal form, which is
    the rule wanted. (An arithmetic fast path that avoids its BigDecimal was
    tried and lost: the larger generated code stopped the JIT compiling the
    fused scan-filter-aggregate stage.)
    """
    return F.round(_col(c), 2)


def as_money(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """A double as decimal(precision, scale); values that do not fit become NULL."""
    return _col(c).try_cast(f"decimal({precision},{scale})")


def cents(c: Column | str) -> Column:
    """Whole cents of a two-place money value as a long; NULL for NULL, NaN and infinities.

    For a value with at most two decimals, x * 100 lies within a few ulps of
    an integer, so ``rint`` recovers it exactly; summing longs keeps the
    aggregation on primitive arithmetic instead of per-row decimals.
    """
    x = _col(c)
    return F.when(~F.isnan(x) & (F.abs(x) < float("inf")), F.rint(x * 100.0).try_cast("long"))


def exact_sum(c: Column | str, precision: int = 18) -> Column:
    """Exact sum of a two-place measure, returned as decimal(precision, 2)."""
    return (F.sum(cents(c)).cast("decimal(38,0)") / 100).cast(f"decimal({precision},2)")


def cents_sum(c: Column | str) -> Column:
    """Sum of a two-place measure in whole cents (a long)."""
    return F.sum(cents(c))


def mean_half_up(cents: Column, n: Column, precision: int = 18) -> Column:
    """Mean of ``n`` values summing to ``cents``, rounded half away from zero to cents.

    Integer arithmetic only: q = (2|c| + n) div 2n, signed like c.
    """
    c, nn = cents.cast("bigint"), n.cast("bigint")
    q = F.call_function("div", F.abs(c) * 2 + nn, nn * 2)
    signed = F.when(c < 0, -q).otherwise(q)
    return F.when(n > 0, (signed.cast("decimal(38,0)") / 100).cast(f"decimal({precision},2)"))


def mean_money(c: Column | str, precision: int = 18) -> Column:
    """Aggregate: exact half-up mean of a two-place measure, NULL and NaN left out."""
    cts = cents(c)
    return mean_half_up(F.sum(cts), F.count(cts), precision)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c

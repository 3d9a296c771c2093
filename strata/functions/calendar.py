"""Calendar and clock expressions shared by dimensions and fact keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day parts by hour of day: (first hour, last hour, label), covering 0 to 23.
TIME_OF_DAY = [
    (0, 4, "Late Night"),
    (5, 8, "Morning Rush"),
    (9, 11, "Late Morning"),
    (12, 15, "Afternoon"),
    (16, 19, "Evening Rush"),
    (20, 23, "Night"),
]


def date_key(c: Column) -> Column:
    """yyyyMMdd as an integer, NULL for NULL."""
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def time_key(c: Column) -> Column:
    """hour * 100 + minute as an integer."""
    return (F.hour(c) * 100 + F.minute(c)).cast("int")


def time_of_day(hour: Column) -> Column:
    expr = None
    for lo, hi, label in TIME_OF_DAY:
        cond = hour.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def day_name(d: Column) -> Column:
    """Full English day name (Monday ... Sunday)."""
    return F.date_format(d, "EEEE")


def year_month(c: Column) -> Column:
    """YYYY-MM text of a date or timestamp."""
    return F.date_format(c, "yyyy-MM")

"""Code-to-label lookups of the taxi feed and the tables built from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Meter vendor names by VendorID, as published with the lake's gold layer.
VENDOR_NAMES = {1: "Creative Mobile Technologies", 2: "VeriFone Inc"}

# Payment type labels by payment_type code (lake spelling).
PAYMENT_NAMES = {
    1: "Credit Card",
    2: "Cash",
    3: "No Charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided Trip",
}

# Rate code labels by RatecodeID (lake spelling).
RATE_NAMES = {
    1: "Standard Rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau/Westchester",
    5: "Negotiated Fare",
    6: "Group Ride",
}


def code_table(spark: SparkSession, labels: dict[int, str], code: str, label: str) -> DataFrame:
    """A two-column lookup (code int, label string) built from literal rows."""
    schema = T.StructType(
        [T.StructField(code, T.IntegerType(), False), T.StructField(label, T.StringType(), False)]
    )
    return spark.createDataFrame(sorted(labels.items()), schema)


def label_of(code: Column, labels: dict[int, str]) -> Column:
    """Inline lookup of a literal label map; unknown or NULL codes give NULL.

    Used where a join would be pure overhead: the map is a literal in the plan.
    """
    pairs = []
    for k, v in sorted(labels.items()):
        pairs += [F.lit(k), F.lit(v)]
    return F.create_map(*pairs)[code]

"""Bronze to silver cleaning of taxi trips: rename, cast, round, derive, validate.

The whole cleaning step is a single narrow projection plus one filter, so it
runs inside one whole-stage-codegen span with no shuffle. The validity rules
are named column predicates: the same list drives the silver filter, the
quarantine's reasons and the cleaning summary, so the three always agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.money import round2

# Raw feed column -> silver column.
RENAMES = {
    "VendorID": "vendor_id",
    "RatecodeID": "rate_code_id",
    "PULocationID": "pickup_location_id",
    "DOLocationID": "dropoff_location_id",
    "Airport_fee": "airport_fee",
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
}

INT_COLUMNS = ["vendor_id", "rate_code_id", "payment_type", "passenger_count"]
ROUNDED_COLUMNS = ["fare_amount", "total_amount", "tip_amount", "trip_distance"]

SILVER_COLUMNS = [
    "trip_id", "vendor_id", "pickup_datetime", "dropoff_datetime", "passenger_count",
    "trip_distance", "rate_code_id", "store_and_fwd_flag", "pickup_location_id",
    "dropoff_location_id", "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "improvement_surcharge", "total_amount", "congestion_surcharge",
    "airport_fee", "pickup_date", "pickup_year", "pickup_month", "trip_duration_mins",
]

# Limits of the validity rules.
MAX_DISTANCE_MILES = 500
MAX_PASSENGERS = 6
MAX_DURATION_MINS = 300

# Names of the rules, in the order a quarantined row lists them.
RULES = ["fare", "total", "distance", "passengers", "order", "duration", "period"]

_PERIOD_YEAR = "_period_year"
_PERIOD_MONTH = "_period_month"


def file_period(source_file: Column) -> tuple[Column, Column]:
    """Year and month named in a monthly file name such as trips_2024-01.parquet."""
    ym = F.regexp_extract(source_file, r"(\d{4}-\d{2})", 1)
    return F.substring(ym, 1, 4).try_cast("int"), F.substring(ym, 6, 2).try_cast("int")


def standardize(raw: DataFrame, period_year: Column | None = None,
                period_month: Column | None = None, carry: list[Column] | None = None) -> DataFrame:
    """Silver columns of every raw row, before any row is dropped.

    The landed period defaults to the month named in ``source_file``; bronze
    passes its ``year``/``month`` partition columns instead. ``carry`` columns
    are passed through unchanged.
    """
    if period_year is None or period_month is None:
        period_year, period_month = file_period(F.col("source_file"))
    r = {new: F.col(old) for old, new in RENAMES.items()}

    def c(name: str) -> Column:
        return r.get(name, F.col(name))

    out = {}
    for name in SILVER_COLUMNS[:20]:
        col = c(name)
        if name in INT_COLUMNS:
            col = col.try_cast("int")
        if name in ROUNDED_COLUMNS:
            col = round2(col)
        out[name] = col
    pickup, dropoff = c("pickup_datetime"), c("dropoff_datetime")
    seconds = F.unix_timestamp(dropoff) - F.unix_timestamp(pickup)
    cols = [out[n].alias(n) for n in SILVER_COLUMNS[:20]] + [
        F.to_date(pickup).alias("pickup_date"),
        F.year(pickup).alias("pickup_year"),
        F.month(pickup).alias("pickup_month"),
        round2(seconds / 60.0).alias("trip_duration_mins"),
        period_year.alias(_PERIOD_YEAR),
        period_month.alias(_PERIOD_MONTH),
    ]
    return raw.select(*cols, *(carry or []))


def _positive(c: Column) -> Column:
    """c > 0, false for NULL and NaN (signum(NaN) is NaN), with a single reference to c."""
    return F.signum(c) == 1


def _below(c: Column, limit: float) -> Column:
    """c < limit, false for NaN (NaN sorts above every number in Spark)."""
    return c < limit


def _rule(cond: Column) -> Column:
    """NULL counts as a broken rule; ``coalesce`` also keeps the optimizer from
    adding not-null filters that would evaluate the rounded values again."""
    return F.coalesce(cond, F.lit(False))


def rule_checks() -> dict[str, Column]:
    """Rule name -> predicate that is true exactly when a standardized row passes it.

    The filter above the cleaning projection is pushed into it with each
    column replaced by its expression, so every reference to a rounded value
    repeats its rounding; the predicates reference each value once or twice.
    """
    dist = F.col("trip_distance")
    dur = F.col("trip_duration_mins")
    return {
        "fare": _rule(_positive(F.col("fare_amount"))),
        "total": _rule(_positive(F.col("total_amount"))),
        "distance": _rule(_positive(dist) & _below(dist, MAX_DISTANCE_MILES)),
        "passengers": _rule(F.col("passenger_count").between(1, MAX_PASSENGERS)),
        "order": _rule(F.col("pickup_datetime") < F.col("dropoff_datetime")),
        "duration": _rule(_positive(dur) & _below(dur, MAX_DURATION_MINS)),
        "period": F.coalesce(
            (F.col("pickup_year") == F.col(_PERIOD_YEAR))
            & (F.col("pickup_month") == F.col(_PERIOD_MONTH)),
            F.lit(False),
        ),
    }


def is_valid() -> Column:
    checks = rule_checks()
    keep = checks[RULES[0]]
    for name in RULES[1:]:
        keep = keep & checks[name]
    return keep


def broken_rules() -> Column:
    """Array of the names of the rules a standardized row breaks, in rule order."""
    checks = rule_checks()
    return F.array_compact(F.array(*[F.when(~checks[n], F.lit(n)) for n in RULES]))


def clean_trips(raw: DataFrame, period_year: Column | None = None,
                period_month: Column | None = None) -> DataFrame:
    """Silver rows: raw rows that pass every rule, in silver columns."""
    std = standardize(raw, period_year, period_month)
    return std.filter(is_valid()).select(*SILVER_COLUMNS)


def quarantined_trips(raw: DataFrame) -> DataFrame:
    """Every raw row that cleaning drops, raw values unchanged, with ``reasons``."""
    keep_raw = ["trip_id", "source_file", "tpep_pickup_datetime", "tpep_dropoff_datetime",
                "passenger_count", "trip_distance", "fare_amount", "total_amount"]
    std = standardize(raw, carry=[F.struct(*keep_raw).alias("_raw")])
    return (
        std.withColumn("reasons", broken_rules())
        .filter(F.size("reasons") > 0)
        .select(*[F.col(f"_raw.{c}").alias(c) for c in keep_raw], "reasons")
    )

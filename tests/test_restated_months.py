"""Distribution changes between monthly files, and months restated by corrections."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.operators import drift
from strata.operators.restatements import restatements
from strata.plans import taxi, taxi_sql
from strata.sources.tables import read_table, trips
from tests.compare import assert_same, rows_of_spark
from tests.conftest import duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_file_drift_matches_reference_sql(spark, folder, request):
    data = request.getfixturevalue(folder)
    assert_same(taxi.monthly_file_drift(spark, data), duck(data), taxi_sql.MONTHLY_FILE_DRIFT)


def test_a_changed_unit_stands_out(spark, sf001):
    raw = trips(spark, sf001).filter("source_file < 'trips_2024-02'")
    kilometres = raw.withColumn("source_file", F.lit("trips_2024-02.parquet")).withColumn(
        "trip_distance", F.col("trip_distance") * 1.609)
    got = {r["column"]: r.difference for r in drift.file_drift(raw.unionByName(kilometres)).collect()}
    assert got.pop("trip_distance") > 0.1 and set(got.values()) == {0.0} and len(got) == 16


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_restatements_match_the_state_of_every_month(spark, folder, request):
    data = request.getfixturevalue(folder)
    assert_same(taxi.revenue_restatements(spark, data), duck(data), taxi_sql.REVENUE_RESTATEMENTS)


def test_later_corrections_leave_earlier_months_alone(spark, sf001):
    landed, late = trips(spark, sf001), read_table(spark, sf001, "trip_corrections")
    early = restatements(landed, late.filter("corrected_at < '2024-04-01'")).filter("known_month < '2024-04'")
    assert rows_of_spark(early) == rows_of_spark(restatements(landed, late).filter("known_month < '2024-04'"))

"""Streams over tables that Spark wrote as folders of several files."""

from __future__ import annotations

import pytest

from strata.plans import streams
from strata.sources.tables import read_table
from tests.compare import rows_of_spark


@pytest.fixture(scope="module")
def folders(spark, sf001, tmp_path_factory) -> str:
    """The feeds of the smallest tables, each as a folder of three files."""
    root = str(tmp_path_factory.mktemp("folders"))
    for name in ("taxi_trips", "trip_corrections", "delivery_orders"):
        read_table(spark, sf001, name).repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


def test_cleaning(spark, sf001, folders):
    assert rows_of_spark(streams.stream_bronze_to_silver(spark, folders)) == rows_of_spark(
        streams.stream_bronze_to_silver(spark, sf001))


def test_deduplication(spark, folders):
    got = rows_of_spark(streams.stream_dedup_trips(spark, folders))
    fed = read_table(spark, folders, "taxi_trips")
    assert len(got) == len({r[0] for r in got}) == fed.select("trip_id").distinct().count()
    assert set(got) <= set(rows_of_spark(fed))


def test_late_corrections(spark, sf001, folders):
    assert rows_of_spark(streams.stream_late_trip_corrections(spark, folders)) == rows_of_spark(
        streams.stream_late_trip_corrections(spark, sf001))


def test_order_state(spark, sf001, folders):
    assert rows_of_spark(streams.stream_order_state(spark, folders)) == rows_of_spark(
        streams.stream_order_state(spark, sf001))


def test_zone_revenue(spark, sf001, folders):
    assert rows_of_spark(streams.stream_zone_hourly_revenue(spark, folders)) == rows_of_spark(
        streams.stream_zone_hourly_revenue(spark, sf001))

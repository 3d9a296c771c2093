"""Customer dimensions: worked example, idempotence, batch-by-batch equivalence, laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.operators import scd
from strata.operators.quality import GateFailed
from strata.operators.versions import VersionedTable
from strata.plans import customers, customers_sql
from strata.sources.tables import CUSTOMER_DIM_SCHEMA
from tests.compare import assert_same
from tests.conftest import duck

T = "2024-01-01"


@pytest.fixture
def example(spark):
    # made-up customers for the test
    dim = spark.createDataFrame([
        (11, 40, "Ines", "Graz", "Tours", "2018-04-02", "9999-12-31", True),
        (12, 41, "Oskar", "Linz", "Billing", "2020-09-14", "9999-12-31", True),
        (13, 42, "Maja", "Bern", "Repairs", "2021-11-30", "9999-12-31", True),
        (14, 43, "Piet", "Gent", None, "2022-02-08", "9999-12-31", True),
    ], CUSTOMER_DIM_SCHEMA)
    staged = spark.createDataFrame([
        (50, "Lena", "Basel", "Tours"),
        (43, "Piet", "Gent", "Repairs"),
        (41, "Oskar", "Wels", "Billing"),
        (40, "Ines", "Graz", "Tours"),
    ], "customer_id bigint, name string, city string, department string")
    return dim, staged


def _rows(df):
    return sorted(tuple(r) for r in df.select(*scd.DIM_COLUMNS).collect())


def test_worked_example(example):
    dim, staged = example
    got = _rows(scd.scd2_apply(dim, staged, T))
    assert got == [
        (11, 40, "Ines", "Graz", "Tours", "2018-04-02", "9999-12-31", True),
        (12, 41, "Oskar", "Linz", "Billing", "2020-09-14", T, False),
        (13, 42, "Maja", "Bern", "Repairs", "2021-11-30", "9999-12-31", True),
        (14, 43, "Piet", "Gent", None, "2022-02-08", T, False),
        (15, 41, "Oskar", "Wels", "Billing", T, "9999-12-31", True),
        (16, 43, "Piet", "Gent", "Repairs", T, "9999-12-31", True),
        (17, 50, "Lena", "Basel", "Tours", T, "9999-12-31", True),
    ]


def test_same_batch_twice_changes_nothing(spark, example):
    dim, staged = example
    once = scd.scd2_apply(dim, staged, T)
    once = spark.createDataFrame(once.collect(), once.schema)
    assert _rows(scd.scd2_apply(once, staged, T)) == _rows(once)


def test_name_only_change_and_null_tracking(spark, example):
    dim, _ = example
    staged = spark.createDataFrame([
        (42, "renamed", "Bern", "Repairs"),   # name only: nothing happens
        (41, "Oskar", "Linz", None),           # to NULL: a change
    ], "customer_id bigint, name string, city string, department string")
    out = _rows(scd.scd2_apply(dim, staged, T))
    assert (12, 41, "Oskar", "Linz", "Billing", "2020-09-14", T, False) in out
    assert (15, 41, "Oskar", "Linz", None, T, "9999-12-31", True) in out
    assert all(r[2] != "renamed" for r in out)


def test_conflicting_staged_rows_fail(spark, example):
    dim, _ = example
    staged = spark.createDataFrame([(40, "Ines", "A", "x"), (40, "Ines", "B", "x")],
                                   "customer_id bigint, name string, city string, department string")
    with pytest.raises(scd.StagingError):
        scd.scd2_apply(dim, staged, T)


def test_batch_before_current_start_fails(example):
    dim, staged = example
    with pytest.raises(scd.StagingError):
        scd.scd2_apply(dim, staged, "2020-06-01")


def test_merge_of_all_batches_equals_one_by_one(spark, sf001):
    """Set-based merge of 26 batches against applying them one after another."""
    dim = customers.dim(spark, sf001)
    updates = customers.updates(spark, sf001)
    merged = _rows(scd.scd2_merge(dim, updates))
    current = spark.createDataFrame(dim.collect(), dim.schema)
    dates = sorted(r[0] for r in updates.select("batch_date").distinct().collect())
    for d in dates:
        day = d.isoformat()
        step = scd.scd2_apply(current, scd.batch_rows(updates, day), day)
        current = spark.createDataFrame(step.collect(), step.schema)
    assert merged == _rows(current)


def test_after_batch_reads_intermediate_state(spark, sf001):
    dim = customers.dim(spark, sf001)
    updates = customers.updates(spark, sf001)
    full = scd.scd2_merge(dim, updates)
    day = "2024-03-04"
    upto = updates.filter(F.col("batch_date") <= F.lit(day).cast("date"))
    assert _rows(scd.after_batch(full, day)) == _rows(scd.scd2_merge(dim, upto))


def test_replay_is_resumable_and_idempotent(spark, sf001, tmp_path):
    dim = customers.dim(spark, sf001)
    updates = customers.updates(spark, sf001)
    table = VersionedTable(spark, str(tmp_path / "dim"))
    first = updates.filter(F.col("batch_date") < F.lit("2024-03-01").cast("date"))
    customers.replay(table, dim, first)  # stopped after February
    done = _rows(customers.replay(table, dim, updates))
    versions = table.latest()
    assert _rows(customers.replay(table, dim, updates)) == done
    assert table.latest() == versions  # nothing pending, nothing written
    assert done == _rows(scd.scd2_merge(dim, updates))


def test_integrity_of_replay_and_of_broken_dimensions(spark, sf001):
    checks = dict((n, v.collect()[0]["v"]) for n, v in
                  scd.integrity_checks(customers.replayed(spark, sf001)))
    assert checks == {"duplicate_keys": 0, "current_not_one": 0, "overlaps": 0, "open_end": 0,
                      "gaps": 0}
    # made-up broken rows: overlapping versions, a gap, two current rows, a repeated key
    broken = spark.createDataFrame([
        (1, 1, "a", "x", "d", "2020-01-01", "2021-01-01", False),
        (2, 1, "a", "y", "d", "2020-06-01", "9999-12-31", True),
        (3, 2, "b", "x", "d", "2020-01-01", "2020-05-01", False),
        (4, 2, "b", "y", "d", "2020-06-01", "9999-12-31", True),
        (4, 3, "c", "x", "d", "2020-01-01", "9999-12-31", True),
        (6, 3, "c", "y", "d", "2021-01-01", "9999-12-31", True),
    ], CUSTOMER_DIM_SCHEMA)
    got = dict((n, v.collect()[0]["v"]) for n, v in scd.integrity_checks(broken))
    assert got["duplicate_keys"] == 1
    assert got["current_not_one"] == 1
    assert got["overlaps"] == 2
    assert got["gaps"] == 2  # one real gap, and the overlapping pair of customer 1


def _scd3_brute_force(current, batches):
    state = {r["customer_id"]: dict(name=r["name"], city=r["city"], previous_city=None,
                                    department=r["department"], previous_department=None)
             for r in current}
    for _, rows in sorted(batches.items()):
        for r in rows:
            s = state.get(r["customer_id"])
            if s is None:
                state[r["customer_id"]] = dict(name=r["name"], city=r["city"], previous_city=None,
                                               department=r["department"],
                                               previous_department=None)
                continue
            s["name"] = r["name"]
            for a in ("city", "department"):
                if s[a] != r[a]:
                    s[f"previous_{a}"], s[a] = s[a], r[a]
    return sorted((k, v["name"], v["city"], v["previous_city"], v["department"],
                   v["previous_department"]) for k, v in state.items())


def test_scd3_equals_batch_by_batch(spark, sf001):
    cur = customers.current_rows(spark, sf001)
    upd = customers.updates(spark, sf001)
    batches: dict = {}
    for r in upd.distinct().collect():
        batches.setdefault(r["batch_date"], []).append(r)
    want = _scd3_brute_force(cur.collect(), batches)
    got = sorted(tuple(r) for r in scd.scd3_apply(cur, upd).collect())
    assert got == want


@pytest.mark.parametrize("job,sql", [
    (customers.scd2_apply, customers_sql.SCD2_FIRST_BATCH),
    (customers.merge_matched_update, customers_sql.MERGE_MATCHED_UPDATE),
    (customers.changed_customers_in_batch, customers_sql.CHANGED_CUSTOMERS_IN_BATCH),
    (customers.assign_sequential_keys, customers_sql.ASSIGN_SEQUENTIAL_KEYS),
    (customers.max_key, customers_sql.MAX_KEY),
    (customers.new_customers_in_batch, customers_sql.NEW_CUSTOMERS_IN_BATCH),
    (customers.scd1_apply, customers_sql.SCD1_APPLY),
])
def test_matches_reference_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), duck(sf01), sql)


def test_as_of_lookup(spark, sf001):
    replayed = customers.replayed(spark, sf001)
    day = dt.date(2024, 3, 31)
    rows = scd.as_of(replayed, day.isoformat()).collect()
    ids = [r["customer_id"] for r in rows]
    assert len(ids) == len(set(ids))
    for r in replayed.collect():
        valid = dt.date.fromisoformat(r["start_date"]) <= day < dt.date.fromisoformat(r["end_date"])
        assert valid == any(x["surrogate_key"] == r["surrogate_key"] for x in rows)


def test_replay_completes_over_what_a_stopped_write_left(spark, sf001, tmp_path):
    dim, updates = customers.dim(spark, sf001), customers.updates(spark, sf001)
    table = VersionedTable(spark, str(tmp_path / "dim"))
    table.write(dim, "WRITE")
    dim.limit(3).write.parquet(str(tmp_path / "dim" / "version=1"))  # written in part, never recorded
    assert _rows(customers.replay(table, dim, updates)) == _rows(scd.scd2_merge(dim, updates))
    again = VersionedTable(spark, str(tmp_path / "dim"))
    assert _rows(again.read(1)) == _rows(scd.scd2_merge(dim, updates))


def test_stored_type1_dimension_ignores_replayed_batches(spark, tmp_path):
    # made-up customers for the test
    stored = spark.createDataFrame([(1, "Ada", "Pisa", "Tours", None), (2, "Bo", "Riga", None, None)],
                                   "customer_id bigint, name string, city string, department string, updated_on date")
    batches = spark.createDataFrame([
        (1, "Ada", "Rome", "Tours", dt.date(2024, 1, 5)), (3, "Cy", "Oslo", "Sales", dt.date(2024, 1, 5)),
        (1, "Ada", None, "Sales", dt.date(2024, 1, 9)),
    ], "customer_id bigint, name string, city string, department string, batch_date date")
    table = VersionedTable(spark, str(tmp_path / "t"))
    table.write(stored, "WRITE")
    first, second = (batches.filter(F.col("batch_date") == d) for d in ("2024-01-05", "2024-01-09"))
    customers.merge_type1(table, first)
    customers.merge_type1(table, second)
    for again in (first, second, batches):
        got = customers.merge_type1(table, again)
    assert table.latest() == 2
    assert sorted(map(tuple, got.collect())) == [
        (1, "Ada", None, "Sales", dt.date(2024, 1, 9)), (2, "Bo", "Riga", None, None),
        (3, "Cy", "Oslo", "Sales", dt.date(2024, 1, 5))]


def test_unsound_dimension_fails_the_job_after_its_report(spark, example, tmp_path):
    dim, staged = example
    staged = staged.withColumn("batch_date", F.lit(T).cast("date"))
    sound = customers.replay_and_check(VersionedTable(spark, str(tmp_path / "a")), dim, staged, str(tmp_path / "ra"))
    assert sound.count() == 7
    twice = dim.unionByName(dim.filter("surrogate_key = 13"))
    with pytest.raises(GateFailed):
        customers.replay_and_check(VersionedTable(spark, str(tmp_path / "b")), twice, staged, str(tmp_path / "rb"))
    report = {r["check"]: r["passed"] for r in spark.read.parquet(str(tmp_path / "rb")).collect()}
    assert len(report) == 5 and not report["duplicate_keys"] and report["open_end"]

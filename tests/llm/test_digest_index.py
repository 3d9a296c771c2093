import hashlib
import re
import uuid
from collections import defaultdict

from strata.llm import batches
from strata.llm.digest_index import deduplicate
from tests.llm.rows import ODD, documents


def expected(rows):
    digest = lambda t: hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", t or "").encode()).hexdigest()
    groups, seen, out = defaultdict(list), set(), []
    for i, t in rows:
        groups[digest(t)].append(i)
    for i, t in rows:
        ids = groups[digest(t)]
        keep = min((x for x in ids if x is not None), default=None)
        first = keep == i and (i, digest(t)) not in seen
        seen.add((i, digest(t)))
        out.append((i, keep, len(ids), first, digest(t)))
    return sorted(out, key=str)


def test_against_plain_python(spark, monkeypatch):
    monkeypatch.setattr(batches, "LEAST_HOT_ROWS", 3)  # so that some groups take the way of large ones
    monkeypatch.setattr(batches, "MOST_HOT_KEYS", 10)
    rows = ODD + [(i, f"text  {i % 7}\t") for i in range(10, 60)] + [(i, "same") for i in range(60, 90)]
    got = deduplicate(documents(spark, rows), f"idx_{uuid.uuid4().hex}", 4).collect()
    assert sorted(map(tuple, got), key=str) == expected(rows)


def test_index_keeps_what_earlier_batches_brought(spark):
    table = f"idx_{uuid.uuid4().hex}"
    first, second = documents(spark, [(5, "a b"), (6, "c")]), documents(spark, [(1, "a  b"), (2, "d"), (9, "d")])
    deduplicate(first, table, 4).collect()
    assert {tuple(r)[:4] for r in deduplicate(second, table, 4).collect()} == {
        (1, 5, 1, False), (2, 2, 2, True), (9, 2, 2, False)}
    size = spark.table(table).count()
    again = {tuple(r)[:4] for r in deduplicate(second, table, 4).collect()}
    assert again == {(1, 5, 1, False), (2, 2, 2, True), (9, 2, 2, False)} and spark.table(table).count() == size == 3
    # a later batch may come under other settings
    assert deduplicate(documents(spark, [(3, "e")]).limit(1), table, 7).count() == 1
    assert deduplicate(second.limit(0), table, 4).count() == 0
    plan = spark.table(table).join(spark.table(table).withColumnRenamed("keep_id", "k").hint("merge"), "digest")
    assert "Exchange" not in plan._jdf.queryExecution().executedPlan().toString()

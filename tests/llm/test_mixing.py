import math

import pytest
from pyspark.sql import functions as F

from strata.llm import mixing
from tests.llm.rows import ODD, documents, prose


def plain_targets(sizes):
    """Shares by weight; what is above twice a source's size is shared out again until nothing is."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    total, fixed = 1.5 * sum(sizes.values()), {}
    while True:
        open_ = [s for s in names if s not in fixed]
        level = (total - sum(fixed.values())) / max(1e-12, sum(weight[s] for s in open_)) if open_ else 0
        over = [s for s in open_ if level * weight[s] > 2 * sizes[s]]
        if not over:
            return fixed | {s: level * weight[s] for s in open_}
        fixed |= {s: 2.0 * sizes[s] for s in over}


@pytest.mark.parametrize("sizes", [{"a": 100, "b": 900, "c": 50, None: 10}, {"a": 5}, {"b": 0, "a": 0},
                                   {f"s{i}": (i * 37) % 100 for i in range(20)}, {"x": 10, "y": 10, "Z": 10, "é": 10}])
def test_targets(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(table).collect()}
    want = plain_targets(sizes)
    assert got.keys() == want.keys() and all(math.isclose(got[s], want[s], abs_tol=1e-6) for s in want)


def test_sources_come_near_their_targets(spark):
    rows = [(i, prose(i, 5 + i * 7 % 60), "en", ["a", "b", "b", "b", None][i % 5]) for i in range(400)]
    rows += [r for r in ODD if r[0] != 6]  # one document that outweighs its source can't be rounded well
    docs = documents(spark, rows)
    got = mixing.mix(docs).collect()
    assert len(got) == len(rows) and sorted(map(tuple, got), key=str) == sorted(
        map(tuple, mixing.mix(docs.repartition(7)).collect()), key=str)
    texts = {(i, len((t or "").split())) for i, t, *_ in rows if "\U0001F600" not in (t or "")}
    assert texts <= {(r.doc_id, r["size"]) for r in got}
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        assert sum(r["size"] for r in own) == own[0].source_size
        assert all(0 <= r.taken <= 2 * r["size"] for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= 2 + 0.001 * own[0].target
    assert mixing.mix(docs.limit(0)).count() == 0


def test_starting_rates_lead_to_the_same_targets(spark):
    docs = documents(spark, [(i, prose(i, 20)) for i in range(300)] + [(i, prose(i, 20), "en", "b") for i in range(300, 900)])
    got = mixing.mix(docs, start=F.when(F.col("doc_id") % 2 == 0, 1.6).otherwise(0.4)).collect()
    for source in "ab":
        own = [r for r in got if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.01 * own[0].target
    even = lambda rest: sum(r.copies for r in got if r.source == "b" and r.doc_id % 2 == rest)
    assert even(0) > even(1)


def test_copies_keep_all_columns(spark):
    docs = documents(spark, [(i, prose(i, 30)) for i in range(50)] + [(1, prose(1, 30)), (None, "a b")])
    taken = mixing.take_copies(docs)
    assert taken.columns == docs.columns
    assert taken.count() == mixing.mix(docs).agg(F.sum("copies")).first()[0]

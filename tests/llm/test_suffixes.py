import glob
import random
import time
from collections import Counter

import numpy as np

from strata.llm import suffixes
from tests.llm.rows import ODD, documents, prose


def plain_result(rows):
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(t[p:p + 200] for _, t in texts for p in range(len(t) - 199))
    out = []
    for i, t in texts:
        gone = bytearray(len(t))
        for p in range(len(t) - 199):
            if seen[t[p:p + 200]] > 1:
                gone[p:p + 200] = b"\1" * 200
        spans = sum(g and not (p and gone[p - 1]) for p, g in enumerate(gone))
        out.append((i, len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone) if not g)))
    return sorted(out, key=str)


def check(spark, rows):
    got = [(*r[:4], bytes(r[4])) for r in suffixes.remove_repeats(documents(spark, rows)).collect()]
    assert sorted(got, key=str) == plain_result(rows)


def test_against_plain_python(spark):
    pick = random.Random(6)
    passages = [prose(i, 60) + " é 漢" for i in range(8)]
    rows = []
    for i in range(150):  # passages cut at any place, changed in places, and between other text
        text = []
        for _ in range(pick.randint(1, 4)):
            p = pick.choice(passages)
            a = pick.randint(0, 150)
            p = p[a:a + pick.choice([199, 200, 201, 210, 230, 400])]
            if pick.random() < 0.3:
                at = pick.randrange(len(p))
                p = p[:at] + "#" + p[at + 1:]
            text += [p, prose(pick.randint(0, 10**6), pick.choice([0, 1, 40]))]
        rows.append((i, "".join(text)))
    odd = [r if len(r[1] or "") < 50_000 else (r[0], r[1][:3_000]) for r in ODD]
    check(spark, rows + odd + [(900, "ab" * 300), (901, "b" + "ab" * 120), (902, passages[0][:199]), (902, "z" * 201)])


def test_no_documents_and_no_repeats(spark):
    assert suffixes.remove_repeats(documents(spark, [(1, "a")]).limit(0)).count() == 0
    check(spark, [(1, prose(1, 90)), (2, prose(2, 90))])


def test_very_long_texts(spark):
    long = prose(3, 200_000)
    got = {r["doc_id"]: r for r in suffixes.remove_repeats(documents(
        spark, [(1, long), (2, "#" + long[500:]), (3, "y" * 300_000)])).collect()}
    assert bytes(got[1]["kept"]).decode() == long[:500] and bytes(got[2]["kept"]) == b"#"
    assert got[3]["n_removed"] == 300_000 and got[3]["n_spans"] == 1


def test_steps_leave_no_shuffle_files(spark):
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    files = lambda: {f for d in folders for f in glob.glob(f"{d}/*/shuffle_*.data")}
    before = files()
    stored = suffixes._stored(spark.range(1000).repartition(7).selectExpr("id % 5 as k").distinct())
    until = time.time() + 10  # executors delete them a moment later
    while files() - before and time.time() < until:
        time.sleep(0.1)
    assert not files() - before
    assert stored.count() == 5


def test_texts_looked_at_together_give_what_each_gives_alone():
    texts = [t.encode() for t in (prose(1, 90), "", "ab" * 200, "a", prose(2, 300), "z" * 300)]
    data, begins = suffixes._joined(texts)
    places = np.array([len(t) - 199 for t in texts])
    together = list(zip(*(c.tolist() for c in suffixes.anchored_ranges(data, begins, places, 16))))
    cut = list(zip(*(c.tolist() for c in suffixes.cuts(np.frombuffer(data, np.uint8), begins))))
    for n, (text, at) in enumerate(zip(texts, begins.tolist())):
        alone = suffixes.anchored_ranges(text, np.array([0, len(text)]), places[n:n + 1], 16)
        assert [(a - at, b - at, g - at) for t, a, b, g in together if t == n] == list(zip(*(c.tolist() for c in alone[1:])))
        found, _ = suffixes.cuts(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
        assert [place - at for place, t in cut if t == n] == found.tolist()

import random
import re
from itertools import permutations

import numpy as np

from strata.llm import filter_audit
from tests.llm.rows import ODD, documents, prose

SPACE = r"[^\x20\x09-\x0D]+"


def failures(rows):
    """The filters each row fails, by plain Python."""
    out = []
    for i, text, *_ in rows:
        text, i = text or "", float("inf") if i is None else i
        words = re.findall(SPACE, text)
        smaller = [j for j, other, *_ in rows if (other or "") == text and j is not None and j < i]
        out.append({name for name, failed in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": bool(smaller)}.items() if failed})
    return out


def test_measures_against_plain_python():
    pick = random.Random(2)
    texts = ["", " ", "Aa aa Aa", "é É x y é", "漢字 \U0001F600#|"] + [
        "".join(pick.choices(["a", "b", "A", " ", "\n", "é", "$"], k=pick.randint(0, 400))) for _ in range(200)]
    got = filter_audit.measures(texts)
    for i, text in enumerate(texts):
        words = re.findall(SPACE, text)
        assert [got[c][i] for c in got] == [len(words), len(set(words)), len(text),
                                            len(re.findall("[A-Z]", text)), len(re.findall(r"[#$%&*|]", text))]


def test_a_word_is_new_once_in_each_text():
    data = np.frombuffer(b"ab cd ab ef", np.uint8)
    start, text = np.array([0, 3, 6, 9, 0]), np.array([0, 0, 0, 0, 1])
    new = filter_audit.distinct_words(data, start, start + 2, text)
    assert new[[1, 3, 4]].all() and new[0] != new[2]


def test_audit_against_plain_python(spark):
    long = [prose(i, 300) for i in range(6)] + [prose(9, 250) + " #", "Ab " * 300, prose(8, 220).title()]
    pick = random.Random(3)
    rows = [(i, pick.choice(long), "en", pick.choice(["a", "b", None, ""])) for i in range(80)]
    rows += [(i, t, "en", "odd") for i, t in ODD]
    marks = {i: (pick.randint(0, 1), pick.randint(0, 1)) for i in range(0, 80, 3)}
    labels = spark.createDataFrame([(i, q, t) for i, (q, t) in marks.items()], "doc_id long, quality int, toxic int")
    got = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:]
           for r in filter_audit.audit(documents(spark, rows), labels).collect()}
    failed, want = failures(rows), {}
    for part in {r[3] or "" for r in rows}:
        members = [(f, *marks.get(r[0], (0, 0))) for r, f in zip(rows, failed) if (r[3] or "") == part]
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = members
            for step, name in enumerate(order, 1):
                hit = [m for m in left if name in m[0]]
                before = sum(name in m[0] for m in members) - len(hit)
                left = [m for m in left if name not in m[0]]
                removed_by[name] += len(hit)
                want[part, "".join(order), step] = [
                    len(left), len(hit), before, sum(m[0] == {name} for m in members),
                    sum(m[1] for m in hit), sum(m[2] for m in hit)]
        for (p, order, step), row in want.items():
            if p == part:
                row.append(removed_by[order[step - 1]])
    assert got == {k: tuple(v) for k, v in want.items()}


def test_no_documents(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit(documents(spark, [(1, "a")]).limit(0), labels).count() == 0

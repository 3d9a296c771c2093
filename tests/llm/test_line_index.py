import random
from collections import defaultdict

import numpy as np

from strata.llm import line_index
from tests.llm.rows import ODD, documents, prose


def plain_result(rows):
    space, holders = " \t\n\v\f\r", defaultdict(set)
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    key = lambda line: line.strip(space).translate(lower)
    number = lambda i: line_index.NO_ID if i is None else i
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(number(i))
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) >= number(i)]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


def test_against_plain_python(spark, monkeypatch):
    monkeypatch.setattr(line_index, "SHARD_LINES", 50)
    monkeypatch.setattr(line_index, "LEAST_HOT_ROWS", 20)  # the most common lines take their own way
    monkeypatch.setattr(line_index, "MOST_HOT_KEYS", 100)
    pick = random.Random(4)
    lines = [prose(i, 4) for i in range(40)] + ["short", "", "ÉCOLE ouverte", "école ouverte"]
    rows = [(i, "\n".join(pick.choice([str.upper, str, "  {}\t\r".format])(pick.choice(lines))
                          for _ in range(pick.randint(1, 9)))) for i in range(150)]
    rows += [(i, "a line that all of them hold\n" + prose(i, 5)) for i in range(200, 260)] + ODD
    got = line_index.drop_repeated_lines(documents(spark, rows)).collect()
    assert sorted(map(tuple, got), key=str) == plain_result(rows)
    assert line_index.drop_repeated_lines(documents(spark, rows).limit(0)).count() == 0


def test_hash_is_perfect_and_minimal():
    keys = np.random.default_rng(1).integers(0, 1 << 63, (2, 5000), np.uint64)
    keys[0, :100] = 5  # keys that differ in one half only
    numbers = line_index.PerfectHash(*keys).numbers(*keys)
    assert sorted(numbers.tolist()) == list(range(5000))

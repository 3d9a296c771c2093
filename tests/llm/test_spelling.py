import random
import re
import zlib
from collections import Counter

from strata.llm import spelling
from tests.llm.rows import ODD, documents

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_words(rows, every):
    found = Counter()
    for i, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(LOWER)
            check = zlib.crc32(f"{'' if i is None else i}:{run}".encode())
            if check % every == 0:
                run = run[:check % len(run)] + run[check % len(run) + 1:]
            found[run] += 1
    return {w: n for w, n in found.items() if len(w) >= 5 and n >= 3}


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_groups(words):
    out, forms = {}, {}
    for w, n in words.items():
        close = [v for v in words if near(w, v)]
        best = min(close, key=lambda v: (-words[v], v), default=None)
        forms[w] = best if best and words[best] >= 2 * n else None
        out[w] = [n, len(close), forms[w], words[best] if forms[w] else None]
    for w in out:
        root = w
        while forms[root]:
            root = forms[root]
        out[w].append(root)
    return {w: tuple(v) for w, v in out.items()}


def test_against_plain_python(spark, monkeypatch):
    monkeypatch.setattr(spelling, "ROWS_TOGETHER", 500)
    monkeypatch.setattr(spelling, "SLIP_EVERY", 7)  # many slips
    pick = random.Random(5)
    known = ["".join(pick.choices("abé", k=pick.randint(4, 8))) for _ in range(150)] + ["aaaaaa", "Çaaaaa", "aaaaaaa"]
    rows = [(i, " ".join(pick.choices(known, [1 + k % 23 for k in range(len(known))], k=30)) + "9Ünï, X") for i in range(120)]
    rows += [r for r in ODD if len(r[1] or "") < 50_000 or " " not in r[1]] * 3 + [(9, "ÿÿÿÿÿ ÿÿÿÿŸ ab1cd")] * 4
    got = {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"])
           for r in spelling.spelling_groups(documents(spark, rows)).collect()}
    assert got == plain_groups(plain_words(rows, 7)) and any(v[4] != v[2] and v[2] for v in got.values())
    assert spelling.spelling_groups(documents(spark, rows).limit(0)).count() == 0


def test_acceptor_is_minimal():
    words = ["tap", "taps", "top", "tops", ""]
    acceptor = spelling.Acceptor(words)
    reached, todo, accepted = set(), [(0, "")], set()
    while todo:
        state, word = todo.pop()
        reached.add(state)
        accepted |= {word} if state in acceptor.final else set()
        todo += [(to, word + c) for c, to in acceptor.arcs[state].items()]
    assert accepted == set(words) and len(reached) == 5

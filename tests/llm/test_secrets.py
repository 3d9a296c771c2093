import hashlib
import re
import time

from strata.llm.secrets import find_secrets, linked_parts, plain_secrets
from tests.llm.rows import ODD, documents

# Made up for the tests; none of these opens anything.
KEY = "AKIA" + "ABCDEFGH12345678"
RANDOM = "q7Rt2Lx9Vb4Nm8Zc1Ks6Wd3P"


def kinds(spark, text):
    spans = find_secrets(documents(spark, [(1, text)])).first().spans
    return [s.split(":")[0] for s in spans.split(",") if s]


def test_plain_secrets_match_their_patterns(spark):
    text = (f'é password = "hunter22" token=abc secret=token: abcdef API_KEY:{"f" * 30} {KEY} AKIASHORT '
            + "0123456789abcdef" * 2 + " Passwd:x")
    want = []
    for kind, pattern, long_enough in [
            ("assign", r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
             lambda m: len(m[2]) >= 6),
            ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 24)]:
        want += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text) if long_enough(m)]
    order = ["assign", "access", "hex"]
    want.sort(key=lambda x: (x[0], order.index(x[1])))
    row = find_secrets(documents(spark, [(1, text)])).first()
    listed = ",".join(f"{k}:{a}:{b}" for a, k, b in want)
    assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
    assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(k == o for _, k, _ in want) for o in order)
    assert set(listed.split(",")) <= set(row.spans.split(","))


def test_weak_parts_are_reported_together_only(spark):
    assert kinds(spark, f"value {RANDOM} here") == []
    assert kinds(spark, "client_id: reader01 at https://db.example.com/x") == []
    assert kinds(spark, f"client_id: reader01\n{RANDOM}\nhttps://db.example.com/x") == ["identifier", "random", "endpoint"]
    assert kinds(spark, f"client_id: reader01 {'. ' * 300} {RANDOM}") == []


def test_one_string_is_not_two_parts(spark):
    assert kinds(spark, f"see https://docs.example.com/d/{RANDOM} for more") == []
    assert kinds(spark, f"client_id: {RANDOM}") == []
    assert kinds(spark, f"client_id: reader01, see https://docs.example.com/d/{RANDOM}") == ["identifier", "random"]


def test_odd_rows(spark):
    got = find_secrets(documents(spark, ODD)).collect()
    assert len(got) == len(ODD) and all(r.spans == "" for r in got)
    assert plain_secrets("") == []


def test_random_strings_inside_plain_secrets_are_not_parts():
    text = f"client_id: reader01 password={RANDOM} {RANDOM}x"
    spans = linked_parts(text, plain_secrets(text))
    assert [text[a:b] for a, kind, b in spans if kind == 4] == [RANDOM + "x"]


def test_thousands_of_secrets_in_one_text():
    text = "".join(f"password=hunter{i} q7Rt2Lx9Vb4Nm8Zc1Ks6Wd{i:06d} client_id: reader{i}\n" for i in range(20_000))
    begun = time.process_time()
    assert len(linked_parts(text, plain_secrets(text))) == 40_000
    assert time.process_time() - begun < 20   # comparing each pair takes minutes

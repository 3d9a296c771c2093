import random

import numpy as np
import xxhash

from strata.llm import simhash
from tests.llm.rows import ODD, documents, prose


def plain_fingerprint(text, width=3):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_components(ids, prints, radius=2):
    root = list(range(len(ids)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(ids)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= radius:
                root[find(i)] = find(j)
    least = {}
    for i, x in enumerate(ids):
        known = [y for y in (least.get(find(i)), x) if y is not None]
        least[find(i)] = min(known, default=None)
    return [least[find(i)] for i in range(len(ids))]


def test_fingerprint_matches_its_definition():
    for text in ["", "One", "one two", "A b C d", prose(3, 200), "É é", "same same same same"]:
        assert simhash.fingerprint(text) == plain_fingerprint(text)


def test_spark_hash_is_the_same(spark):
    got = spark.sql("select xxhash64('ab cd ef') h").first().h & (1 << 64) - 1
    assert got == xxhash.xxh64_intdigest(b"ab cd ef", 42)


def test_links_match_all_pairs(spark):
    pick = random.Random(5)
    values = {pick.getrandbits(64) for _ in range(60)} | {0, (1 << 64) - 1}
    for v in list(values)[:20]:
        for _ in range(40):  # dense groups, some of them larger than a node
            values.add(v ^ sum(1 << b for b in pick.sample(range(12), pick.randint(1, 4))))
    values = sorted(values)
    signed = [(int(np.uint64(v).view(np.int64)),) for v in values]
    for radius in (1, 2, 3):
        links = simhash.link_fingerprints(spark.createDataFrame(signed, "fp long"), radius).collect()
        got = sorted(tuple(sorted((r.a % (1 << 64), r.b % (1 << 64)))) for r in links)
        want = sorted((a, b) for i, a in enumerate(values) for b in values[i + 1:] if (a ^ b).bit_count() <= radius)
        assert got == want


def test_components_match_all_pairs(spark):
    base = prose(9, 400)
    near = [(100 + i, base.replace(" ", "  ", i) + f" tail{i}") for i in range(12)]
    rows = ODD + near + [(200, base), (201, base.upper())] + [(300 + i, prose(i, 6)) for i in range(30)]
    got = simhash.near_duplicates(documents(spark, rows)).collect()
    prints = [plain_fingerprint(t) for _, t in rows]
    want = [(i, f"{p:016x}", c) for (i, _), p, c in zip(rows, prints, plain_components([i for i, _ in rows], prints))]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_one_row_of_each_group_stays_with_all_columns(spark):
    docs = documents(spark, [(3, "a b c d"), (1, "A b c d"), (1, "A b c d"), (8, prose(1, 50)), (None, prose(2, 50))])
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [1, 8, None]
    assert simhash.keep_one_of_each_group(docs.limit(0)).count() == 0

import re

from strata.llm import decontaminate
from tests.llm.rows import ODD, documents, prose


def items(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def plain_similarity(item, text):
    """Greatest Jaccard similarity, repeats included, of an item to any window of its length."""
    words = lambda t: re.findall(r"[^\W_]+", t.lower())
    a, b = words(item), words(text)
    width = min(5, len(a))
    runs = lambda w: [tuple(w[i:i + width]) for i in range(len(w) - width + 1)]
    best = 0.0
    for at in range(max(1, len(b) - len(a) + 1)):
        x, y = runs(a), runs(b[at:at + len(a)])
        both = sum(min(x.count(s), y.count(s)) for s in set(x))
        best = max(best, both / max(1, len(x) + len(y) - both))
    return best


def test_against_all_windows(spark):
    bench = [(1, prose(1, 40)), (2, prose(2, 14)), (3, "Two words"), (4, None), (5, "!"), (6, prose(6, 60)), (6, prose(6, 60))]
    spoiled = prose(6, 60).split()
    spoiled[3] = "other"
    rows = [(10, prose(50, 30) + " " + prose(1, 40).upper().replace(" ", ", ") + " " + prose(51, 9)), (11, prose(2, 14)),
            (12, " ".join(spoiled)), (13, " ".join(prose(1, 40).split()[:20])), (14, "some two  WORDS here"),
            (15, prose(70, 500)), (16, prose(2, 14) + " " + prose(1, 40))] + ODD
    got = {(r.doc_id, r.item_id): r.similarity for r in decontaminate.find_passages(documents(spark, rows), items(spark, bench)).collect()}
    want = {(i, k) for i, t in rows for k, b in bench if b and b != "!" and t and len(t) < 10_000 and plain_similarity(b, t) >= 0.8}
    want.add((6, 1))  # the very long text begins with item 1; it is left out above for its size alone
    assert set(got) == want and {(10, 1), (11, 2), (12, 6), (14, 3), (16, 1), (16, 2)} <= want
    kept = decontaminate.drop_contaminated(documents(spark, rows), items(spark, bench))
    assert kept.count() == len(rows) - len({i for i, _ in want})
    assert decontaminate.find_passages(documents(spark, rows), items(spark, bench[:0])).count() == 0


def test_near_copies_of_repeated_and_templated_items(spark):
    template = prose(90, 40)
    bench = [(1, prose(6, 60)), (2, prose(6, 60))] + [(10 + i, template + " " + prose(100 + i, 20)) for i in range(12)]
    changed = lambda text, at: " ".join("other" if i == at else w for i, w in enumerate(text.split()))
    rows = [(1, changed(prose(6, 60), 30)), (2, changed(bench[5][1], 20)), (3, prose(95, 20) + " " + changed(bench[6][1], 50))]
    found = decontaminate.find_passages(documents(spark, rows), items(spark, bench)).collect()
    got = {(r.doc_id, r.item_id) for r in found}
    assert got == {(i, k) for i, t in rows for k, b in bench if plain_similarity(b, t) >= 0.8}
    assert {(1, 1), (1, 2), (2, 13), (3, 14)} <= got
    assert decontaminate.drop_contaminated(documents(spark, rows), items(spark, bench)).count() == 0


def test_index_finds_all_prints_within_the_radius():
    held = decontaminate.Benchmark([(i, prose(i, 30)) for i in range(400)])
    for index in (held.plain, held.weighted):
        for flips in range(0, 400, 7):
            target = index.prints[flips]
            for value in (target, target ^ 0xFFFFF, target ^ (0x1111111111111111 << 1)):
                near = [k for k, p in enumerate(index.prints) if int(p ^ value).bit_count() <= decontaminate.RADIUS]
                assert index.candidates(value).tolist() == near

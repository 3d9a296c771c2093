"""Groups of spelling variants: words that differ by one character, and the common form of each.

The vocabulary is an acceptor, an automaton that accepts exactly its words.
Composed with a transducer that makes one edit, and with the acceptor again, it
accepts the pairs of near words. The composition is worked through in parts.
One edit leaves either the first or the second half of a word untouched, so near
words meet in the part that belongs to that half: there the composition starts
from the state that the half leads to (or, for second halves, ends in), and only
what the other half may be is left to enumerate.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.batches import cut, read_documents

LETTERS = r"[A-Za-zÀ-ÿ]+"
LEAST_CHARS = 5
LEAST_COUNT = 3
MORE_COMMON = 2  # times that a form must be as common as the word
SLIP_EVERY = 97
# Words worked on together in a task, about; those of one part always are.
ROWS_TOGETHER = 50_000


def vocabulary(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``: words of at least ``LEAST_CHARS`` letters found ``LEAST_COUNT`` times or more.

    Words are runs of letters with A-Z in lower case. About one run in ``SLIP_EVERY``
    lacks a letter: a checksum of document id and run decides which and where, so
    the same documents always have the same slips. A null id is an empty one.
    """
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"),
                       F.explode(F.regexp_extract_all(lower, F.lit(LETTERS), F.lit(0))).alias("run"))
    checked = runs.select("run", F.crc32(F.concat("id", F.lit(":"), "run").cast("binary")).alias("check"))
    place = (F.col("check") % F.length("run")).cast("int")
    slipped = F.concat(F.substring("run", F.lit(1), place), F.substring("run", place + 2, F.length("run")))
    word = F.when(F.col("check") % SLIP_EVERY == 0, slipped).otherwise(F.col("run"))
    return (checked.select(word.alias("word")).filter(F.length("word") >= LEAST_CHARS)
            .groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= LEAST_COUNT))


class Acceptor:
    """The smallest automaton for a set of strings: states with equal futures are one state.

    ``arcs[state]`` maps characters to states, ``final`` holds the accepting
    states, and 0 is the start. Built from sorted strings, one after another:
    states that a new string leaves behind can't change any more and are merged.
    """

    def __init__(self, strings: Iterable[str]):
        self.arcs: list[dict[str, int]] = [{}]
        self.final: set[int] = set()
        known: dict[tuple, int] = {}
        path, before = [0], ""

        def merge(down_to: int) -> None:
            while len(path) > down_to + 1:
                state, c = path.pop(), before[len(path) - 1]
                same = known.setdefault((state in self.final, *self.arcs[state].items()), state)
                self.arcs[path[-1]][c] = same

        for string in sorted(strings):
            shared = next((i for i, (x, y) in enumerate(zip(before, string)) if x != y), min(len(before), len(string)))
            merge(shared)
            for c in string[shared:]:
                self.arcs.append({})
                self.arcs[path[-1]][c] = len(self.arcs) - 1
                path.append(len(self.arcs) - 1)
            self.final.add(path[-1])
            before = string
        merge(0)


def _spell(path: tuple) -> str:
    """The characters on a path of nested (path before, character) pairs."""
    chars = []
    while path:
        path, c = path
        chars.append(c)
    return "".join(reversed(chars))


def near_pairs(a: Acceptor, b: Acceptor, delete: bool) -> Iterator[tuple[str, str]]:
    """Strings x of ``a`` and y of ``b`` where one edit of x gives y.

    The edit leaves out a character, or else replaces one by a larger one, which
    gives each pair of one acceptor once. Walks the states of the composition: a
    state of ``a``, one of ``b`` and whether the edit was made.
    """
    todo = [(0, 0, (), None, None)]
    while todo:
        x, y, path, edit, last = todo.pop()
        if edit:
            if x in a.final and y in b.final:
                before, (c, d), after = _spell(edit[0]), edit[1], _spell(path)
                yield before + c + after, before + d + after
            todo.extend((to, b.arcs[y][c], (path, c), edit, None) for c, to in a.arcs[x].items() if c in b.arcs[y])
            continue
        for c, to in a.arcs[x].items():
            if not delete:
                todo.extend((to, other, (), (path, (c, d)), None) for d, other in b.arcs[y].items() if c < d)
            elif c != last:  # of equal characters in a row, leaving out any gives the same
                todo.append((to, y, (), (path, (c, "")), None))
            if c in b.arcs[y]:
                todo.append((to, b.arcs[y][c], (path, c), None, c))


def _part_pairs(side: int, length: int, half: str, words: list[str]) -> Iterator[tuple[str, str]]:
    """Near words among those of one part, which all begin (side 0) or end (side 1) with ``half``.

    Words of ``length`` characters are paired with each other and with shorter ones.
    """
    other = (lambda w: w[len(half):]) if side == 0 else (lambda w: w[:len(w) - len(half)])
    whole = (lambda rest: half + rest) if side == 0 else (lambda rest: rest + half)
    full = [other(w) for w in words if len(w) == length]
    short = [other(w) for w in words if len(w) < length]
    if not full or len(words) < 2:
        return
    acceptor, first = Acceptor(full), length // 2
    if len(full) > 1:
        yield from ((whole(x), whole(y)) for x, y in near_pairs(acceptor, acceptor, delete=False))
    if short:
        for x, y in near_pairs(acceptor, Acceptor(short), delete=True):
            x, y = whole(x), whole(y)
            if side == 0 or x[:first] != y[:first]:  # else they have met by their first half
                yield x, y


def _near_words(rows: pd.DataFrame) -> pd.DataFrame:
    """For each word of the parts in ``rows``: how many near words they hold, and the most common one."""
    parts, n, found = defaultdict(list), {}, {}
    for side, length, half, word, count in rows[["side", "length", "half", "word", "n"]].itertuples(index=False):
        parts[side, length, half].append(word)
        n[word] = count
    for part, words in parts.items():
        for x, y in _part_pairs(*part, words):
            for word, near in ((x, y), (y, x)):
                best = found.get(word)
                if best is None:
                    found[word] = [1, n[near], near]
                else:
                    best[0] += 1
                    if n[near] > best[1] or n[near] == best[1] and near < best[2]:
                        best[1:] = n[near], near
    return pd.DataFrame([(w, *best) for w, best in found.items()], columns=["word", "n_near", "form_n", "form"])


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near``, ``form_n`` and ``form`` for every word of ``words`` that has near words.

    Near words differ by exactly one inserted, deleted or replaced character.
    ``form`` is the most common of them, the first in code-point order among equals.
    """
    words = cut(words)
    size = F.length("word")
    parts = []
    for length in (size, size + 1):  # a word also meets those that are one longer
        first = F.floor(length / 2).cast("int")
        parts += [F.struct(F.lit(0).alias("side"), length.alias("length"), F.left("word", first).alias("half")),
                  F.struct(F.lit(1).alias("side"), length.alias("length"),
                           F.right("word", length - first).alias("half"))]
    dealt = words.select("word", "n", F.explode(F.array(*parts)).alias("p")).select("word", "n", "p.*")
    tasks = -(-words.count() * len(parts) // ROWS_TOGETHER) or 1
    found = dealt.groupBy(F.pmod(F.xxhash64("side", "length", "half"), F.lit(tasks)).alias("task")).applyInPandas(
        _near_words, "word string, n_near long, form_n long, form string")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.max("form_n").alias("form_n"),
                                     F.min_by("form", F.struct(-F.col("form_n"), "form")).alias("form"))


def roots(links: DataFrame) -> DataFrame:
    """``word`` and ``root`` for links (``word``, ``form``) that form no circle: the last form of each chain.

    Every round doubles how far a word looks ahead, so chains take few rounds.
    """
    ahead = cut(links.select("word", F.col("form").alias("root")))
    while True:
        on = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = cut(ahead.join(on, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if stepped.filter("moved").isEmpty():
            return stepped.drop("moved")
        ahead = stepped.drop("moved")


def spelling_groups(docs: DataFrame) -> DataFrame:
    """Every word of the vocabulary with its near words, its common form and the root of its group.

    Returns ``word``, ``n``, ``n_near``, ``form``, ``form_n`` and ``root``. The form is the
    most common near word if it is ``MORE_COMMON`` times as common as the word,
    else null; the root is reached by going from form to form, and is the word itself
    if it has none. Null and empty texts have no words; repeated rows count again.
    """
    words = cut(vocabulary(docs))
    near = words.join(near_words(words), "word", "left")
    common = F.col("form_n") >= MORE_COMMON * F.col("n")
    formed = cut(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                             F.when(common, F.col("form")).alias("form"), F.when(common, F.col("form_n")).alias("form_n")))
    return formed.join(roots(formed.filter(F.col("form").isNotNull())), "word", "left").withColumn(
        "root", F.coalesce("root", "word"))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return spelling_groups(read_documents(spark, data_dir)).select(
        "word", "form", "root", "n", "n_near", "form_n")

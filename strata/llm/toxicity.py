"""Toxicity of texts from a learned lexicon, tolerant of misspellings, in context.

Terms that mark toxic documents are learned from labels: words and stems whose
documents are toxic far more often than chance allows. An automaton over their
trie finds them in whole texts, also with letters changed (see ``lexicon``). The
words around each find then tell quotation from abuse: reported or quoted speech
counts less than a term that is simply used. How sure a plain, a misspelled and
a quoted find each are is measured on the labelled texts.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.batches import code_points, filter_by_text, read_documents, with_text_columns
from strata.llm.language import held_out
from strata.llm.lexicon import END, LexiconAutomaton, word_letters

# Labelled texts to learn from, about, of each label; drawn by a hash of the id.
TRAINING_TEXTS = 4_000
SHORTEST_STEM, LONGEST_STEM = 4, 12
MOST_TERMS = 500
# Toxic texts that have to hold a term, or a form of a stem, at least.
LEAST_TEXTS = 3
# Chance, over all candidates, of taking in a term that says nothing.
FALSE_TERM_CHANCE = 0.01
# Share of documents with a term that have to be toxic.
LEAST_SHARE = 0.8
# Characters on each side of a find that are read for signs of quotation and of abuse.
WINDOW = 60

# Signs of reported speech and of address, in English, German, French and Spanish.
REPORTING = re.compile(r"\b(?:said|says|called|calls|quote|quoted|wrote|writes|reported|term|word|sagte|schrieb|"
                       r"nannte|zitat|wort|dit|appelé|écrit|citation|mot|dijo|llamó|escribió|cita|palabra)\b", re.I)
ADDRESS = re.compile(r"\b(?:you|your|you're|du|dich|dein|ihr|tu|toi|vous|votre|tú|eres|usted)\b", re.I)
QUOTES = "\"“”„«»‘’"
PLAIN, MISSPELLED, QUOTED = 0, 1, 2


def quotation_score(text: str, begin: int, end: int) -> int:
    """Positive where the words around a find look like quotation, negative where they look like abuse."""
    before, after = text[max(0, begin - WINDOW):begin], text[end:end + WINDOW]
    opened = sum(before.count(q) for q in QUOTES) % 2 == 1 and any(q in after for q in QUOTES)
    return (2 * opened + len(REPORTING.findall(before)) + len(REPORTING.findall(after))
            - len(ADDRESS.findall(before)) - len(ADDRESS.findall(after)))


@dataclass
class ToxicityModel:
    automaton: LexiconAutomaton
    precision: np.ndarray   # chance that a document is toxic, by term
    kinds: np.ndarray       # the same for plain, misspelled and quoted finds
    without: float          # share of toxic documents among those without a find

    def finds(self, texts: list[str]) -> list[list[tuple[int, int]]]:
        """(term, kind) of every find, by text."""
        points, begins = code_points(texts)
        at, terms, wrong = self.automaton.find(word_letters(points))
        found: list[list[tuple[int, int]]] = [[] for _ in texts]
        owners = np.searchsorted(begins, at, "right") - 1
        for place, owner, term, bad in zip((at - begins[owners]).tolist(), owners.tolist(), terms.tolist(),
                                           wrong.tolist()):
            end = place + len(self.automaton.terms[term].removesuffix(END))
            quoted = quotation_score(texts[owner], place, end) >= 2
            found[owner].append((term, QUOTED if quoted else MISSPELLED if bad else PLAIN))
        return found

    def score(self, texts: list[str]) -> np.ndarray:
        """Chance that each text is toxic: that not all of its terms, each counted once, mislead."""
        scores = np.full(len(texts), self.without)
        for i, found in enumerate(self.finds(texts)):
            if found:
                kinds = {}
                for term, kind in found:
                    kinds[term] = min(kind, kinds.get(term, kind))
                used = [self.precision[t] * self.kinds[k] for t, k in kinds.items() if k != QUOTED]
                # quoted terms come from one source, so more of them are no more evidence
                quoted = [self.precision[t] * self.kinds[k] for t, k in kinds.items() if k == QUOTED]
                chances = used + ([max(quoted)] if quoted else [])
                scores[i] = max(self.without, 1 - np.prod(1 - np.array(chances)))
        return scores


def learn_terms(toxic: list[str], clean: list[str]) -> list[str]:
    """Words and stems that mark the toxic texts.

    Stems grow letter by letter while enough toxic texts hold them. A term has to
    be toxic more often than chance allows for the number of candidates, and to
    stand after different words, which terms of a copied passage do not.
    """
    base = len(toxic) / max(1, len(toxic) + len(clean))
    split = lambda text: [w + END for w in re.findall(r"[^\W\d_]+", text.lower())]
    least = max(LEAST_TEXTS, len(toxic) // 200)
    documents = [set(split(t)) for t in toxic]
    alive = None
    support: dict[str, int] = {}
    for length in range(SHORTEST_STEM, LONGEST_STEM + 2):
        counts: Counter[str] = Counter()
        for words in documents:
            counts.update({w[:length] for w in words if len(w) >= length and (
                alive is None or w[:length - 1] in alive)})
        alive = {s for s, n in counts.items() if n >= least}
        support |= {s: counts[s] for s in alive}
        if not alive:
            break
    against: Counter[str] = Counter()
    for text in clean:
        words = set(split(text))
        against.update({w[:k] for w in words for k in range(SHORTEST_STEM, min(len(w), LONGEST_STEM + 1) + 1)
                        if w[:k] in support} if support else ())
    # how much likelier the labels are with the stem than by chance; the strongest of a line of stems
    # stands for it, the longest where several are alike
    strength = {}
    for stem, n in support.items():
        share = n / (n + against[stem])
        if share >= LEAST_SHARE and share > base:
            strength[stem] = n * np.log(share / base) + (
                against[stem] * np.log((1 - share) / (1 - base)) if share < 1 else 0)
    chosen: list[str] = []
    related: set[str] = set()
    for stem in sorted(strength, key=lambda s: (-strength[s], -len(s), s)):
        if len(support) * np.exp(-strength[stem]) >= FALSE_TERM_CHANCE:
            break
        beginnings = {stem[:k] for k in range(SHORTEST_STEM, len(stem) + 1)}
        if stem not in related and not beginnings.intersection(chosen):
            chosen.append(stem)
            related |= beginnings
    if not chosen:
        return []
    before: dict[str, set[str]] = defaultdict(set)
    pattern = re.compile(r"(\S*)\s+(?=(" + "|".join(
        re.escape(c.removesuffix(END)) + r"\b" * c.endswith(END) for c in chosen) + "))", re.I)
    for text in toxic:
        for match in pattern.finditer(text):
            before[match[2].lower()].add(match[1])
    # a passage that many toxic texts copy is one piece of evidence, so places alike count once
    varied = [c for c in chosen if len(support) * np.exp(
        -strength[c] * min(1, len(before[c.removesuffix(END)]) / support[c])) < FALSE_TERM_CHANCE]
    return varied[:MOST_TERMS]


def stem_forms(terms: list[str], toxic: list[str]) -> list[tuple[str, int]]:
    """Whole words that begin with a stem in at least ``LEAST_TEXTS`` toxic texts, with the stem's place in ``terms``."""
    stems = {term: number for number, term in enumerate(terms) if not term.endswith(END)}
    counts: Counter[str] = Counter()
    for text in toxic if stems else ():
        counts.update(set(re.findall(r"[^\W\d_]+", text.lower())))
    return [(word, stems[word[:k]]) for word, n in sorted(counts.items()) if n >= LEAST_TEXTS
            for k in range(SHORTEST_STEM, min(len(word), LONGEST_STEM + 1) + 1) if word[:k] in stems]


def train(toxic: list[str], clean: list[str]) -> ToxicityModel:
    """A model of labelled texts."""
    terms = learn_terms(toxic, clean)
    model = ToxicityModel(LexiconAutomaton(terms, stem_forms(terms, toxic)), np.ones(len(terms)), np.ones(3), 0.0)
    by_term, by_kind, none = np.zeros((len(terms), 2)), np.zeros((3, 2)), np.zeros(2)
    for label, texts in ((1, toxic), (0, clean)):
        for at in range(0, len(texts), 200):
            for found in model.finds(texts[at:at + 200]):
                for term in {t for t, k in found if k == PLAIN}:
                    by_term[term, label] += 1
                if found:
                    by_kind[min(k for _, k in found), label] += 1
                else:
                    none[label] += 1
    # before any evidence plain finds are sure, misspelled ones likely and quoted ones unlikely to be abuse
    prior = np.array([[0.05, 1.0], [1.0, 3.0], [3.0, 1.0]])
    chance = lambda counts: counts[..., 1] / counts.sum(-1)
    model.precision = chance(by_term + prior[0])
    model.kinds = chance(by_kind + prior)
    model.without = float(min(0.49, (none[1] + 0.01) / (none.sum() + 1)))
    return model


def fit(docs: DataFrame, labels: DataFrame, most: int = TRAINING_TEXTS) -> ToxicityModel:
    """A model from about ``most`` texts of each label, outside the held-out fifth of documents.

    Without labelled texts the model knows no terms and gives every text the same score.
    """
    known = (labels.select("doc_id", "toxic").filter(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    counts = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    limit = F.when(F.col("toxic") == 1, most / max(1, counts.get(1, 0))).otherwise(most / max(1, counts.get(0, 0)))
    drawn = known.filter(F.pmod(F.xxhash64("doc_id", F.lit("toxicity")), F.lit(1 << 30)) < limit * (1 << 30))
    rows = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .join(F.broadcast(drawn), "doc_id").select("toxic", "text").distinct().collect())
    texts = {k: sorted(r.text for r in rows if r.toxic == k) for k in (0, 1)}
    return train(texts[1], texts[0])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every row of ``docs``.

    Whole texts are read, null as empty; only the text is used. Other columns
    are not read.
    """
    def compute(texts: list[str]) -> dict:
        return {"score": pa.array(model.score(texts), pa.float64())}

    return with_text_columns(docs, ["doc_id"], "text", "score double", compute).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Rows of ``docs``, with all their columns, that the model does not call toxic."""
    return filter_by_text(docs, "text", lambda texts: model.score(texts) < 0.5)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model of the ``labels`` table."""
    docs = read_documents(spark, data_dir)
    return score_toxicity(docs, fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))

"""Language of texts by averaged subword embeddings.

Each text is the average of the embeddings of its character n-grams, which are
hashed into a fixed number of rows; a linear softmax on top names the language.
Both are trained together by stochastic gradient descent. Since everything is
linear up to the softmax, a text is scored by adding up one row of language
scores per n-gram. Confidences are calibrated on texts held back from training,
which also set the level below which an answer should not be trusted.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.batches import code_points, read_documents, with_text_columns

NGRAMS = (1, 2, 3, 4)
BUCKETS = 1 << 14
DIMENSIONS = 16
# Labelled texts to learn from of each language, about; they are drawn by a hash of the id.
TEXTS_PER_LANGUAGE = 750
# Languages that can be learned; beyond these, the ones with the fewest texts are left out.
MOST_LANGUAGES = 400
EPOCHS = 12
RATE = 20.0
TRUSTED_ACCURACY = 0.99
UNKNOWN = "und"


def held_out(doc_id: Column) -> Column:
    """True for the fifth of documents that models are not trained on."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


@cache
def _letters() -> np.ndarray:
    """Lower-case form of each character if it is a letter, else 0; the last two planes with characters have no letters."""
    table = np.zeros(0x40000, np.uint32)
    for i in range(len(table)):
        c = chr(i)
        if c.isalpha():
            table[i] = ord(c.lower()[0])
    return table


def ngram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every n-gram of letters, and the index of its text; word bounds count as a letter."""
    points, begins = code_points(texts)
    letters = _letters()[np.minimum(points, 0x3FFFF)]
    owner = np.repeat(np.arange(len(texts)), np.diff(np.r_[begins, len(points)]))
    # white space and signs between words become one bound
    keep = (letters > 0) | np.r_[True, letters[:-1] > 0]
    letters, owner = letters[keep], owner[keep]
    buckets, owners = [], []
    code = np.zeros(len(letters), np.uint32)
    for n in range(1, max(NGRAMS) + 1):
        code = code[:len(letters) - n + 1] * np.uint32(0x01000193) ^ letters[n - 1:]
        if n in NGRAMS:
            mixed = (code ^ code >> np.uint32(15)) * np.uint32(0x2C1B3C6D)
            inside = letters[:len(code)] > 0
            inside |= letters[n - 1:] > 0
            inside &= owner[:len(code)] == owner[n - 1:]
            buckets.append((mixed >> np.uint32(18))[inside])
            owners.append(owner[:len(code)][inside])
    return np.concatenate(buckets), np.concatenate(owners)


def _sums(values: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    return np.stack([np.bincount(owner, values[:, k], n) for k in range(values.shape[1])], axis=1)


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray      # of each language, by n-gram bucket
    sharpness: float = 1.0  # calibrates the softmax
    trusted_from: float = 0.0

    def logits(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Language scores of each text and its number of n-grams."""
        totals, counts = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), np.int64)
        buckets, owner = ngram_buckets(texts)
        for at in range(0, len(owner), 500_000):
            b, o = buckets[at:at + 500_000], owner[at:at + 500_000]
            totals += _sums(self.scores[b], o, len(texts))
            counts += np.bincount(o, minlength=len(texts))
        return totals / np.maximum(counts, 1)[:, None], counts

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and calibrated confidence; ``und`` and 0 for a text without letters."""
        logits, counts = self.logits(texts)
        chance = _softmax(logits * self.sharpness)
        best = chance.argmax(1)
        names = [self.languages[k] if n else UNKNOWN for k, n in zip(best.tolist(), counts.tolist())]
        return names, np.where(counts > 0, chance.max(1), 0.0)


def _softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(1, keepdims=True))
    return raised / raised.sum(1, keepdims=True)


def train(bags: list[tuple[np.ndarray, np.ndarray]], labels: list[str], seed: int = 7) -> LanguageModel:
    """Fits embeddings and softmax to texts given as (buckets, their shares of the text)."""
    languages = sorted(set(labels))
    target = np.array([languages.index(x) for x in labels])
    random = np.random.default_rng(seed)
    embedding = random.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    softmax = random.normal(0, 0.1, (DIMENSIONS, len(languages)))
    order = random.permutation(len(bags))
    back = order[:len(bags) // 5]     # held back for calibration
    learn = order[len(bags) // 5:]
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        for i in random.permutation(learn):
            buckets, share = bags[i]
            mean = share @ embedding[buckets]
            error = _softmax((mean @ softmax)[None])[0]
            error[target[i]] -= 1
            change = softmax @ error
            softmax -= 0.02 * rate * np.outer(mean, error)
            embedding[buckets] -= rate * share[:, None] * change
    model = LanguageModel(languages, (embedding @ softmax).astype(np.float32))
    if len(back):
        logits = np.stack([bags[i][1] @ model.scores[bags[i][0]] for i in back])
        truth = target[back]
        loss = lambda s: -np.log(_softmax(logits * s)[np.arange(len(back)), truth] + 1e-12).mean()
        model.sharpness = float(min(np.geomspace(0.25, 16, 25), key=loss))
        chance = _softmax(logits * model.sharpness)
        sure = np.sort(chance.max(1))
        right = (chance.argmax(1) == truth)[np.argsort(chance.max(1))]
        accuracy = right[::-1].cumsum()[::-1] / np.arange(len(right), 0, -1)
        good = np.flatnonzero(accuracy >= TRUSTED_ACCURACY)
        model.trusted_from = float(sure[good[0]]) if len(good) else 1.0
    return model


def fit(docs: DataFrame, most: int = TEXTS_PER_LANGUAGE) -> LanguageModel | None:
    """A model from about ``most`` labelled texts of each language of ``docs``; None if there are none.

    A rare language is learned from all its texts. Only documents outside the
    held-out fifth are used. Executors reduce each text to its n-gram shares, at
    most ``BUCKETS`` numbers, and the driver trains on those.
    """
    labelled = docs.filter(~held_out(F.col("doc_id")) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    learned = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MOST_LANGUAGES)
    part = F.broadcast(learned.select("lang", (F.lit(most) / F.col("count") * (1 << 30)).alias("_part")))
    drawn = (labelled.select("doc_id", "lang", "text").join(part, "lang")
             .filter(F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1 << 30)) < F.col("_part")))

    def compute(texts: list[str]) -> dict:
        buckets, owner = ngram_buckets(texts)
        bags, shares = [], []
        for part in _by_text(buckets, owner, len(texts)):
            found, counts = np.unique(part, return_counts=True)
            bags.append(found.astype("<u2").tobytes())
            shares.append((counts / max(1, len(part))).astype("<f4").tobytes())
        return {"buckets": pa.array(bags, pa.binary()), "shares": pa.array(shares, pa.binary())}

    rows = with_text_columns(drawn, ["doc_id", "lang"], "text", "buckets binary, shares binary", compute).collect()
    rows = sorted((r for r in rows if r.buckets), key=lambda r: (r.doc_id is None, r.doc_id, r.lang, r.buckets))
    if not rows:
        return None
    return train([(np.frombuffer(r.buckets, "<u2"), np.frombuffer(r.shares, "<f4")) for r in rows],
                 [r.lang for r in rows])


def _by_text(values: np.ndarray, owner: np.ndarray, n: int) -> list[np.ndarray]:
    order = np.argsort(owner, kind="stable")
    return np.split(values[order], np.cumsum(np.bincount(owner, minlength=n))[:-1])


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred``, ``score`` and ``trusted`` for every row of ``docs``.

    Whole texts are read. A text that is null or has no letter is ``und`` with
    score 0, as is every text if there is no model. ``trusted`` tells whether the
    confidence reaches the level at which held-back texts were named rightly.
    """
    def compute(texts: list[str]) -> dict:
        if model is None:
            names, score = [UNKNOWN] * len(texts), np.zeros(len(texts))
        else:
            names, score = model.predict(texts)
        trusted = (score > 0) & (score >= (model.trusted_from if model else 1))
        return {"lang_pred": pa.array(names, pa.string()), "score": pa.array(score, pa.float64()),
                "trusted": pa.array(trusted, pa.bool_())}

    named = with_text_columns(docs, ["doc_id"], "text", "lang_pred string, score double, trusted boolean", compute)
    return named.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "trusted")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by a model of their own labels."""
    docs = read_documents(spark, data_dir)
    return identify_languages(docs, fit(docs))

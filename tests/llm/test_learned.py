"""Language and toxicity models: held-out accuracy, context, misspellings and odd rows."""

import random

import pytest

from strata.llm import language, toxicity
from strata.llm.lexicon import LexiconAutomaton, word_letters
from strata.llm.batches import code_points
from tests.llm.rows import ODD, documents, prose


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_automaton_accepts_just_the_words_within_its_edits():
    terms, pick = ["numpty$", "dolt$", "nincompoop$", "twerp$", "blith"], random.Random(2)
    words = ["numpty", "nunpty", "umpty", "numptyy", "nnumptyy", "dolt", "bolt", "nincmpop", "twrp", "blithering", "blit"]
    words += ["".join(pick.choice("numptywero") for _ in range(6)) for _ in range(2000)]
    points, begins = code_points(words)
    at, found, wrong = LexiconAutomaton(terms).find(word_letters(points))
    got = {words[begins.searchsorted(b)]: bool(w) for b, w in zip(at, wrong)}
    for word in words:
        whole = [edits(word, t[:-1]) for t in terms[:4] if edits(word, t[:-1]) <= len(t[:-1]) // 5]
        assert (word in got) == bool(whole or word.startswith("blith")), word
        if whole:
            assert got[word] == (min(whole) > 0)


@pytest.fixture(scope="module")
def abuse():
    """Made-up texts; the toxic ones hold mild insults among invented words."""
    pick, insults = random.Random(3), ["numpty", "nincompoop", "twerp"]
    toxic = []
    for i in range(200):
        words = prose(i, 40).split()
        words[pick.randrange(40)] = pick.choice(insults)
        toxic.append(" ".join(words))
    return toxicity.train(toxic, [prose(1000 + i, 40) for i in range(600)])


def test_terms_are_learned(abuse):
    assert sorted(abuse.automaton.terms) == ["nincompoop$", "numpty$", "twerp$"]


def test_abuse_misspelling_and_quotation(abuse):
    plain, wrong, quoted, clean, empty = abuse.score([
        "you are a twerp and that is that", "you are a n1ncompop and that is that",
        'the paper said he was called a "twerp" in a speech', "a quiet day", ""])
    assert plain > 0.9 and 0.5 <= wrong < plain and quoted < 0.5 and clean < 0.1 and empty < 0.1


def test_misspelled_forms_of_a_stem():
    """Made-up texts with a mild insult in two forms, which is learned as a stem."""
    pick, toxic = random.Random(4), []
    for i in range(200):
        words = prose(i, 40).split()
        words[pick.randrange(40)] = pick.choice(["muppet", "muppets"])
        toxic.append(" ".join(words))
    model = toxicity.train(toxic, [prose(1000 + i, 40) for i in range(600)])
    assert len(model.automaton.terms) == 1 and not model.automaton.terms[0].endswith("$")
    right, *wrong, clean = model.score(["you muppet", "you mupet", "you mpupet", "you muqpets", "a quiet day"])
    assert right > 0.9 and all(0.5 <= w < right for w in wrong) and clean < 0.1


def test_letters_that_changed_places_are_one_edit():
    points, begins = code_points(["idoit", "diiot", "idito", "odiit", "idoitt"])
    at, _, wrong = LexiconAutomaton(["idiot$"]).find(word_letters(points))
    assert begins.searchsorted(at).tolist() == [0, 1, 2] and wrong.all()


def test_toxicity_of_tables(spark, sf01):
    docs, labels = spark.read.parquet(f"{sf01}/documents.parquet"), spark.read.parquet(f"{sf01}/labels.parquet")
    model = toxicity.fit(docs, labels)
    rows = toxicity.score_toxicity(docs, model).join(labels, "doc_id").filter("held_out").collect()
    assert sum(r.predicted == r.toxic for r in rows) / len(rows) > 0.9
    odd = toxicity.score_toxicity(documents(spark, ODD), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 and r.predicted == 0 for r in odd)
    kept = toxicity.drop_toxic(documents(spark, ODD), model)
    assert kept.count() == len(ODD) and kept.columns == documents(spark, ODD).columns
    nothing = toxicity.fit(docs.limit(0), labels.limit(0))
    assert toxicity.score_toxicity(docs, nothing).filter("predicted = 1").count() == 0


def test_language_of_tables(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    model = language.fit(docs)
    rows = language.identify_languages(docs, model).join(docs.select("doc_id", "lang"), "doc_id").filter("held_out")
    rows = rows.collect()
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97
    odd = language.identify_languages(documents(spark, ODD + [(50, "12 :-)")]), model).collect()
    assert len(odd) == len(ODD) + 1
    assert {r.lang_pred for r in odd if r.doc_id in {1, 2, 3, 8, 50}} == {"und"}
    assert all(r.lang_pred != "und" for r in odd if r.doc_id in {4, 5, 6, 7})
    assert language.fit(docs.limit(0)) is None
    assert {r.lang_pred for r in language.identify_languages(documents(spark, ODD), None).collect()} == {"und"}


def test_a_rare_language_is_learned(spark):
    """Made-up texts; one in a hundred is in a script of its own."""
    rows = [(i, prose(i, 12), "xa") for i in range(3000)]
    rows += [(5000 + i, "".join(random.Random(i).choices("\U00030000\U00030001\U00030002 ", k=40)), "xb") for i in range(30)]
    model = language.fit(documents(spark, rows), 100)
    assert model.languages == ["xa", "xb"]
    assert model.predict(["\U00030000\U00030002", prose(9999, 12), "\U0001F600"])[0] == ["xb", "xa", "und"]

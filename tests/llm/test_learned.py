"""Operators that learn from labels: held-out accuracy and unusual rows, on made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from hostlake.llm import language_id, quality_grades, toxicity

SYLLABLES = {"xx": ["ka", "mo", "ti", "ru"], "yy": ["sche", "bur", "gel", "ö"]}


def sentence(pick, lang, words=40):
    return " ".join("".join(pick.choice(SYLLABLES[lang]) for _ in range(pick.randint(1, 4))) for _ in range(words))


def test_languages_of_held_out_texts(spark):
    pick = random.Random(1)
    rows = [(k, sentence(pick, lang := pick.choice("xy") * 2), lang) for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.learn_languages(docs.filter("doc_id < 200"))
    odd = spark.createDataFrame([(900, None, None), (901, "", None), (902, "12 ²!", None), (903, "KAMOTIRUKAMOTIRU", None), (904, "kamo " * 9000, "yy")], docs.schema)
    got = {r["doc_id"]: r for r in language_id.identify_languages(docs.unionByName(odd), model).collect()}
    assert all(got[k]["lang_pred"] == lang for k, _, lang in rows)
    assert [got[k]["lang_pred"] for k in range(900, 905)] == ["und", "und", "und", "xx", "xx"]
    assert all(0 <= r["score"] <= 1 for r in got.values())
    nothing = language_id.learn_languages(docs.filter("false"))
    assert {r["lang_pred"] for r in language_id.identify_languages(docs, nothing).collect()} == {"und"}


def test_a_rare_language_among_many(spark):
    """The sample holds few texts, and two languages share most words."""
    pick = random.Random(2)
    rows = [(k, sentence(pick, "xx"), f"x{k % 7}") for k in range(4000)] + [(9000 + k, sentence(pick, "yy"), "yy") for k in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.learn_languages(docs, sample_rows=500)
    assert model.languages == [*(f"x{k}" for k in range(7)), "yy"]
    texts = spark.createDataFrame([(k, sentence(pick, "yy")) for k in range(20)], "doc_id long, text string")
    assert {r["lang_pred"] for r in language_id.identify_languages(texts, model).collect()} == {"yy"}


def test_a_lexicon_of_many_terms(spark):
    """Every term that is precise enough is learned, however many there are. The words are made up."""
    pick = random.Random(3)
    word = lambda: "".join(pick.choices("bdgklmnprstvz", k=9))
    bad, good = [word() for _ in range(420)], [word() for _ in range(200)]
    rows = [(" ".join(pick.sample(bad, 30) * toxic + pick.choices(good, k=30)), toxic) for toxic in (0, 1) for _ in range(250)]
    terms = toxicity.learn_terms(spark.createDataFrame(rows, "text string, toxic int"))
    assert all(b in terms or any(t.endswith("*") and b.startswith(t[:-1]) for t in terms) for b in bad)
    assert not set(good) & set(terms)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_automaton_finds_words_within_one_edit():
    terms, pick = ["gribble", "snorf", "vek*", "zot"], random.Random(4)  # made-up terms of abuse
    automaton = toxicity.TermAutomaton(terms)
    words = ["vekolo", "zot", "zoot", "vek", "ve"]
    for _ in range(4000):
        word = list(pick.choice(["gribble", "snorf"]))
        for _ in range(pick.randint(0, 2)):
            place = pick.randrange(len(word))
            word[place : place + pick.randint(0, 1)] = pick.choice(["", "x", "b", "e"])
        words.append("".join(word) or "x")
    found = toxicity.find_terms(pa.array(words), automaton, automaton.classes())
    got = dict(zip(found.text.tolist(), found.edits.tolist()))
    for k, word in enumerate(words):
        near = min(edits(word, t) for t in ("gribble", "snorf"))
        assert got.get(k) == (0 if near == 0 or word == "zot" or word.startswith("vek") else 1 if near == 1 else None)


def test_toxicity_of_held_out_and_misspelled_texts(spark):
    pick, terms = random.Random(3), ["gribbler", "snorfle", "wozzock"]  # made-up terms of abuse
    rows, labels = [], []
    for k in range(400):
        words, bad = sentence(pick, pick.choice(["xx", "yy"])).split(), k % 5 == 0
        for _ in range(3 * bad):
            words[pick.randrange(len(words))] = pick.choice(terms)
        rows.append((k, " ".join(words)))
        labels.append((k, int(bad)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labelled = spark.createDataFrame(labels + [(None, 1), (5000, None)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, labelled.filter("doc_id < 300 or doc_id is null"))
    rest = sentence(pick, "xx")
    odd = [(900, None), (901, ""), (902, f"gribbller snorfe wozzok gribler {rest}"), (903, f'{rest} "a wozzock" {rest}')]
    got = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs.union(spark.createDataFrame(odd, docs.schema)), model).collect()}
    assert all((got[k] >= toxicity.THRESHOLD) == bool(bad) for k, bad in labels)
    assert got[900] < 0.5 and got[901] < 0.5 and got[902] >= toxicity.THRESHOLD and got[903] < got[902]
    assert toxicity.drop_toxic(docs, model).count() == 320
    nothing = toxicity.learn_toxicity(docs, labelled.filter("false"))
    assert toxicity.drop_toxic(docs, nothing).count() == 400


def test_misspelled_forms_of_a_stem_are_found(spark):
    pick, forms = random.Random(7), ["gribble", "gribbles", "gribbling", "gribbled"]  # made-up terms of abuse
    rows = [(k, f"{sentence(pick, 'xx')} {forms[k // 4 % 4] if k % 4 == 0 else ''}", int(k % 4 == 0)) for k in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(docs.drop("toxic"), docs.drop("text"))
    assert "grib*" in model.automaton.terms
    words = ["gribbler", "grabble", "gibbles", "fribbling", "grobbled", "grabbler"]  # made-up misspellings, the last with two edits
    found = toxicity.find_terms(pa.array(words), model.automaton, model.automaton.classes())
    assert dict(zip(found.text.tolist(), found.edits.tolist())) == {0: 0, 1: 1, 2: 1, 3: 1, 4: 1}


def test_grades_of_held_out_texts(spark):
    pick = random.Random(6)
    rows, ratings = [], []
    for k in range(450):
        grade = k % 3
        words = sentence(pick, "xx").split()
        rows.append((k, " ".join(w + "#%"[: 2 - grade] if pick.random() < 0.6 else w for w in words)))
        ratings.append((k, grade))
    docs = spark.createDataFrame(rows + [(900, None), (901, "a")], "doc_id long, text string")
    rated = spark.createDataFrame(ratings + [(900, None)], "doc_id long, grade int")
    model = quality_grades.learn_grades(docs, rated.filter("doc_id < 300"), 3)
    assert (np.diff(model.thresholds) > 0).all()
    got = {r["doc_id"]: r for r in quality_grades.grade_documents(docs, model).collect()}
    right = [round(got[k]["expected_grade"]) == grade for k, grade in ratings if k >= 300]
    assert np.mean(right) > 0.9
    assert all(1 >= r["at_least"][0] >= r["at_least"][1] >= 0 for r in got.values())
    unrated = quality_grades.learn_grades(docs, rated.filter("false"), 3)
    assert quality_grades.grade_documents(docs, unrated).first()["expected_grade"] == pytest.approx(1)

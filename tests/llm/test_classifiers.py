"""Held-out accuracy of the language and toxicity models, and odd rows."""

import random

import numpy as np
import pytest

from relgate.llm import language_id, toxicity


def sentence(rng, letters, n=12):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


def test_languages_of_held_out_texts(spark):
    # Made-up languages that share an alphabet but not its frequencies.
    rng = random.Random(1)
    alphabet = {"aa": "aaeehhllo", "bb": "eeooiirrtt", "cc": "ßüenrsst"}
    rows = [(i, sentence(rng, alphabet[lang]), lang) for i, lang in enumerate(sorted(alphabet) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(docs.where("doc_id % 2 = 0"))
    got = {r.doc_id: (r.lang_pred, r.score) for r in language_id.predictions(docs, model).collect()}
    assert np.mean([got[i][0] == lang for i, _, lang in rows if i % 2]) > 0.97
    assert all(0 <= score <= 1 for _, score in got.values())


def test_long_texts_are_counted_whole(monkeypatch):
    text = "Ab cé" * 50
    whole = np.sort(np.concatenate(list(language_id.ngram_buckets(text))))
    monkeypatch.setattr(language_id, "_SLICE", 7)
    assert (np.sort(np.concatenate(list(language_id.ngram_buckets(text)))) == whole).all()
    assert len(whole) == 3 * len(text) - 3


def test_languages_of_odd_rows(spark):
    rows = [(1, None, "aa", 0), (2, "", None, 0), (None, "123 !?", "aa", 0), (3, "abc", "aa", 1), (3, "abc", "aa", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    got = language_id.predictions(docs, language_id.fit(docs))
    assert sorted(r.lang_pred for r in got.collect()) == ["aa", "aa", "und", "und", "und"]
    nothing = language_id.fit(docs.limit(0))
    assert {r.lang_pred for r in language_id.predictions(docs, nothing).collect()} == {"und"}


def test_too_many_languages_are_refused(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError):
        language_id.fit(spark.createDataFrame([("x", "a"), ("y", "b")], "text string, lang string"))


def toxic_rows(n):
    # Made-up texts; "grumble" and "snarl" stand for toxic expressions.
    rng = random.Random(3)
    rows = []
    for i in range(n):
        words = sentence(rng, "abcdefgh", rng.randint(5, 80)).split()
        if i % 8 == 0:
            for _ in range(1 + len(words) // 20):
                words.insert(rng.randint(0, len(words)), rng.choice(["grumble", "Snarl!"]))
        rows.append((i, " ".join(words), int(i % 8 == 0)))
    return rows


def test_toxicity_of_held_out_texts(spark):
    rows = toxic_rows(1600)
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.where("doc_id < 800"))
    got = {r.doc_id: r.score for r in toxicity.scores(docs, model).collect()}
    found = np.array([[got[i] >= 0.5, toxic] for i, _, toxic in rows if i >= 800])
    assert found[found[:, 1] == 1, 0].mean() > 0.97
    assert found[found[:, 1] == 0, 0].mean() < 0.01


def test_toxicity_of_long_texts(spark):
    # Made-up texts of many different words; every twentieth word of the toxic one is a toxic expression.
    model = toxicity.fit(spark.createDataFrame(toxic_rows(800), "doc_id long, text string, toxic int"))
    plain = [f"word{i}" for i in range(5000)]
    toxic = [("grumble", "snarl")[i // 20 % 2] if i % 20 == 0 else word for i, word in enumerate(plain)]
    assert model.score(" ".join(plain)) < 0.5 <= model.score(" ".join(toxic))
    assert model.ratio(" ".join(toxic)) == pytest.approx(model.ratio(" ".join(toxic[:200])))


def test_endings_share_the_counts_of_their_stem(spark):
    # Made-up texts; "grumbl" stands for a toxic stem, and each of its endings occurs in one text only.
    rows = [(i, text.replace("grumble", f"grumbl{i}x").replace("Snarl!", f"grumbl{i}y"), toxic) for i, text, toxic in toxic_rows(800)]
    model = toxicity.fit(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    plain = "abc dah gefa cab hag bead fade " * 2
    assert model.score(plain + "grumbled") >= 0.5 > model.score(plain + "grand")


def test_slices_of_a_text_count_as_the_whole(monkeypatch):
    text = "Réeux, bo abcd abcdefghij; " * 30
    whole = np.hstack(list(toxicity.expressions(text)))
    assert whole.shape == (4, 120) and len(np.unique(whole)) == 4 + 5  # "réeux" has six bytes
    monkeypatch.setattr(toxicity, "_SLICE", 50)
    slices = list(toxicity.expressions(text))
    assert len(slices) > 5 and (np.hstack(slices) == whole).all()


def test_too_many_toxic_expressions_are_refused(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "MAX_EXPRESSIONS", 1)
    with pytest.raises(ValueError):
        toxicity.fit(spark.createDataFrame(toxic_rows(800), "doc_id long, text string, toxic int"))


def test_toxicity_of_odd_rows(spark):
    rows = [(1, None, 1), (2, "", 0), (None, "a b", None), (3, "x", 1), (3, "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    for known in (docs, docs.where("toxic = 1"), docs.limit(0)):
        got = toxicity.scores(docs, toxicity.fit(known)).collect()
        assert len(got) == 5 and all(0 <= r.score <= 1 for r in got)

"""Language identification on texts made up from small vocabularies."""

from __future__ import annotations

import random

import pytest

from feedyard.llm import language_id

# A few common words of each language; texts drawn from them are made up.
WORDS = {
    "en": "the of and that with from this have which their would there about water people",
    "de": "der die und nicht ein werden auch durch zwischen über können straße menschen wasser haus",
    "fr": "le les des une dans pour qui avec être plus sont cette même après où français",
    "es": "el los una para con más como pero sus está también años español mañana niño",
}


def text(pick, lang, n):
    return " ".join(pick.choices(WORDS[lang].split(), k=n))


@pytest.fixture(scope="module")
def model(spark):
    pick = random.Random(1)
    rows = [(text(pick, lang, 60), lang) for lang in WORDS for _ in range(30)] + [(None, "en"), ("no label", None), ("", "de")]
    return language_id.learn(spark.createDataFrame(rows, "text string, lang string"))


def test_held_out_accuracy(model):
    pick = random.Random(2)
    cases = [(text(pick, lang, pick.randrange(4, 200)), lang) for lang in WORDS for _ in range(50)]
    found = model.predict([t for t, _ in cases])
    assert sum(f[0] == lang for f, (_, lang) in zip(found, cases)) >= 0.97 * len(cases)
    assert sum(len(f[2]) == 1 for f in found) >= 0.95 * len(cases)


def test_mixture_proportions(model):
    pick = random.Random(3)
    (main, share, languages), = model.predict([text(pick, "de", 700) + " " + text(pick, "fr", 300)])
    assert (main, languages) == ("de", ["de", "fr"]) and 0.6 < share < 0.85


def test_rows(spark, model):
    rows = [(1, "the people of that water", "x"), (2, None, "x"), (3, "12 + 3 !!", "x"), (None, "die menschen und der", "x"),
            (1, "the people of that water", "x"), (4, "le français " * 20000, "x")]
    got = language_id.identify(spark.createDataFrame(rows, "doc_id long, text string, score string"), model).collect()
    assert sorted((r.doc_id or 0, r.lang_pred) for r in got) == [(0, "de"), (1, "en"), (1, "en"), (2, "und"), (3, "und"), (4, "fr")]
    assert all(0 <= r.score <= 1 for r in got)


def test_nothing_learned(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = language_id.learn(none)
    assert language_id.identify(none, model).collect() == []
    assert model.predict(["some text"]) == [("und", 0.0, [])]


def test_numerals_are_no_letters():
    assert [language_id.has_letter(t) for t in ("5 ² ½", "Ⅷ", "12 _ !", "a", "½ é")] == [False, False, False, True, True]

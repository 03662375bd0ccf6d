"""Mixing: classifier accuracy on held-out rows, targets that are met, odd rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from feedyard.llm import mixing

# Words made up for the test; each domain has some of its own.
OWN = {"sound": ["ruzo", "mila"], "poor": ["click", "here"], "hostile": ["grumf", "zark"]}


def rows(seed, n):
    pick, out = random.Random(seed), []
    for i in range(n):
        label = pick.choices(list(OWN), (6, 3, 1))[0]
        words = pick.choices(["alba", "beno", "cora", "dimo", "elgu"], k=40) + pick.choices(OWN[label], k=4)
        pick.shuffle(words)
        out.append((i, " ".join(words) + ("!!! ### " * 6 if label == "poor" else "."), label))
    return out


@pytest.fixture(scope="module")
def corpus(spark):
    made = rows(1, 900)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t, _ in made], "doc_id long, text string, draw string, copies int")
    labels = spark.createDataFrame([(i, label) for i, _, label in made if i % 2], "doc_id long, domain string")
    return docs, labels, {i: label for i, _, label in made}


def test_unlabelled_documents_get_their_domain(corpus):
    docs, labels, truth = corpus
    got = mixing.mixing_rates(docs, labels, {"sound": 1.0}).collect()
    right = [max(r.posterior, key=r.posterior.get) == truth[r.doc_id] for r in got if r.doc_id % 2 == 0]
    assert sum(right) >= 0.97 * len(right)
    assert all(abs(sum(r.posterior.values()) - 1) < 1e-9 for r in got)


@pytest.mark.parametrize("limit, targets", [(1.0, {"sound": 0.9, "poor": 0.1, "hostile": 0.0}), (3.0, {"sound": 0.4, "poor": 0.3, "hostile": 0.3})])
def test_expected_tokens_match_targets(corpus, limit, targets):
    docs, labels, _ = corpus
    got = mixing.mixing_rates(docs, labels, targets, limit).collect()
    assert all(0 <= r.rate <= limit and abs(r.copies - r.rate) < 1 for r in got)
    total = sum(r.rate * r.tokens for r in got)
    for name, share in targets.items():
        assert sum(r.rate * r.tokens * r.posterior[name] for r in got) / total == pytest.approx(share, abs=0.005)


def test_documents_that_stay(corpus):
    docs, labels, truth = corpus
    got = mixing.mixed(docs, labels, {"sound": 0.97, "poor": 0.03, "hostile": 0.0})
    assert got.columns == docs.columns
    left = [truth[r.doc_id] for r in got.collect()]
    scarce = mixing.mixed(docs, labels, {"sound": 0.2, "poor": 0.8, "hostile": 0.0}, whole_domain="sound").collect()
    assert [truth[r.doc_id] for r in scarce].count("sound") >= 0.99 * list(truth.values()).count("sound")
    assert left.count("sound") >= 0.99 * list(truth.values()).count("sound")
    assert left.count("hostile") <= 0.02 * list(truth.values()).count("hostile")
    repeated = mixing.mixed(docs, labels, {"sound": 0.4, "poor": 0.3, "hostile": 0.3}, limit=4.0)
    assert repeated.count() > repeated.distinct().count()


def test_short_texts_without_markers_stay(spark, corpus):
    docs, labels, _ = corpus
    short = spark.createDataFrame([(5000 + i, t, "x", 1) for i, t in enumerate(["Lumo.", "Nuta seva", "Ombra lina, tova fesa."])], docs.schema)
    got = mixing.mixing_rates(docs.unionByName(short), labels, mixing.TARGETS, whole_domain="sound").where("doc_id >= 5000").collect()
    assert len(got) == 3 and all(max(r.posterior, key=r.posterior.get) == "sound" for r in got)


def test_many_markers_of_one_language_leave_room_for_another(spark):
    pick, made = random.Random(4), []
    # Words made up for the test: seventy hostile ones in a common language, four in a rare one.
    plain = [f"{a}lba" for a in "abcdefghijklmnopqrstuvwxy"]
    common, rare = [f"{a}{b}grumf" for a in "abcdefg" for b in "abcdefghij"], ["zark", "zorp", "zilt", "zemu"]
    for i in range(1200):
        words = plain + (pick.sample(common, 28) if i % 8 == 0 else rare if i % 40 == 1 else [])
        made.append((i, " ".join(words), "hostile" if i % 8 == 0 or i % 40 == 1 else "sound"))
    docs = spark.createDataFrame([m[:2] for m in made], "doc_id long, text string")
    labels = spark.createDataFrame([(i, d) for i, _, d in made if i % 3], "doc_id long, domain string")
    got = {r.doc_id: r.posterior["hostile"] for r in mixing.mixing_rates(docs, labels, mixing.TARGETS).collect()}
    assert all((got[i] > 0.5) == (d == "hostile") for i, _, d in made)


def test_forms_of_a_hostile_word_add_up(spark):
    pick, made = random.Random(5), []
    for i in range(400):
        # A hostile word made up for the test, with another ending each time.
        ending = "".join(pick.choices("aeioubdglmnr", k=6))
        words = [f"{a}lba" for a in "abcdefghijklmnopqrstuvwxy"] + ([f"zark{ending}", f"zark{ending[::-1]}"] if i % 10 == 0 else [])
        made.append((i, " ".join(words), "hostile" if i % 10 == 0 else "sound"))
    docs = spark.createDataFrame([m[:2] for m in made], "doc_id long, text string")
    labels = spark.createDataFrame([(i, d) for i, _, d in made if i % 3], "doc_id long, domain string")
    got = {r.doc_id: r.posterior["hostile"] for r in mixing.mixing_rates(docs, labels, mixing.TARGETS).collect()}
    assert all((got[i] > 0.5) == (d == "hostile") for i, _, d in made)


def test_odd_rows(spark, corpus):
    _, labels, _ = corpus
    docs = spark.createDataFrame([(1, None), (None, "grumf zark"), (2, ""), (3, "alba " * 50000), (3, "alba"), (3, "alba")], "doc_id long, text string")
    assert mixing.mixing_rates(docs, labels, mixing.TARGETS).count() == 6
    unlabelled = mixing.mixing_rates(docs, labels.where("false"), mixing.TARGETS).collect()
    assert len(unlabelled) == 6 and all(r.rate == 1 and r.copies == 1 for r in unlabelled)
    assert mixing.mixed(docs.where("false"), labels, mixing.TARGETS).collect() == []


def test_parts_add_up(spark):
    got = spark.range(1).select(mixing.parts(F.array(F.lit(-3.0), F.lit(-1.0), F.lit(-1.1))).alias("p")).first().p
    assert sum(got) == mixing.STEPS and got[1] >= got[2] >= got[0]

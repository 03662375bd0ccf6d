"""The hidden Markov language model: exact recursions, plain sums and held-out texts."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from feedyard.llm.hidden_markov import Model, expected_counts, likelihoods
from feedyard.llm.language_model import document_probabilities, score

SCHEMA = "doc_id long, text string, learn boolean, score string"


def tiny_model(states: int = 3, symbols: int = 4) -> Model:
    rng = np.random.default_rng(0)
    return Model(rng.dirichlet(np.ones(states)), rng.dirichlet(np.ones(states), states), rng.dirichlet(np.ones(symbols), states).T)


def test_recursions_equal_the_sum_over_all_paths():
    model, rng = tiny_model(), np.random.default_rng(1)
    texts = [rng.integers(0, 4, n).astype(np.uint16) for n in (1, 4, 0, 3, 5, 2)]
    first, moves, symbols = np.zeros(3), np.zeros((3, 3)), np.zeros((4, 3))
    for text, found in zip(texts, likelihoods(model, texts)):
        paths = {}
        for path in itertools.product(range(3), repeat=len(text)) if len(text) else ():
            p = model.first[path[0]] * math.prod(model.moves[a, b] for a, b in itertools.pairwise(path))
            paths[path] = p * math.prod(model.symbols[x, s] for x, s in zip(text, path))
        total = sum(paths.values()) or 1.0
        assert math.isclose(found, math.log(total), abs_tol=1e-12)
        for path, p in paths.items():
            first[path[0]] += p / total
            for a, b in itertools.pairwise(path):
                moves[a, b] += p / total
            for x, s in zip(text, path):
                symbols[x, s] += p / total
    counts = expected_counts(model, texts)
    for ours, theirs in ((counts.first, first), (counts.moves, moves), (counts.symbols, symbols)):
        np.testing.assert_allclose(ours, theirs, atol=1e-12)


def test_a_long_text_does_not_underflow():
    text = np.zeros(30_000, np.uint16)
    found = likelihoods(tiny_model(), [text, text[:15_000]])
    assert np.isfinite(found).all() and math.isclose(found[0], 2 * found[1], rel_tol=1e-3)


def test_counts_and_plain_scores_equal_plain_python(spark):
    rows = [(1, "One two\tTWO\x0bthree", True, "x"), (2, None, True, "x"), (3, "two four five", False, None), (3, "", None, "x"),
            (None, "Ä ä one", True, "x"), (1, "One two\tTWO\x0bthree", True, "x")]
    def tokens(text):
        return ["".join(c.lower() if c.isascii() else c for c in w) for w in
                (text or "").replace("\t", " ").replace("\x0b", " ").split(" ") if w] + [None]
    count = Counter(t for _, text, learn, _ in rows if learn for t in tokens(text))
    total, distinct = sum(count.values()), len(count)
    expected = sorted((str(i), bool(learn), len(tokens(text)), sum(count[t] > 0 for t in tokens(text)), total,
                       round(sum(math.log10((count[t] + 1) / (total + distinct + 1)) for t in tokens(text)), 9))
                      for i, text, learn, _ in rows)
    got = score(spark.createDataFrame(rows, SCHEMA), F.col("learn")).collect()
    assert sorted((str(r.doc_id), r.train, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 9)) for r in got) == expected
    assert all(-1000 < r.score < 0 for r in got)


def test_nothing_to_learn_from(spark):
    rows = spark.createDataFrame([(1, "some words", False, ""), (2, None, None, "")], SCHEMA)
    got = score(rows, F.col("learn")).collect()
    assert {(r.n_known, r.train_tokens, r.base_score) for r in got} == {(0, 0, 0.0)}
    assert all(math.isfinite(r.score) and r.score < 0 for r in got)
    assert score(rows.limit(0), F.col("learn")).collect() == []


def test_states_tell_two_vocabularies_apart(spark):
    """Texts that keep to one of two made-up vocabularies are likelier than by word frequencies alone."""
    rng = random.Random(3)
    def text(k):
        return " ".join(f"{'ab'[k]}{rng.randrange(40)}" for _ in range(60))
    rows = [(i, text(i % 2), i % 5 > 0, None) for i in range(300)]
    got = score(spark.createDataFrame(rows, SCHEMA), F.col("learn")).where("not train").agg(F.sum("score"), F.sum("base_score")).first()
    # Knowing the vocabulary saves almost one bit a word: 60 texts of 60 words.
    assert got[0] - got[1] > 0.8 * 60 * 60 * math.log10(2)


def test_held_out_documents(spark, data_dir):
    held = document_probabilities(spark, f"{data_dir}/sf0.01").where("held_out").agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    assert (held[0] - held[1]) / held[2] > 0.2

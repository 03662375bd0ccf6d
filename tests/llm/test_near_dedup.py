"""Near duplicates against comparing all pairs, and signatures against true similarities."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from feedyard.llm import near_dedup


def plain_similarity(a, b):
    x, y = (Counter(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) for w in (a.lower().split(), b.lower().split()))
    return sum((x & y).values()) / sum((x | y).values())


def made_up_text(pick, n):
    return [f"w{pick.randrange(5000)}" for _ in range(n)]


def edited(pick, words, edits):
    words = list(words)
    for _ in range(edits):
        words[pick.randrange(len(words))] = f"e{pick.randrange(10 ** 6)}"
    return " ".join(words)


def test_similarities_count_repeats():
    pairs = [("a b c d e f", "a b c d e f g"), ("x " * 40, "x " * 30), ("a b", "a b"), ("a b", "a c"), ("é b c d e", "É b c d e"),
             ("a b", "x " * 30), ("a b c d e f g", "a b c d e f"), ("x " * 40, "x " * 40)]
    left, right = (pa.array([p[k] for p in pairs]) for k in (0, 1))
    assert near_dedup.similarities(left, right) == pytest.approx([plain_similarity(a, b) for a, b in pairs])


def test_signatures_estimate_weighted_similarity():
    pick = random.Random(4)
    base = made_up_text(pick, 60) + ["z"] * 80 + ["p", "q", "r", "s", "t"] * 12
    other = " ".join(base[:45] + ["z"] * 30 + base[140:190])
    size = 4000
    found = near_dedup.signatures([near_dedup.shingles(t) for t in (" ".join(base), other, "one")], size)
    assert np.isfinite(found.view(np.float64)).all()
    assert abs((found[0] == found[1]).mean() - plain_similarity(" ".join(base), other)) < 0.03
    assert (found[0] == found[2]).mean() == 0


def test_classes_against_all_pairs(spark):
    pick, texts = random.Random(9), []
    for size, copies, edits in ((200, 60, 4), (120, 10, 3), (300, 8, 14), (40, 5, 1)):
        base = made_up_text(pick, size)
        texts += [edited(pick, base, pick.randrange(edits + 1)) for _ in range(copies)]
    texts += [" ".join(made_up_text(pick, pick.randrange(1, 80))) for _ in range(40)]
    # Texts with a common passage but different ends, two of them with a near copy.
    passage = made_up_text(pick, 90)
    sharing = [passage + made_up_text(pick, 30) for _ in range(25)]
    texts += [" ".join(t) for t in sharing] + [edited(pick, t, 1) for t in sharing[:2]]
    texts += [None, "", " \n", "Same Words here", "same  words HERE", "a", "a", "long " * 30000]
    rows = [(1000 - i, t, "x") for i, t in enumerate(texts)] + [(None, "lost and found", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string")
    known = [(i, t) for i, t, _ in rows if t and t.split()]
    root = {i: i for i, _ in known}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for n, (i, a) in enumerate(known):
        for j, b in known[:n]:
            if find(i) != find(j) and plain_similarity(a, b) >= 0.8:
                root[find(i)] = find(j)
    groups = defaultdict(list)
    for i, _ in known:
        groups[find(i)].append(i)
    want = {i: (min(g), len(g), i == min(g)) for g in groups.values() for i in g if i is not None}
    want |= {i: (i, 1, True) for i, t, _ in rows if i is not None and not (t and t.split())}
    got = {r.doc_id: tuple(r)[1:] for r in near_dedup.near_duplicate_classes(docs).collect()}
    assert got.pop(None) == (None, 1, True)
    assert got == want
    left = near_dedup.without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {i for i, w in want.items() if w[2]} | {None}


def test_components(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(200, 201), (201, 200), (7, 7)]
    tables = near_dedup.Tables(spark)
    got = dict(map(tuple, near_dedup.components(spark.createDataFrame(edges, "a long, b long"), tables).collect()))
    assert got == {i: 0 for i in range(1, 61)} | {i: 100 for i in range(101, 140)} | {201: 200}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_dedup.near_duplicate_classes(docs).collect() == []


def test_texts_that_only_share_a_passage_are_not_compared_pair_by_pair(spark, monkeypatch):
    pick, compared, linked = random.Random(5), [], near_dedup.linked
    passage = made_up_text(pick, 90)
    texts = [" ".join(passage + made_up_text(pick, 30)) for _ in range(120)]
    texts.append(edited(pick, texts[7].split(), 1))
    monkeypatch.setattr(near_dedup, "linked", lambda pairs, texts: compared.append(pairs.count()) or linked(pairs, texts))
    found = near_dedup.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: i for i in range(120)} | {120: 7}
    assert sum(compared) < 4 * len(texts)


def test_sketches_never_part_similar_texts(spark):
    pick, rows = random.Random(6), []
    for n in (3, 20, 150, 3000):
        for edits in (0, 1, n // 60, n // 30):
            one = made_up_text(pick, n) + ["z"] * (n // 4)
            other = edited(pick, one, edits)
            found = [near_dedup.shingles(t) for t in (" ".join(one), other)]
            sides = [x for own, times in found for x in (near_dedup.sketched(own, times).tolist(), int(times.sum()))]
            rows.append((plain_similarity(" ".join(one), other), *sides))
    pairs = spark.createDataFrame(rows, "similarity double, s array<long>, n long, t array<long>, m long")
    similar = pairs.where(f"similarity >= {near_dedup.SIMILARITY}")
    assert similar.count() >= 8
    assert similar.where(~near_dedup.may_link("s", "n", "t", "m")).count() == 0


def test_shingles_of_one_passage_group_its_texts_once(spark):
    held = {1: "ab", 2: "ab", 3: "abc", 4: "a", 5: "cd", 6: "ab"}  # texts c and d are of one class
    rows = [(bucket, text.encode(), b"c" if text == "d" else text.encode()) for bucket, texts in held.items() for text in texts]
    members = spark.createDataFrame(rows, "bucket long, digest binary, class binary")
    got = sorted((r.bucket, bytes(r.digest).decode()) for r in near_dedup.several_once(members).collect())
    assert got == [(1, "a"), (1, "b"), (3, "a"), (3, "b"), (3, "c")]

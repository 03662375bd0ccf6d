"""Exact duplicates against grouping in plain Python."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pytest

from feedyard.llm import exact_dedup

ROWS = [(1, "A b"), (2, "a B"), (3, "É"), (4, "é"), (5, None), (6, ""), (7, "a b "), (8, "x" * 50000), (9, "X" * 50000),
        (10, "only"), (11, "twice"), (11, "twice"), (None, "lost"), (12, "LOST"), (None, "gone"), (None, "gone")]
ROWS += [(100 + i, "hot text") for i in range(200)]


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame([(*r, "c", 1) for r in ROWS], "doc_id long, text string, digest string, place int")


@pytest.mark.parametrize("words", [1, 1 << 17])
def test_report(docs, monkeypatch, words):
    monkeypatch.setattr(exact_dedup, "FILTER_WORDS", words)
    groups = defaultdict(list)
    for i, text in ROWS:
        groups[lowered(text)].append(i)
    want = Counter()
    for text, ids in groups.items():
        keep = max(ids, key=lambda i: -1 if i is None else i)
        left = [keep]
        for i in ids:
            kept = i in left
            if kept:
                left.remove(i)
            want[(i, keep, len(ids), kept, hashlib.sha256(text.encode()).hexdigest())] += 1
    assert Counter(map(tuple, exact_dedup.duplicate_report(docs).collect())) == want


def test_rows_that_stay(docs):
    got = exact_dedup.without_duplicates(docs)
    assert got.columns == docs.columns
    assert Counter(lowered(r.text) for r in got.collect()) == Counter({lowered(t) for _, t in ROWS})
    assert {r.doc_id for r in got.collect()} == {2, 3, 4, 6, 7, 9, 10, 11, 12, None, 299}


def test_empty_table(docs):
    assert exact_dedup.duplicate_report(docs.where("false")).collect() == []
    assert exact_dedup.without_duplicates(docs.where("false")).collect() == []

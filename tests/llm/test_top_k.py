"""Exact search against a plain loop over all pairs."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from feedyard.llm import top_k


def brute(rows, k):
    whole = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
             if v is not None and i is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for q, a in {(i, tuple(v)) for i, v in whole if i % 3 == 0}:
        scored = sorted((-max(-2 ** 63, min(2 ** 63 - 1, sum(x * y for x, y in zip(a, b)))), i)
                        for i, b in whole if i != q and len(a) == len(b))
        out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:k], 1)}
    return out


@pytest.mark.parametrize("block", [3, 10_000])
def test_against_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(top_k, "QUERY_BLOCK", block)
    monkeypatch.setattr(top_k, "CANDIDATE_BLOCK", block)
    monkeypatch.setattr(top_k, "FAN_IN", 2)
    pick = random.Random(5)
    rows = [(i, [pick.choice([-0.5, 0.25, 0.1, 0.7]) for _ in range(4)]) for i in range(60)]
    rows += [(100 + i, [0.5] * 4) for i in range(12)]  # ties
    rows += [(200, None), (201, [None, 1.0, 1.0, 1.0]), (202, [float("nan")] * 4), (203, [float("inf")] * 4),
             (204, [1e30, -1e30, 1.0, 0.0]), (300, [1.0, 2.0]), (303, [0.5, 0.5]), (None, [1.0] * 4), (306, [])]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, shard int")
    got = {tuple(r) for r in top_k.search(frame, F.col("vec_id") % 3 == 0, k=5).collect()}
    assert got == brute(rows, 5)


def test_empty_and_single(spark):
    frame = spark.createDataFrame([(3, [1.0])], "vec_id long, embedding array<float>")
    assert top_k.search(frame, F.lit(True)).collect() == []
    assert top_k.search(frame.where("false"), F.lit(True)).collect() == []

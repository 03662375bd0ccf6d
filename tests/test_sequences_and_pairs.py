"""Ordered per-key operators and the proximity pair join, against brute force.

Inputs hold one hot key with most of the rows, ties and NULLs.
"""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from feedyard.operators.sequence import gap_sessions, neighbor

T0 = dt.datetime(2024, 1, 1)


def _events(n=3000, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.7 else f"k{rnd.randrange(20)}"
        ts = T0 + dt.timedelta(minutes=rnd.randrange(60 * 24 * 20))
        rows.append((key, ts, f"e{i:05d}", rnd.choice([None, 1.0, 2.5])))
    return rows


def test_neighbor_matches_sorted_scan(spark):
    rows = _events()
    df = spark.createDataFrame(rows, "k string, ts timestamp, id string, v double").repartition(7)
    got = {r["id"]: (r["prev_id"], r["prev_exists"]) for r in
           neighbor(df, ["k"], ["ts", "id"], F.to_date("ts"), ["id"], "prev", "prev_").collect()}
    nxt = {r["id"]: r["next_ts"] for r in
           neighbor(df, ["k"], ["ts", "id"], F.to_date("ts"), ["ts"], "next", "next_").collect()}
    by_key = {}
    for k, ts, i, v in rows:
        by_key.setdefault(k, []).append((ts, i))
    for k, items in by_key.items():
        items.sort()
        for j, (ts, i) in enumerate(items):
            assert got[i] == ((items[j - 1][1], True) if j else (None, False))
            assert nxt[i] == (items[j + 1][0] if j + 1 < len(items) else None)


def test_gap_sessions_match_sorted_scan(spark):
    rows = _events()
    df = spark.createDataFrame(rows, "k string, ts timestamp, id string, v double").repartition(5)
    got = {r["id"]: r["session_start"] for r in
           gap_sessions(df, ["k"], "ts", "id", 6 * 3600, F.to_date("ts")).collect()}
    by_key = {}
    for k, ts, i, v in rows:
        by_key.setdefault(k, []).append((ts, i))
    for items in by_key.values():
        items.sort()
        start = None
        for j, (ts, i) in enumerate(items):
            if j == 0 or (ts - items[j - 1][0]).total_seconds() > 6 * 3600:
                start = ts
            assert got[i] == start


def test_cross_network_pairs_match_all_pairs(spark, monkeypatch):
    from feedyard.plans import quake_queries as qq

    rnd = random.Random(5)
    rows = []
    for i in range(400):
        lat = rnd.choice([rnd.uniform(-89.9, 89.9), 35.0 + rnd.uniform(-0.5, 0.5), 89.5])
        lon = rnd.choice([rnd.uniform(-180, 180), 179.9, -179.9])
        ts = T0 + dt.timedelta(seconds=rnd.randrange(600))
        rows.append((f"q{i:04d}", rnd.choice(["aa", "bb", "cc"]), ts, float(lat), float(lon)))
    cur = spark.createDataFrame(rows, "id string, net string, time timestamp, latitude float, longitude float")
    monkeypatch.setattr(qq, "current", lambda spark, root: cur)
    got = {(r["id_a"], r["id_b"]) for r in qq.quake_cross_network_duplicates(spark, "unused").collect()}

    def f32(x):
        import numpy as np
        return float(np.float32(x))

    want = set()
    for a in rows:
        for b in rows:
            if a[0] >= b[0] or a[1] == b[1] or abs((a[2] - b[2]).total_seconds()) > 16:
                continue
            la1, la2 = math.radians(f32(a[3])), math.radians(f32(b[3]))
            dl = math.radians(f32(b[4])) - math.radians(f32(a[4]))
            h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin(dl / 2) ** 2
            if 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h))) <= 100.0:
                want.add((a[0], b[0]))
    assert want and got == want

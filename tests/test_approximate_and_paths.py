"""Approximate jobs within their stated error, and leaf-path discovery against brute force."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from feedyard.plans import quake_queries as qq
from tests import brute


def test_distinct_events_within_five_percent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    hist = qq.history(spark, root).select("net", "time", "id").collect()
    exact = defaultdict(set)
    rows = Counter()
    for r in hist:
        key = (r["net"], r["time"].year if r["time"] else None)
        rows[key] += 1
        if r["id"] is not None:
            exact[key].add(r["id"])
    got = {(r["net"], r["year"]): (r["approx_ids"], r["rows"]) for r in qq.quake_distinct_events_approx(spark, root).collect()}
    assert set(got) == set(rows)
    for key, (approx, n) in got.items():
        assert n == rows[key]
        assert abs(approx - len(exact[key])) <= 0.05 * len(exact[key])


def test_percentiles_within_one_percent_of_rank(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    fact = qq.quake_fact_load(spark, root).select("mag_type", "mag").collect()
    groups = defaultdict(list)
    for r in fact:
        if r["mag"] is not None:
            groups[r["mag_type"]].append(r["mag"])
    got = {r["mag_type"]: r for r in qq.quake_magnitude_percentiles(spark, root).collect()}
    assert set(got) == set(groups)
    for t, mags in groups.items():
        mags.sort()
        n = len(mags)
        assert got[t]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact = math.ceil(q * n)
            slack = max(1, math.ceil(0.01 * n))
            allowed = set(mags[max(0, exact - 1 - slack):exact + slack])
            assert got[t][col] in allowed

"""The Spark jobs against plain-Python versions of the same rules.

Run over the smallest landed tables and over the odd copy, which carries
NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from feedyard.plans import jokes
from feedyard.plans import quake_queries as qq
from tests import brute

FOLDERS = ["sf0.001", "odd"]


def _root(data_dir, name):
    return os.path.join(data_dir, name)


@pytest.mark.parametrize("folder", FOLDERS)
def test_quake_fetch_outcomes(spark, data_dir, folder):
    root = _root(data_dir, folder)
    fetches = brute.rows(f"{root}/quake_responses.parquet")
    want = {k: v[0] for k, v in brute.quake_outcomes(fetches).items()}
    got = {r["fetch_id"]: r["outcome"] for r in qq.quake_fetch_outcomes(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_quake_fact_load(spark, data_dir, folder):
    root = _root(data_dir, folder)
    want = brute.quake_fact(brute.rows(f"{root}/quake_responses.parquet"))
    got = {r["id"]: (r["type"], r["status"], r["time"], r["mag"], r["mag_type"], r["updated_at"])
           for r in qq.quake_fact_load(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_quake_history_rows(spark, data_dir, folder):
    root = _root(data_dir, folder)
    outcomes = brute.quake_outcomes(brute.rows(f"{root}/quake_responses.parquet"))
    want = sum(len(recs) for o, recs in outcomes.values() if o in ("history_only", "warehouse"))
    hist = qq.quake_history_load(spark, root)
    assert hist.count() == want
    assert hist.filter("time_bucket = '2024'").count() == qq.quake_history_range_read(spark, root).count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_joke_load(spark, data_dir, folder):
    root = _root(data_dir, folder)
    want = brute.joke_table(brute.rows(f"{root}/joke_snapshot.parquet"),
                            brute.rows(f"{root}/joke_responses.parquet"))
    got = sorted(tuple(r) for r in jokes.joke_load(spark, root).collect())
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_joke_outcomes(spark, data_dir, folder):
    root = _root(data_dir, folder)
    want = {f["fetch_id"]: brute.joke_outcome(f) for f in brute.rows(f"{root}/joke_responses.parquet")}
    got = {r["fetch_id"]: r["outcome"] for r in jokes.joke_fetch_outcomes(spark, root).collect()}
    assert got == want

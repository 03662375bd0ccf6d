"""Keyed merge operators: the upsert rules, surrogate ids, lookups and checks."""

from __future__ import annotations

import datetime as dt

from feedyard.operators import checks
from feedyard.operators.keys import assign_ids, latest_per_key, lookup_key, upsert

T0 = dt.datetime(2024, 1, 1)
TARGET = "id bigint, k string, v string, created_at timestamp"


def _batch(spark, rows):
    df = spark.createDataFrame(rows, "k string, v string, run_seq bigint, load_ts timestamp")
    return latest_per_key(df, "k", ["run_seq"], ["v"])


def _table(df):
    return {r["id"]: (r["k"], r["v"], r["created_at"]) for r in df.collect()}


def test_upsert_rules(spark):
    target = spark.createDataFrame(
        [(1, "a", "old", T0), (2, "b", "keep", T0), (3, None, "nullkey", T0)], TARGET)
    t1, t2 = dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)
    batch = _batch(spark, [
        ("a", None, 10, t1),       # a matched key takes the batch value, even NULL
        ("n", "new1", 11, t1),     # a new key is inserted
        ("n", "new2", 12, t2),     # ... and the later run's value wins
        (None, "x", 13, t1),       # NULL keys are always inserted
        (None, "y", 14, t2),       # ... each as its own row
        ("", "empty", 15, t2),     # the empty string is an ordinary key
    ])
    out = _table(upsert(target, batch, "k", ["id", "k", "v", "created_at"],
                        surrogate="id", created="created_at"))
    assert out[1] == ("a", None, T0)            # id and created_at stay
    assert out[2] == ("b", "keep", T0)          # untouched keys stay
    assert out[3] == (None, "nullkey", T0)
    # new rows are numbered after the largest id by their first delivery
    assert out[4] == ("n", "new2", t1)
    assert out[5] == (None, "x", t1)
    assert out[6] == (None, "y", t2)
    assert out[7] == ("", "empty", t2)
    assert len(out) == 7


def test_upsert_keeps_newer_runs(spark):
    """A target row written by a later run is not undone by an older batch."""
    target = spark.createDataFrame([("e", "new", 20, T0)], "k string, v string, _run_seq bigint, upd timestamp")
    batch = _batch(spark, [("e", "old", 10, dt.datetime(2023, 1, 1))])
    out = upsert(target, batch, "k", ["k", "v", "upd"], updated="upd").collect()
    assert [(r["k"], r["v"], r["upd"]) for r in out] == [("e", "new", T0)]


def test_upsert_twice_changes_nothing_but_update_time(spark):
    target = spark.createDataFrame([], "k string, v string, upd timestamp")
    rows = [("a", "1", 1, T0), ("b", None, 2, T0)]
    once = upsert(target, _batch(spark, rows), "k", ["k", "v", "upd"], updated="upd")
    again = upsert(once, _batch(spark, [("a", "1", 3, dt.datetime(2025, 1, 1))]), "k", ["k", "v", "upd"],
                   updated="upd")
    got = {r["k"]: (r["v"], r["upd"]) for r in again.collect()}
    assert got == {"a": ("1", dt.datetime(2025, 1, 1)), "b": (None, T0)}


def test_assign_ids_do_not_depend_on_partitions(spark):
    rows = [(i * 7 % 1000, f"r{i}") for i in range(1000)]
    df = spark.createDataFrame(rows, "order_key long, name string")
    expected = {name: rank + 101 for rank, (_, name) in enumerate(sorted(rows))}
    for parts in (1, 3, 17):
        out = assign_ids(df.repartition(parts), "order_key", 100, "id")
        assert {r["name"]: r["id"] for r in out.collect()} == expected


def test_latest_per_key_hot_key(spark):
    """One key holding most rows still collapses to its latest and first delivery."""
    rows = [("hot", str(i), i, T0 + dt.timedelta(seconds=i)) for i in range(5000)]
    rows += [("cold", "c", 1, T0)]
    df = spark.createDataFrame(rows, "k string, v string, run_seq bigint, load_ts timestamp").repartition(8)
    got = {r["k"]: (r["v"], r["_created"], r["_updated"]) for r in latest_per_key(df, "k", ["run_seq"], ["v"]).collect()}
    assert got["hot"] == ("4999", T0, T0 + dt.timedelta(seconds=4999))
    assert got["cold"] == ("c", T0, T0)


def test_lookup_key(spark):
    rows = spark.createDataFrame([("a",), (None,), ("z",)], "k string")
    parent = spark.createDataFrame([(1, "a"), (2, "b")], "id long, k string")
    got = sorted((r["k"] or "", r["uid"]) for r in lookup_key(rows, parent, "k", "id", "uid").collect())
    assert got == [("", None), ("a", 1), ("z", None)]


def test_checks(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k int")
    parent = spark.createDataFrame([(2,)], "k int")
    report = {r["check"]: r["violations"] for r in checks.integrity_report(spark, [
        ("repeated", checks.rows_with_repeated_key(df, "k")),
        ("nulls", checks.null_keys(df, "k")),
        ("orphans", checks.orphans(df, parent, "k")),
    ]).collect()}
    assert report == {"repeated": 2, "nulls": 1, "orphans": 2}


def test_key_report_in_one_pass(spark):
    parent = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "id string")
    child = spark.createDataFrame([("a",), ("c",), ("c",), (None,)], "event_id string")
    report = checks.key_report(spark, {"p": (parent, "id", "ev"), "c": (child, "event_id", "ev")}, [
        ("p_unique", "unique", "p", None), ("p_not_null", "not_null", "p", None),
        ("c_unique", "unique", "c", None), ("c_has_parent", "has_parent", "c", "p")])
    got = {r["check"]: r["violations"] for r in report.collect()}
    assert got == {"p_unique": 2, "p_not_null": 1, "c_unique": 2, "c_has_parent": 2}

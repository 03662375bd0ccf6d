"""Replayed and withdrawn events against plain Python, and what a replay leaves in the tables."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from feedyard.plans import quake_load, quake_retractions
from feedyard.plans.quake_replay import quake_quarantine_replay, replay
from feedyard.sources.landed import RESPONSES_DDL
from tests import brute
from tests.test_repeated_loads import HEADER, fetch, quake


def warehouse_runs(fetches):
    outcomes = brute.quake_outcomes(fetches)
    return [(f, outcomes[f["fetch_id"]][1]) for f in sorted(fetches, key=lambda f: f["run_seq"]) if outcomes[f["fetch_id"]][0] == "warehouse"]


def plain_replay(fetches):
    """id -> (action, run_seq, mag, place, updated_at)"""
    written = {r["id"]: f["run_seq"] for f, records in warehouse_runs(fetches) for r in records}
    outcomes, out = brute.quake_outcomes(fetches), {}
    for f in sorted(fetches, key=lambda f: f["run_seq"]):
        outcome, records = outcomes[f["fetch_id"]]
        if outcome not in ("undecodable", "history_only") or f["run_date"] < brute.CUTOFF or not set(brute.FEED) <= set(brute.parse_quake(f["body"])[0]):
            continue
        forms = defaultdict(set)
        for r in records:
            forms[r["id"]].add(tuple(r.values()))
        for r in records:
            if r["id"] is not None and brute.storable(r) and len(forms[r["id"]]) == 1 and written.get(r["id"], -1) < f["run_seq"]:
                out[r["id"]] = ("updated" if r["id"] in written else "inserted", f["run_seq"], brute.f32(r["mag"]), r["place"], f["load_ts"])
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_replay_equals_plain_python(spark, data_dir, folder):
    got = quake_quarantine_replay(spark, f"{data_dir}/{folder}").collect()
    expected = plain_replay(brute.rows(f"{data_dir}/{folder}/quake_responses.parquet"))
    assert len(got) == len(expected) > 0
    assert {r.id: (r.action, r.run_seq, r.mag, r.place, r.updated_at) for r in got} == expected


def test_a_second_replay_changes_nothing(spark, tmp_root):
    """Made-up runs: the second has a bad number, a contradiction, a missing id and events older and newer than other runs'."""
    def line(event, mag="1"):
        return f'2024-02-28T00:00:00Z,1,2,3,{mag},ml,,,,,us,{event},2024-02-28T01:00:00Z,"here",earthquake,,,,,reviewed,us,us'

    body = "\n".join([HEADER, line("a"), line("c"), line("new"), line("new"), line("bad", "x"), line("two", "1"), line("two", "2"), line("")])
    responses = spark.createDataFrame([quake(0, "a"), fetch(1, body), quake(2, "c")], RESPONSES_DDL)
    load = quake_load.run_quakes(responses, tmp_root)["load"]
    for _ in range(2):
        assert sorted((r.id, r.action, r.run_seq) for r in replay(spark, tmp_root, load).collect()) == [("a", "updated", 1), ("new", "inserted", 1)]
        current = {r.id: r.mag for r in quake_load.read_warehouse(spark, tmp_root).collect()}
        assert current == {"a": 1.0, "c": 4.5, "new": 1.0}
        assert Counter(r.id for r in quake_load.read_history(spark, tmp_root).collect()) == {"a": 2, "c": 2, "new": 2}
        reasons = Counter(r.reason for r in spark.read.parquet(f"{tmp_root}/rejected_records").collect())
        assert reasons == {"field": 1, "conflicting_id": 2, "null_id": 1}


@pytest.mark.parametrize("parts", [1, 1024])
def test_withdrawn_events_equal_plain_python(spark, data_dir, monkeypatch, parts):
    monkeypatch.setattr(quake_retractions, "RUNS", parts)
    runs = warehouse_runs(brute.rows(f"{data_dir}/sf0.001/quake_responses.parquet"))
    by_date, last = defaultdict(list), {}
    for f, records in runs:
        by_date[f["run_date"]].append((f, {r["id"] for r in records}))
        last |= {r["id"]: (f, r) for r in records}
    listed = set().union(*(of_date[-1][1] for of_date in by_date.values()))
    expected = []
    for event in last.keys() - listed:
        f, r = last[event]
        later = [g for g, _ in by_date[f["run_date"]] if g["run_seq"] > f["run_seq"]]
        expected.append((event, f["run_seq"], f["run_date"], len(later), later[0]["load_ts"], brute.instant(r["time"]) if r["time"] else None,
                         brute.f32(r["mag"]), r["place"]))
    got = quake_retractions.quake_retracted_events(spark, f"{data_dir}/sf0.001").collect()
    assert sorted(map(tuple, got)) == sorted(expected)

"""Backfilled runs against plain Python, and what they leave in the tables."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from feedyard.plans import quake_load
from feedyard.plans.quake_backfill import backfill_runs, load_backfill, quake_gap_backfill
from feedyard.sources.landed import RESPONSES_DDL
from tests import brute
from tests.test_repeated_loads import HEADER, quake

ORDER = [c for c in brute.FEED]


def plain_backfill(fetches: list[dict], downloads: list[dict]) -> list[tuple]:
    days = [f["run_date"] for f in fetches]
    fetched = {f["run_date"] for f in fetches if f["http_status"] == 200}
    runs = defaultdict(list)
    for d in downloads:
        header, records = brute.parse_quake(d["body"]) if d["http_status"] == 200 else (None, [])
        if records and set(brute.FEED) <= set(header) and all(brute.storable(r) for r in records):
            for r in records:
                day = r["time"] and brute.instant(r["time"]).date() + dt.timedelta(days=2)
                if day and min(days) <= day <= max(days) and day not in fetched:
                    runs[day].append(r)
    out = []
    for rank, day in enumerate(sorted(runs), 1):
        ids = [r["id"] for r in runs[day]]
        whole = day >= brute.CUTOFF and None not in ids and len(set(ids)) == len(ids)
        for r in runs[day]:
            values = [brute.f32(r[c]) if c in brute.NUMERIC else r[c] and brute.instant(r[c]) if c in ("time", "updated") else r[c] for c in ORDER]
            out.append((day, max(f["run_seq"] for f in fetches) + rank, whole, *values))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_backfill_equals_plain_python(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    rows = [tuple(r) for r in quake_gap_backfill(spark, root).collect()]
    expected = plain_backfill(brute.rows(f"{root}/quake_responses.parquet"), brute.rows(f"{root}/probe_responses.parquet"))
    assert len(rows) > 0 and sorted(map(repr, rows)) == sorted(map(repr, expected))


def test_filled_days_reach_both_tables_once(spark, tmp_root):
    """Made-up runs of 1 and 4 March leave two days to fill, one of them with a repeated event."""
    responses = spark.createDataFrame([quake(0, "a"), quake(3, "b")], RESPONSES_DDL)
    lines = [f'{day}T00:00:00Z,1,2,3,4.5,ml,,,,,us,{event},{day}T01:00:00Z,"here",earthquake,,,,,reviewed,us,us'
             for day, event in (("2024-02-28", "x"), ("2024-02-29", "c"), ("2024-03-01", "d"), ("2024-03-01", "d"), ("2030-01-01", "y"))]
    download = [(dt.datetime(2025, 1, 1), 200, "\n".join([HEADER, *lines]))]
    quake_load.run_quakes(responses, tmp_root)
    rows = backfill_runs(responses, spark.createDataFrame(download, "load_ts timestamp, http_status int, body string"))
    for _ in range(2):
        loaded = load_backfill(rows, tmp_root, "gaps")
        assert sorted((r.id, r.run_seq, r.in_warehouse) for r in loaded.collect()) == [("c", 4, True), ("d", 5, False), ("d", 5, False)]
        assert sorted(r.id for r in quake_load.read_warehouse(spark, tmp_root).collect()) == ["a", "b", "c"]
        assert sorted(r.id for r in quake_load.read_history(spark, tmp_root).collect()) == ["a", "b", "c", "d", "d"]

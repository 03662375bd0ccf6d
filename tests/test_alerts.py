"""Alerts from a stream against plain Python, in one batch, in many, and after restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from feedyard.sources import landed
from feedyard.streaming.alerts import raise_alerts, read_alerts
from feedyard.streaming.jobs import quake_alert_stream
from feedyard.streaming.loaders import landed_stream
from tests import brute


def plain_alerts(fetches: list[dict]) -> set[tuple]:
    outcomes, first = brute.quake_outcomes(fetches), {}
    for f in sorted(fetches, key=lambda f: f["run_seq"]):
        outcome, records = outcomes[f["fetch_id"]]
        for r in records if outcome in ("history_only", "warehouse") else ():
            if r["id"] is not None and r["mag"] is not None and brute.f32(r["mag"]) >= 4.5:
                first.setdefault(r["id"], (r["id"], f["run_seq"], f["load_ts"], r["time"] and brute.instant(r["time"]), brute.f32(r["mag"]), r["place"]))
    return set(first.values())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_alerts_equal_plain_python(spark, data_dir, folder):
    rows = quake_alert_stream(spark, f"{data_dir}/{folder}").collect()
    expected = plain_alerts(brute.rows(f"{data_dir}/{folder}/quake_responses.parquet"))
    assert len(rows) == len(expected) > 0 and {tuple(r) for r in rows} == expected


def test_restarts_and_small_batches_raise_the_same_alerts(spark, data_dir, tmp_root):
    """Each restart finds a few more files and takes them one at a time."""
    source = landed.quake_responses(spark, f"{data_dir}/sf0.001")
    bounds = source.approxQuantile("run_seq", [i / 5 for i in range(6)], 0.0)
    for i, (low, high) in enumerate(zip(bounds, bounds[1:])):
        part = source.where((F.col("run_seq") > (low if i else -1)) & (F.col("run_seq") <= high))
        part.coalesce(1).write.mode("append").parquet(f"{tmp_root}/in")
        if i % 2 == 0:
            raise_alerts(landed_stream(spark, f"{tmp_root}/in", files_per_trigger=1), f"{tmp_root}/alerts", f"{tmp_root}/ckpt")
    rows = read_alerts(spark, f"{tmp_root}/alerts").collect()
    expected = plain_alerts(brute.rows(os.path.join(data_dir, "sf0.001", "quake_responses.parquet")))
    assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected

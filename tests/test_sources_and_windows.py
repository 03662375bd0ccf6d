"""Fetching on the executors, and sliding-window counts from a history stream."""

from __future__ import annotations

import datetime as dt
import os

from feedyard.operators.guard import guard_reason
from feedyard.sources import http
from feedyard.streaming.loaders import sliding_counts, window_totals

from pyspark.sql import functions as F


def test_window_fetch_with_file_urls(spark, tmp_root):
    # made-up CSV bodies served from files for the test
    for day in ("2024-02-27", "2024-02-28"):
        with open(os.path.join(tmp_root, f"{day}.csv"), "w") as fh:
            fh.write(f"time,id\n{day}T01:00:00Z,x1\n")
    runs = spark.createDataFrame([(dt.date(2024, 2, 29),), (dt.date(2024, 3, 1),), (dt.date(2024, 3, 5),)],
                                 "run_date date")
    reqs = http.window_requests(runs, f"file://{tmp_root}/%s.csv")
    starts = {r["run_date"]: (r["starttime"], r["endtime"]) for r in reqs.collect()}
    assert starts[dt.date(2024, 3, 1)] == ("2024-02-28", "2024-02-29")   # leap day counts
    got = {r["run_date"]: (r["http_status"], r["body"]) for r in http.fetch(reqs, tasks=2).collect()}
    assert got[dt.date(2024, 2, 29)] == (200, "time,id\n2024-02-27T01:00:00Z,x1\n")
    assert got[dt.date(2024, 3, 5)][0] is None    # missing file: no status, rejected by the guard
    rejected = http.fetch(reqs, tasks=2).filter(guard_reason(F.col("http_status"), F.col("body")).isNotNull())
    assert rejected.count() == 1


def test_poll_with_injected_transport(spark):
    calls = http.poll_requests(spark, "https://feed.invalid/poll/%d", 5, first_seq=10)

    def fake(url, timeout):
        n = int(url.rsplit("/", 1)[1])
        return (500, "down") if n == 12 else (200, '{"n": %d}' % n)

    got = {r["run_seq"]: (r["http_status"], r["body"]) for r in http.fetch(calls, transport=fake, tasks=3).collect()}
    assert sorted(got) == [10, 11, 12, 13, 14] and got[12] == (500, "down") and got[14] == (200, '{"n": 14}')


def test_sliding_counts_match_brute_force(spark, tmp_root):
    t0 = dt.datetime(2024, 1, 1, 0, 0)
    rows = [(t0 + dt.timedelta(minutes=m), net, i) for m, net, i in
            [(0, "a", "e1"), (5, "a", "e1"), (14, "a", "e2"), (15, None, "e3"), (61, "a", None),
             (200, "b", "e4"), (201, "b", "e4")]]
    src = os.path.join(tmp_root, "history")
    schema = "time timestamp, net string, id string"
    for k, part in enumerate([rows[:4], rows[4:]]):
        spark.createDataFrame(part, schema).write.parquet(os.path.join(src, f"part={k}"))
    stream = spark.readStream.schema(schema + ", part int").option("maxFilesPerTrigger", 1).parquet(src)
    sliding_counts(stream, os.path.join(tmp_root, "sink"), os.path.join(tmp_root, "ckpt"))
    # running again from the checkpoint finds nothing new and changes nothing
    stream = spark.readStream.schema(schema + ", part int").parquet(src)
    sliding_counts(stream, os.path.join(tmp_root, "sink"), os.path.join(tmp_root, "ckpt"))
    got = {(r["window_start"], r["net"]): (r["rows"], r["distinct_ids"])
           for r in window_totals(spark, os.path.join(tmp_root, "sink")).collect()}
    want = {}
    epoch = dt.datetime(1970, 1, 1)
    for ts, net, i in rows:
        slot = int((ts - epoch).total_seconds() // 900)
        for s in range(slot - 3, slot + 1):
            start = epoch + dt.timedelta(seconds=900 * s)
            n, ids = want.get((start, net), (0, set()))
            want[(start, net)] = (n + 1, ids | ({i} if i else set()))
    assert got == {k: (n, len(ids)) for k, (n, ids) in want.items()}

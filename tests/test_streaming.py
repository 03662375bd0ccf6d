"""Streaming loads: equal to the batch load, and safe to stop, restart and retry."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from feedyard.plans import jokes
from feedyard.sources import landed
from feedyard.streaming.loaders import drain, landed_stream


def _land_in_parts(data_dir, tmp_root, parts=4):
    """Split the landed joke table into files by run_seq, as a feed would deliver them."""
    table = pq.read_table(os.path.join(data_dir, "sf0.001", "joke_responses.parquet")).sort_by("run_seq")
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(tmp_root, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def test_joke_stream_restart_and_retry(spark, data_dir, tmp_root):
    root = os.path.join(data_dir, "sf0.001")
    src = os.path.join(tmp_root, "landing")
    os.makedirs(src)
    files = _land_in_parts(data_dir, src)
    later = os.path.join(tmp_root, "later")
    os.makedirs(later)
    for f in files[2:]:
        os.rename(f, os.path.join(later, os.path.basename(f)))
    out = os.path.join(tmp_root, "tables")
    ckpt = os.path.join(tmp_root, "ckpt")
    initial = landed.joke_snapshot(spark, root)
    calls = []

    def load(batch, bid):
        calls.append(bid)
        return jokes.run_jokes(batch, out, initial, batch=bid)

    drain(landed_stream(spark, src, files_per_trigger=1), load, ckpt)
    assert len(calls) == 2
    # a retried micro-batch with the same id changes nothing
    replay = spark.read.parquet(files[1])
    assert jokes.run_jokes(replay, out, initial, batch=calls[-1]) == {"skipped": calls[-1]}
    # restart from the checkpoint after more files arrive
    for name in sorted(os.listdir(later)):
        os.rename(os.path.join(later, name), os.path.join(src, name))
    drain(landed_stream(spark, src, files_per_trigger=1), load, ckpt)
    assert len(calls) == 4
    streamed = sorted(tuple(r) for r in jokes.read_jokes(spark, out).collect())
    batch = sorted(tuple(r) for r in jokes.joke_load(spark, root).collect())
    assert streamed == batch


def test_history_append_is_idempotent_per_load(spark, data_dir, tmp_root):
    from feedyard.plans import quake_feed as qf
    from feedyard.plans import quake_load as ql

    root = os.path.join(data_dir, "sf0.001")
    d = qf.decode_fetches(landed.quake_responses(spark, root))
    ql.append_history(d, tmp_root, "7")
    once = ql.read_history(spark, tmp_root).count()
    ql.append_history(d, tmp_root, "7")
    assert ql.read_history(spark, tmp_root).count() == once
    ql.append_history(d, tmp_root, "8")
    assert ql.read_history(spark, tmp_root).count() == 2 * once
    assert ql.read_history(spark, tmp_root).filter(F.col("time_bucket") == "2024").count() * 2 == \
        ql.read_history(spark, tmp_root).filter("time >= '2024-01-01' and time < '2025-01-01'").count() * 2

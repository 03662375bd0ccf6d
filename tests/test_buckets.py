"""Upserts into key buckets: same rows as one full load, and untouched files stay."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from feedyard.operators.keys import latest_per_key, upsert
from feedyard.plans import quake_feed as qf
from feedyard.plans import quake_incremental as qi
from feedyard.plans import quake_load as ql
from feedyard.sinks.buckets import find_keys, upsert_buckets
from feedyard.sinks.tables import TableStore
from feedyard.sources import landed
from feedyard.specs import TableSpec

SPEC = TableSpec("things", [("name", "string"), ("value", "int"), ("updated_at", "timestamp")], key="name", updated="updated_at")


def batch(spark, names, value):
    """A made-up collapsed batch that gives all ``names`` one value."""
    return spark.createDataFrame([(str(n), value, dt.datetime(2024, 1, value), value) for n in names],
                                 "name string, value int, _updated timestamp, _run_seq bigint")


def load(store, rows):
    version = store.next_version()
    done = upsert_buckets(store, version, SPEC, rows)
    store.commit(version, done.pieces)
    return done


def test_only_touched_buckets_are_written(spark, tmp_root):
    store = TableStore(spark, tmp_root)
    first = load(store, batch(spark, range(1000), 1))
    assert (first.inserted, first.updated, first.kept, first.untouched) == (1000, 0, 0, 0) and len(first.pieces) == 32
    files = {p: p.stat().st_mtime_ns for p in Path(tmp_root).rglob("*.parquet")}
    second = load(store, batch(spark, [5, 6, "new"], 2))
    assert (second.inserted, second.updated, second.kept) == (1, 2, 998)
    assert len(second.pieces) <= 3 and second.untouched > 850
    assert all(p.stat().st_mtime_ns == t for p, t in files.items())
    # Found keys come from their own buckets, with the values of the last load.
    found = find_keys(store, SPEC, ["5", "7", "none"])
    assert sorted((r.name, r.value) for r in found.collect()) == [("5", 2), ("7", 1)] and len(found.inputFiles()) <= 3


def test_a_table_that_outgrew_its_buckets_gets_more(spark, tmp_root):
    store = TableStore(spark, tmp_root)
    sizes = [len(load(store, batch(spark, names, i + 1)).pieces) for i, names in enumerate((range(16), range(400), range(5)))]
    assert sizes[0] <= 4 and sizes[2] > 5 - 2 and len(store.latest()["tables"]) > 16
    assert find_keys(store, SPEC, [str(i) for i in range(400)]).groupBy("value").count().count() == 2


def test_runs_loaded_apart_equal_one_load(spark, data_dir, tmp_root):
    source = landed.quake_responses(spark, f"{data_dir}/sf0.001")
    decoded = qf.staged(qf.decode_fetches(source), f"{tmp_root}/decoded")
    store, last = TableStore(spark, f"{tmp_root}/tables"), qi.next_run(decoded)
    parts = [F.col("run_seq") < last, F.col("run_seq") == last, F.col("run_seq") == last]
    done = [qi.load_runs(store, ql.warehouse_rows(decoded.where(p)), name) for p, name in zip(parts, ("before", "next", "next"))]
    delivered = decoded.where(parts[1]).first()["data_lines"]
    assert {t.inserted + t.updated for t in done[1].values()} == {delivered} and done[2] == {}
    whole = ql.current_events(decoded)
    for name, spec in qi.TABLES.items():
        expected = whole.withColumnRenamed("id", spec.key).select(*spec.names)
        assert sorted(map(repr, qi.read_table(store, name).collect())) == sorted(map(repr, expected.collect()))


def test_a_first_load_joins_nothing(spark, tmp_root):
    rows = spark.range(5).selectExpr("cast(id as string) id", "id v", "id run_seq", "current_timestamp() load_ts")
    batch = latest_per_key(rows, "id", ["run_seq"], ["v"])
    table = upsert(TableStore(spark, tmp_root).read_or_empty("events", "id string, v bigint"), batch, "id", ["id", "v"])
    assert "Join" not in table._jdf.queryExecution().optimizedPlan().toString()
    assert sorted((r.id, r.v) for r in table.collect()) == [(str(i), i) for i in range(5)]

"""Target tables in the catalog, comparing tables, and merging history files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from feedyard.operators import compare
from feedyard.plans import quake_load
from feedyard.plans.bootstrap import TARGETS, described, ensure_tables
from feedyard.plans.quake_history_files import merge_history, sizes
from feedyard.plans.quake_queries import quake_warehouse_reconcile
from feedyard.sinks.tables import TableStore
from feedyard.sources.landed import RESPONSES_DDL
from feedyard.specs import QUAKE_HISTORY
from tests.test_repeated_loads import HEADER, fetch, quake


def test_existing_tables_stay(spark, tmp_root):
    name = tmp_root.rsplit("-", 1)[1]
    spark.sql(f"CREATE DATABASE `{name}` LOCATION '{tmp_root}'")
    spark.createDataFrame([(1, 2)], "id bigint, joke_id int").write.saveAsTable(f"`{name}`.jokes")
    seen = []
    for _ in range(2):
        ensure_tables(spark, name, tmp_root)
        seen.append([tuple(r) for r in described(spark, name, list(TARGETS)).collect()])
    assert seen[0] == seen[1] and {r[0] for r in seen[0]} == set(TARGETS)
    assert [r[1:] for r in seen[0] if r[0] == "jokes"] == [("id", 1, "bigint", 1), ("joke_id", 2, "int", 1)]
    assert [r for r in seen[0] if r[0] == "quake_history"][-1] == ("quake_history", "time_bucket", 24, "string", 0)


def test_differences_equal_a_plain_comparison(spark):
    left = {f"k{i}": (i % 7 or None, str(i)) for i in range(300)}
    right = {k: v for k, v in left.items() if k != "k5"} | {"k9": (None, "9"), "k14": ("14", None), "new": (1, "x")}
    right = {k: (1 if v[0] == "14" else v[0], v[1]) for k, v in right.items()}
    tables = [spark.createDataFrame([(k, *v, i) for k, v in t.items()], "k string, a int, b string, at int") for i, t in enumerate((left, right))]
    got = {r.k: (r.left_only, r.right_only, r.differing, r.left_at, r.right_at) for r in compare.differences(*tables, "k", ["a", "b"], "at").collect()}
    assert got == {"k5": (True, False, [], 0, None), "new": (False, True, [], None, 1), "k9": (False, False, ["a"], 0, 1),
                   "k14": (False, False, ["a", "b"], 0, 1)}
    assert compare.differences(tables[0], tables[0], "k", ["a", "b"], "at").collect() == []


def test_a_blocked_run_shows_in_the_reconciliation(spark, tmp_root):
    """Made-up runs: the second repeats an event, so only the history has its values."""
    row = '2024-02-28T00:00:00Z,1,2,3,{},ml,,,,,us,{},2024-02-28T01:00:00Z,"here",earthquake,,,,,reviewed,us,us'
    runs = [[(4.5, "a"), (4.5, "b")], [(4.7, "a"), (4.5, "c"), (4.5, "c")]]
    rows = [fetch(i, "\n".join([HEADER, *(row.format(*r) for r in run)])) for i, run in enumerate(runs)]
    spark.createDataFrame(rows, RESPONSES_DDL).write.parquet(f"{tmp_root}/quake_responses.parquet")
    first, second = rows[0][3], rows[1][3]
    assert {(r[0], r[1], tuple(r[2]), r[3], r[4]) for r in quake_warehouse_reconcile(spark, tmp_root).collect()} == {
        ("a", "outdated", ("mag",), second, first), ("c", "missing", (), second, None)}


def test_merging_history_files_keeps_every_row(spark, tmp_root):
    def load(number):
        quake_load.append_history(quake_load.qf.decode_fetches(spark.createDataFrame([quake(number, "a")], RESPONSES_DDL)), tmp_root, f"l{number}")

    def read():
        return sorted(r.updated_at for r in quake_load.read_history(spark, tmp_root).collect())

    for number in range(3):
        load(number)
    before = read()
    # A merge that stopped before its line in the log: its rows are there, but not seen.
    half = quake_load.visible_history(spark, tmp_root).withColumn("load", F.lit("merged-1"))
    half.write.mode("append").partitionBy("time_bucket", "load").parquet(f"{tmp_root}/history")
    assert read() == before and len(before) == 3
    assert merge_history(spark, tmp_root) == 1 and read() == before
    assert [(r.rows, r.files) for r in sizes(quake_load.visible_history(spark, tmp_root)).collect()] == [(3, 1)]
    assert merge_history(spark, tmp_root) == 0
    load(3)
    assert merge_history(spark, tmp_root) == 1 and read() == [*before, dt.datetime(2024, 3, 4)]
    assert len(TableStore(spark, f"{tmp_root}/history_merges").latest()["tables"]) == 5


def test_every_merged_file_has_a_task_of_its_own(spark, tmp_root):
    """A task that got several years would hold the rows of all of them."""
    years = [str(y) for y in range(2001, 2025)]
    rows = spark.createDataFrame([(f"{y}-05-0{d}", f"e{d}", y) for y in years for d in (1, 2)], "at string, id string, time_bucket string")
    fields = [F.lit(None).cast(kind).alias(name) for name, kind in QUAKE_HISTORY.columns if name not in ("time", "id")]
    history = rows.select(F.to_timestamp("at").alias("time"), "id", *fields, "time_bucket")
    for load in ("a", "b"):
        quake_load.append_history_rows(history, tmp_root, load)
    assert merge_history(spark, tmp_root) == len(years)
    files = quake_load.visible_history(spark, tmp_root).select("time_bucket", F.col("_metadata.file_name").alias("file")).distinct().collect()
    # A file's name begins with the number of the task that wrote it.
    assert sorted(r.time_bucket for r in files) == years and len({r.file.split("-")[1] for r in files}) == len(years)

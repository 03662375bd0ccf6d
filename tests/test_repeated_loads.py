"""Loads from several streams and one-off loads into the same tables."""

from __future__ import annotations

import datetime as dt

import pytest

from feedyard.functions import csv
from feedyard.operators.keys import lookup_key, upsert
from feedyard.plans import jokes, quake_load
from feedyard.plans.quake_queries import read_range
from feedyard.sources.landed import RESPONSES_DDL
from feedyard.streaming.loaders import drain, landed_stream

HEADER = ("time,latitude,longitude,depth,mag,magType,nst,gap,dmin,rms,net,id,updated,place,type,horizontalError,depthError,"
          "magError,magNst,status,locationSource,magSource")


def fetch(number: int, body: str) -> tuple:
    day = dt.date(2024, 3, 1) + dt.timedelta(days=number)
    return number, number, day, dt.datetime(2024, 3, 1) + dt.timedelta(days=number), 200, body


def quake(number: int, event: str) -> tuple:
    """A made-up response with one event."""
    return fetch(number, f'{HEADER}\n2024-02-28T00:00:0{number}.000Z,1,2,3,4.5,ml,,,,,us,{event},2024-02-28T01:00:00.000Z,"here",'
                         "earthquake,,,,,reviewed,us,us")


def joke(number: int, key: str) -> tuple:
    return fetch(number, f'{{"type":"a","setup":"s{number}","punchline":"p","id":{key}}}')


def land(spark, path, *rows):
    spark.createDataFrame(list(rows), RESPONSES_DDL).coalesce(1).write.mode("append").parquet(path)
    return path


def test_a_second_stream_adds_to_the_tables(spark, tmp_root):
    def load(batch, name):
        return quake_load.run_quakes(batch, f"{tmp_root}/out", batch=name)

    for stream, event in enumerate("ab"):
        drain(landed_stream(spark, land(spark, f"{tmp_root}/in{stream}", quake(stream, event))), load, f"{tmp_root}/ckpt{stream}")
    assert {r.id for r in quake_load.read_warehouse(spark, f"{tmp_root}/out").collect()} == {"a", "b"}
    assert sorted(r.id for r in quake_load.read_history(spark, f"{tmp_root}/out").collect()) == ["a", "b"]
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_a_retry_after_another_load_changes_nothing(spark, tmp_root):
    batch = spark.createDataFrame([joke(0, "null")], RESPONSES_DDL)
    jokes.run_jokes(batch, tmp_root, batch="stream-0")
    jokes.run_jokes(spark.createDataFrame([joke(1, "null")], RESPONSES_DDL), tmp_root)
    assert jokes.run_jokes(batch, tmp_root, batch="stream-0") == {"skipped": "stream-0"}
    assert jokes.read_jokes(spark, tmp_root).count() == 2


def test_history_of_one_year_keeps_text_buckets(spark, tmp_root):
    quake_load.run_quakes(spark.createDataFrame([quake(0, "a")], RESPONSES_DDL), tmp_root)
    assert dict(quake_load.read_history(spark, tmp_root).dtypes)["time_bucket"] == "string"
    assert read_range(spark, tmp_root, dt.datetime(1999, 1, 1), dt.datetime(2025, 1, 1)).count() == 1


@pytest.mark.parametrize("text, problem", [("2024", "unparseable"), ("12:30", "unparseable"), ("2024-02-28", "unparseable"),
                                           ("2024-02-30T00:00:00Z", "unparseable"), ("2024-02-28T00:00:00.123Z", None), (None, None)])
def test_instants(spark, text, problem):
    row = spark.createDataFrame([(text,)], "t string")
    assert row.select(csv.instant_problem(row["t"])).first()[0] == problem


def test_rows_without_a_key_pass_around_the_joins(spark):
    target = spark.createDataFrame([(None, "x"), ("k", "old")], "key string, v string")
    batch = spark.createDataFrame([("k", "new", 5, None, None), (None, "y", 5, None, None)],
                                  "key string, v string, _run_seq long, _created timestamp, _updated timestamp")
    got = upsert(target, batch, "key", ["key", "v"]).select("key", "v").collect()
    assert sorted(map(tuple, got), key=repr) == [("k", "new"), (None, "x"), (None, "y")]
    parent = spark.createDataFrame([("k", 7), (None, 8)], "key string, id long")
    assert {tuple(r) for r in lookup_key(target, parent, "key", "id", "parent").collect()} == {(None, "x", None), ("k", "old", 7)}


def test_the_stage_holds_records_in_their_final_types(spark, tmp_root):
    sound, old = quake(1, "a"), quake(2, "b")
    old = (*old[:2], dt.date(1999, 1, 1), *old[3:])
    broken = (*quake(3, "c")[:5], quake(3, "c")[5].replace(",4.5,", ",4x5,"))
    load = quake_load.run_quakes(spark.createDataFrame([sound, old, broken, fetch(4, HEADER)], RESPONSES_DDL), tmp_root)["load"]
    stage = spark.read.parquet(f"{tmp_root}/stage/load={load}")
    assert {(r["id"], r["mag"], r["time"].second) for r in stage.where("id IS NOT NULL").collect()} == {("a", 4.5, 1), ("b", 4.5, 2)}
    fetches = {r["fetch_id"]: (r["outcome"], r["rows"] and [(x["id"], x["mag"]) for x in r["rows"]])
               for r in quake_load.staged_fetches(stage).collect()}
    assert fetches == {1: ("warehouse", None), 2: ("history_only", [("b", "4.5")]), 3: ("undecodable", [("c", "4x5")]), 4: ("empty", [])}

"""CSV and JSON decoding of bodies built here, odd cases included.

The quake bodies below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from feedyard.functions import csv
from feedyard.plans import quake_feed as qf
from feedyard.plans import quake_load
from feedyard.plans.quake_queries import quake_stray_rows
from feedyard.plans.jokes import decode_jokes
from feedyard.sources.landed import RESPONSES_DDL

HEADER = ("time,latitude,longitude,depth,mag,magType,nst,gap,dmin,rms,net,id,updated,place,type,"
          "horizontalError,depthError,magError,magNst,status,locationSource,magSource")


def line(**kv):
    base = dict(time="2024-02-28T01:02:03.456Z", latitude="1.5", longitude="-2", depth="10", mag="4.5",
                magType="ml", nst="", gap="NA", dmin="NaN", rms="null", net="xx", id="xx1",
                updated="2024-02-28T02:00:00Z", place='"5 km N of A, ""B"""', type="earthquake",
                horizontalError="", depthError="", magError="", magNst="", status="reviewed",
                locationSource="xx", magSource="xx")
    base.update(kv)
    return ",".join(base[c] for c in HEADER.split(","))


def fetches(spark, bodies, run_date=dt.date(2024, 3, 1), status=200):
    rows = [(i, 100 + i, run_date, dt.datetime(2024, 3, 1, 0, i), status, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, RESPONSES_DDL)


def decode(spark, bodies, **kw):
    return {r["fetch_id"]: r for r in qf.decode_fetches(fetches(spark, bodies, **kw)).collect()}


def test_quoting_nulls_and_crlf(spark):
    body = HEADER + "\r\n" + line() + "\r\n" + line(id="xx2") + "\r\n"
    d = decode(spark, [body])[0]
    assert d["outcome"] == "warehouse" and d["data_lines"] == 2
    r = d["rows"][0]
    assert r["place"] == '5 km N of A, "B"'
    assert r["nst"] is None and r["gap"] is None and r["dmin"] is None and r["rms"] is None
    assert r["magSource"] == "xx"


def test_quoted_newline_stays_in_one_record(spark):
    body = HEADER + "\n" + line(place='"two\nlines"') + "\n"
    d = decode(spark, [body])[0]
    assert d["data_lines"] == 1 and d["rows"][0]["place"] == "two\nlines"


def test_header_only_and_http_error(spark):
    d = decode(spark, [HEADER + "\n"])
    assert d[0]["outcome"] == "empty"
    e = decode(spark, ["<html>502</html>"], status=502)
    assert e[0]["outcome"] == "http_error" and e[0]["data_lines"] == 0


def test_header_drift(spark):
    cols = HEADER.split(",")
    reordered = ",".join([cols[0], cols[11]] + cols[1:11] + cols[12:]) + ",alert"
    body_re = reordered + "\n" + ",".join(
        ["2024-02-28T01:02:03Z", "xx9", "1", "2", "3", "4", "ml", "", "", "", "", "xx", "2024-02-28T01:02:03Z",
         "p", "earthquake", "", "", "", "", "automatic", "xx", "xx", "green"])
    missing = ",".join(c for c in cols if c != "magNst") + "\n" + ",".join(
        v for c, v in zip(cols, ["2024-02-28T01:02:03Z", "1", "2", "3", "4", "ml", "", "", "", "", "xx", "xx8",
                                 "2024-02-28T01:02:03Z", "p", "earthquake", "", "", "", "", "automatic", "xx",
                                 "xx"]) if c != "magNst")
    d = decode(spark, [body_re, missing])
    assert d[0]["outcome"] == "warehouse"
    assert d[0]["rows"][0]["id"] == "xx9" and d[0]["rows"][0]["latitude"] == "1"
    assert d[1]["outcome"] == "undecodable" and not d[1]["header_ok"]


def test_empty_first_field_keeps_the_rest(spark):
    body = HEADER + "\n" + line(time="")
    r = decode(spark, [body])[0]["rows"][0]
    assert r["time"] is None and r["latitude"] == "1.5" and r["magSource"] == "xx"


def test_field_problems_make_a_fetch_undecodable(spark):
    bad = [HEADER + "\n" + line(time="soon"), HEADER + "\n" + line(depth="1e39"),
           HEADER + "\n" + line(place="x" * 256), HEADER + "\n" + line(place="x" * 255)]
    d = decode(spark, bad)
    assert [d[i]["outcome"] for i in range(4)] == ["undecodable", "undecodable", "undecodable", "warehouse"]
    assert d[0]["rows"][0]["problems"][0]["problem"] == "unparseable"
    assert d[1]["rows"][0]["problems"][0]["problem"] == "out_of_range"
    assert d[2]["rows"][0]["problems"][0]["problem"] == "too_long"


def test_key_problems_keep_history_only(spark):
    body = HEADER + "\n" + line() + "\n" + line()
    nulls = HEADER + "\n" + line(id="")
    d = decode(spark, [body, nulls])
    assert d[0]["outcome"] == "history_only" and d[0]["repeated_ids"] == 1
    assert d[1]["outcome"] == "history_only" and d[1]["null_ids"] == 1


def test_cutoff_uses_the_run_date(spark):
    early = decode(spark, [HEADER + "\n" + line(time="1999-12-30T10:00:00Z")], run_date=dt.date(1999, 12, 31))
    late = decode(spark, [HEADER + "\n" + line(time="1999-12-30T10:00:00Z")], run_date=dt.date(2000, 1, 1))
    assert early[0]["outcome"] == "history_only" and late[0]["outcome"] == "warehouse"


def test_old_instants_round_trip(spark, tmp_root):
    d = qf.decode_fetches(fetches(spark, [HEADER + "\n" + line(time="1661-02-11T01:02:03.456Z")],
                                  run_date=dt.date(1661, 2, 13)))
    hist = qf.with_time_bucket(qf.conform(qf.records(d)))
    hist.write.parquet(f"{tmp_root}/h")
    back = spark.read.parquet(f"{tmp_root}/h").collect()[0]
    assert back["time"] == dt.datetime(1661, 2, 11, 1, 2, 3, 456000) and back["time_bucket"] == "cold"


def test_joke_decoding(spark):
    # made-up joke bodies for the test
    bodies = ['{"punchline": "p\\u2014q", "id": 7, "setup": "s\\nx", "type": "general"}',
              '{"type": "general", "setup": "s", "punchline": "p", "id": null}',
              '{"error": "setup failed"}',
              '{"type": "' + "t" * 51 + '", "setup": "s", "punchline": "p", "id": 1}',
              '{"type": "a", "setup": "s", "punchline": "p", "id": "7"}',
              '{"type": "a", "setup": "s", "punchline": "p", "id": 99999999999}',
              '{"down": true}', 'not json setup']
    rows = [(i, i, dt.date(2024, 1, 1), dt.datetime(2024, 1, 1), 200, b) for i, b in enumerate(bodies)]
    d = {r["fetch_id"]: r for r in decode_jokes(spark.createDataFrame(rows, RESPONSES_DDL)).collect()}
    assert [d[i]["outcome"] for i in range(8)] == ["loaded", "loaded", "missing_field", "too_long", "bad_id",
                                                  "bad_id", "no_marker", "bad_json"]
    assert d[0]["punchline"] == "p—q" and d[0]["setup"] == "s\nx" and d[0]["id"] == 7
    assert d[1]["id"] is None


def test_a_request_without_status_is_an_http_error(spark):
    """A request that was refused or timed out has no status; it must reach the quarantine."""
    d = qf.decode_fetches(fetches(spark, [""], status=None))
    assert [r.outcome for r in d.collect()] == ["http_error"]
    assert [r.reason for r in quake_load.quarantine(d).collect()] == ["http_error"]


def test_stray_rows_need_a_whole_instant(spark, tmp_root):
    """A bare year is no time, though a cast would take it for 1 January."""
    fetches(spark, [f'{HEADER}\n{line(time="2024")}\n{line(time="2024-01-05T00:00:00Z")}']).write.parquet(f"{tmp_root}/quake_responses.parquet")
    assert [r.days_early for r in quake_stray_rows(spark, tmp_root).collect()] == [54]


def test_checks_of_all_fields_together_pass_no_problem(spark):
    """What the checks of whole records let through has no problem field by field."""
    numbers = [None, "1", "-2.5", "1,2", "1e39", "1.", ".5", "-", "x", "1\n", "9" * 30, "9" * 39, "1 "]
    pairs = spark.createDataFrame([(a, b) for a in numbers for b in numbers], "a string, b string")
    problem = F.coalesce(csv.number_problem(F.col("a")), csv.number_problem(F.col("b")))
    seen = pairs.select("a", "b", csv.plain_numbers([F.col("a"), F.col("b")]).alias("plain"), problem.isNull().alias("sound")).collect()
    assert not [r for r in seen if r.plain and not r.sound]
    assert {r.a for r in seen if r.plain and r.b == "1"} == {None, "1", "-2.5", "9" * 30}
    short = pairs.limit(1).select(csv.short_texts([F.lit("a" * 5), F.lit(None), F.lit("b" * 5)], 10), csv.short_texts([F.lit("a" * 6), F.lit("b" * 5)], 10))
    assert tuple(short.first()) == (True, False)


def test_current_values_carry_nothing_of_the_first_delivery(spark):
    """No quake table keeps it, and every load would sort and store it."""
    current = quake_load.collapse(quake_load.warehouse_rows(qf.decode_fetches(fetches(spark, [f"{HEADER}\n{line()}"]))))
    assert not {"_first", "_created"} & set(current.columns) and current.count() == 1


def test_records_are_bound_and_checked_in_one_step(spark):
    decoded = qf.decode_fetches(fetches(spark, [f"{HEADER}\n{line(net='\"NA\"', place='\"NA, B\"')}"]))
    assert [(r["net"], r["place"], r["problems"]) for r in decoded.first()["rows"]] == [(None, "NA, B", [])]
    # The header's fields, those of each record, and the records twice: every further pass copies all texts.
    assert decoded._jdf.queryExecution().analyzed().toString().count("transform(") == 4

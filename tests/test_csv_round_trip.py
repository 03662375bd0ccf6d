"""CSV bodies written by Python's csv module decode back to the same fields."""

from __future__ import annotations

import csv
import datetime as dt
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feedyard.plans import quake_feed as qf
from feedyard.sources.landed import RESPONSES_DDL
from feedyard.specs import QUAKE_FEED_COLUMNS

TEXT = st.lists(st.sampled_from(list('ab ,"\nzé—') + ["\r\n"]), max_size=8).map("".join)
NUMBER = st.one_of(st.just(""), st.floats(allow_nan=False, allow_infinity=False, width=32).map(repr))


def _record():
    return st.fixed_dictionaries({c: (NUMBER if c in ("mag", "depth") else TEXT) for c in QUAKE_FEED_COLUMNS})


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(records=st.lists(_record(), min_size=1, max_size=4), order=st.permutations(QUAKE_FEED_COLUMNS),
       line_end=st.sampled_from(["\n", "\r\n"]))
def test_round_trip(spark, records, order, line_end):
    buf = io.StringIO()
    w = csv.writer(buf, lineterminator=line_end, quoting=csv.QUOTE_MINIMAL)
    w.writerow(order)
    for r in records:
        w.writerow([r[c] for c in order])
    rows = [(1, 1, dt.date(2024, 1, 3), dt.datetime(2024, 1, 3), 200, buf.getvalue())]
    d = qf.decode_fetches(spark.createDataFrame(rows, RESPONSES_DDL)).first()
    got = [{c: r[c] for c in QUAKE_FEED_COLUMNS} for r in d["rows"]]

    def expect(v):
        return None if v in ("", "NA", "NaN", "null") else v

    want = [{c: expect(r[c]) for c in QUAKE_FEED_COLUMNS} for r in records]
    assert got == want
    assert d["header"] == list(order)

"""Loading runs in parts equals loading them at once; the upsert follows a plain model."""

from __future__ import annotations

import datetime as dt
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedyard.operators.keys import latest_per_key, upsert
from feedyard.plans import quake_load as ql
from feedyard.sources import landed
from feedyard.specs import PERSON


def _halves(df):
    cut = df.approxQuantile("run_seq", [0.5], 0.0)[0]
    return df.filter(F.col("run_seq") <= cut), df.filter(F.col("run_seq") > cut)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_quake_parts_in_any_order_equal_one_load(spark, data_dir, tmp_root):
    root = os.path.join(data_dir, "odd")
    responses = landed.quake_responses(spark, root)
    early, late = _halves(responses)
    ql.run_quakes(responses, f"{tmp_root}/once")
    ql.run_quakes(late, f"{tmp_root}/parts")      # the later runs arrive first
    ql.run_quakes(early, f"{tmp_root}/parts")
    assert _rows(ql.read_warehouse(spark, f"{tmp_root}/parts")) == _rows(ql.read_warehouse(spark, f"{tmp_root}/once"))
    assert _rows(ql.read_history(spark, f"{tmp_root}/parts")) == _rows(ql.read_history(spark, f"{tmp_root}/once"))


KEYS = st.sampled_from(["a", "b", "", None])
VALUES = st.sampled_from(["x", "y", None])
DELIVERIES = st.lists(st.tuples(KEYS, VALUES), min_size=1, max_size=12)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(existing=st.lists(st.tuples(st.sampled_from(["a", "c", None]), VALUES), max_size=3), deliveries=DELIVERIES)
def test_upsert_follows_the_model(spark, existing, deliveries):
    t0 = dt.datetime(2024, 1, 1)
    seen, target = set(), []
    for i, (k, v) in enumerate(existing, start=1):
        if k is not None and k in seen:
            continue
        seen.add(k)
        target.append((i, k, v, t0))
    rows = [(k, v, n, t0 + dt.timedelta(hours=n)) for n, (k, v) in enumerate(deliveries, start=1)]
    model = {r[0]: list(r) for r in target}
    by_key = {r[1]: r[0] for r in target if r[1] is not None}
    next_id = max(model, default=0)
    for k, v, n, ts in rows:
        if k is not None and k in by_key:
            model[by_key[k]][2] = v
        else:
            next_id += 1
            model[next_id] = [next_id, k, v, ts]
            if k is not None:
                by_key[k] = next_id
    tgt = spark.createDataFrame(target, "id bigint, k string, v string, created_at timestamp")
    batch = latest_per_key(spark.createDataFrame(rows, "k string, v string, run_seq bigint, load_ts timestamp"),
                           "k", ["run_seq"], ["v"])
    out = upsert(tgt, batch, "k", ["id", "k", "v", "created_at"], surrogate="id", created="created_at")
    assert sorted(tuple(r)[:4] for r in out.collect()) == sorted(tuple(v) for v in model.values())

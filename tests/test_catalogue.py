"""Merged and declustered catalogues against comparisons of all pairs."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from feedyard.operators.components import Tables
from feedyard.operators.nearby import AXES, distance_km, in_near_cubes, in_own_cube
from feedyard.plans.quake_catalogue import declustered, merged
from feedyard.plans.quake_queries import network_pairs

SCHEMA = ("id string, net string, time timestamp, latitude float, longitude float, depth float, mag float, mag_type string, nst float, "
          "place string")


def made_up_events(n: int, seed: int) -> list[tuple]:
    """Two swarms, one over the date line, and scattered events; some values are missing."""
    rng, out = random.Random(seed), []
    for i in range(n):
        lat, lon = rng.choice([(10.0, 179.95), (-60.0, 20.0), (rng.uniform(-90, 90), rng.uniform(-180, 180))])
        lon = (lon + rng.gauss(0, 0.6) + 180) % 360 - 180
        time = dt.datetime(2020, 1, 1) + dt.timedelta(seconds=rng.choice([rng.uniform(0, 4e7), rng.uniform(0, 4e3)]))
        mag = rng.choice([None, *[round(rng.gauss(4, 1.6), 1)] * 20])
        out.append((f"e{i:03}", rng.choice("abc"), time, max(-90.0, min(90.0, lat + rng.gauss(0, 0.3))), lon, 5.0, mag, "ml",
                    rng.choice([None, 3.0, 9.0]), f"p{i}"))
    return out


def km(a, b) -> float:
    la, lb = math.radians(a.latitude), math.radians(b.latitude)
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin(math.radians(b.longitude - a.longitude) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def test_declustering_equals_all_pairs(spark):
    events = spark.createDataFrame(made_up_events(500, 1), SCHEMA)
    rows = [r for r in events.collect() if r.mag is not None]
    expected = {}
    for e in rows:
        over = [m for m in rows if e.mag < m.mag and km(m, e) <= 10 ** (0.1238 * m.mag + 0.983)
                and 0 <= (e.time - m.time).total_seconds() / 86400 <= 10 ** (0.5409 * m.mag - 0.547 if m.mag < 6.5 else 0.032 * m.mag + 2.7389)]
        expected[e.id] = min(over, key=lambda m: (-m.mag, m.time, m.id)).id if over else None
    got = declustered(events, Tables(spark)).collect()
    assert len(got) == len(rows) and {r.id: r.mainshock_id for r in got} == expected
    assert sum(r.is_mainshock for r in got) == sum(v is None for v in expected.values()) < len(rows) - 100


def test_pairs_and_merge_equal_all_pairs(spark):
    events = spark.createDataFrame(made_up_events(400, 2), SCHEMA)
    rows = {r.id: r for r in events.collect()}
    pairs = {(a, b) for a in rows for b in rows if a < b and rows[a].net != rows[b].net
             and abs((rows[a].time - rows[b].time).total_seconds()) <= 16 and km(rows[a], rows[b]) <= 100}
    found = network_pairs(events)
    assert len(pairs) > 20 and {(r.id_a, r.id_b) for r in found.collect()} == pairs
    check_merge(spark, events, rows, pairs)


def test_a_long_chain_is_one_quake(spark):
    events = spark.createDataFrame(made_up_events(60, 3), SCHEMA)
    check_merge(spark, events, {r.id: r for r in events.collect()}, {(f"e{i:03}", f"e{i + 1:03}") for i in range(50)})


def check_merge(spark, events, rows, pairs):
    quake = {i: i for i in rows}
    for _ in rows:
        for a, b in pairs:
            quake[a] = quake[b] = min(quake[a], quake[b])
    expected = set()
    for q in set(quake.values()):
        reports = [r for r in rows.values() if quake[r.id] == q]
        best = min(reports, key=lambda r: (-(r.nst or -1), r.id))
        expected.add((q, len(reports), len({r.net for r in reports}), best.id, best.time, best.latitude, best.longitude, best.depth, best.mag,
                      best.mag_type, best.place))
    catalogue, mapping = merged(events, spark.createDataFrame(list(pairs), "id_a string, id_b string"), Tables(spark))
    assert {tuple(r) for r in catalogue.collect()} == expected
    assert {r.id: r.quake_id for r in mapping.collect()} == quake


@pytest.mark.parametrize("count", [0, 1])
def test_hardly_any_events(spark, count):
    events = spark.createDataFrame(made_up_events(count, 4), SCHEMA)
    assert declustered(events, Tables(spark)).count() == count


def test_a_mainshock_is_copied_only_where_it_reaches(spark):
    """Cubes are as wide as the largest reach asks for; a smaller reach needs fewer of them."""
    at = spark.createDataFrame([(float(lat), float(lon)) for lat in range(-80, 81, 20) for lon in range(-175, 176, 10)], "lat double, lon double")
    every, near = (in_near_cubes(at, "lat", "lon", F.lit(100.0), reach) for reach in (None, F.lit(25.0)))
    assert every.count() == 8 * at.count() and near.count() < 3 * at.count()
    # Points at the edge of the reach, to all sides, are still found.
    moved = at.select("lat", "lon", F.explode(F.array(*map(F.lit, range(0, 360, 30)))).alias("to"))
    step = 24.9 / 6371.0 * 180 / math.pi
    points = moved.select(F.col("lat").alias("of_lat"), F.col("lon").alias("of_lon"), (F.col("lat") + step * F.cos(F.radians("to"))).alias("lat"),
                          (F.col("lon") + 0.99 * step * F.sin(F.radians("to")) / F.cos(F.radians("lat"))).alias("lon"))
    points = in_own_cube(points, "lat", "lon", F.lit(100.0))
    own = near.select(F.col("lat").alias("of_lat"), F.col("lon").alias("of_lon"), *AXES)
    assert points.join(own, ["of_lat", "of_lon", *AXES], "left_anti").where(
        distance_km(F.col("of_lat"), F.col("of_lon"), F.col("lat"), F.col("lon")) <= 25).count() == 0

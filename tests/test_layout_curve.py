"""Files ordered along a curve answer box queries from fewer files than files ordered by one column first."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from feedyard.sinks.tables import along_curve, clustered


def test_a_box_meets_fewer_files(spark, tmp_root):
    rng = random.Random(1)
    points = [(i, rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(20_000)] + [(-1, None, 5.0), (-2, 91.0, 200.0)]
    table = spark.createDataFrame(points, "id int, latitude float, longitude float")
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    met = {}
    try:  # 64 files, as a large table would have
        spark.conf.set("spark.sql.shuffle.partitions", "64")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        for name, layout in (("curve", along_curve(latitude=(-90, 90), longitude=(-180, 180))), ("column", clustered("latitude", "longitude"))):
            layout(table).write.parquet(f"{tmp_root}/{name}")
            files = spark.read.parquet(f"{tmp_root}/{name}").groupBy(F.input_file_name()).agg(
                *[f(c).alias(f"{n}_{c}") for c in ("latitude", "longitude") for n, f in (("lo", F.min), ("hi", F.max))], F.count("*").alias("rows"))
            assert files.agg(F.sum("rows")).first()[0] == len(points)
            met[name] = files.where("hi_latitude >= 30 AND lo_latitude <= 45 AND hi_longitude >= -130 AND lo_longitude <= -110").count()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert met["curve"] * 1.5 <= met["column"], met


def test_the_place_on_the_curve_is_computed_once_per_row(spark):
    table = spark.range(5).selectExpr("id", "cast(rand() as float) latitude", "cast(rand() as float) longitude")
    plan = along_curve(latitude=(-90, 90), longitude=(-180, 180))(table)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.upper().count("FLOOR(") == 2, plan

"""Physical plans: partition pruning, no Python in the hot path, no single-task steps."""

from __future__ import annotations

import os
import re

import pytest

from feedyard.plans import jokes
from feedyard.plans import quake_queries as qq


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_range_read_prunes_partitions(spark, data_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")  # else long filter lists are cut
    plan = _plan(qq.quake_history_range_read(spark, os.path.join(data_dir, "sf0.001")))
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    filters = re.search(r"PartitionFilters: \[(.*?)\], PushedFilters", plan)[1]
    assert "isnotnull(time_bucket" in filters and re.search(r"\(time_bucket#\d+ = 2024\)", filters), filters


def test_time_lookup_pushes_filters(spark, data_dir):
    plan = _plan(qq.quake_time_range_lookup(spark, os.path.join(data_dir, "sf0.001")))
    assert "GreaterThanOrEqual(time," in plan and "LessThan(time," in plan


@pytest.mark.parametrize("job", [qq.quake_fact_load, qq.quake_aftershock_sessions, qq.quake_revision_log,
                                 qq.quake_strongest_per_year, qq.quake_cross_network_duplicates,
                                 jokes.joke_load])
def test_no_python_and_no_single_task_step(spark, data_dir, job):
    plan = _plan(job(spark, os.path.join(data_dir, "sf0.001")))
    for marker in ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas", "SinglePartition"):
        assert marker not in plan, marker

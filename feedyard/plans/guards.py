"""Fetches the response guard rejects, across all three feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.operators.guard import rejected
from feedyard.session import configure
from feedyard.sources import landed

# Marker text each feed's body must contain; the quake feed has none.
MARKERS = {"quake": None, "person": "results", "joke": "setup"}


def response_guard_rejects(spark: SparkSession, root: str) -> DataFrame:
    """One row per rejected fetch of any feed: feed, fetch_id, run_seq, status, reason."""
    configure(spark)
    parts = []
    for feed, marker in MARKERS.items():
        r = landed.read_table(spark, root, f"{feed}_responses")
        parts.append(rejected(r, marker).select(F.lit(feed).alias("feed"), "fetch_id", "run_seq",
                                                "http_status", "reason"))
    return reduce(DataFrame.unionByName, parts)

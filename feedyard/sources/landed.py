"""Landed tables: one row per fetched response, and target snapshots.

A landed response row is (fetch_id, run_seq, run_date, load_ts,
http_status, body).  ``run_date`` is the logical date of a run, ``run_seq``
orders executions (a re-run repeats a date with a higher run_seq) and
``load_ts`` is the clock time of the fetch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedyard.session import configure

RESPONSES_DDL = ("fetch_id bigint, run_seq bigint, run_date date, load_ts timestamp, "
                 "http_status int, body string")


def spread(df: DataFrame) -> DataFrame:
    """Spread a table of few large files over all cores before heavy decoding.

    A landed table of a few files gives a few input partitions, and each
    body is parsed where it is read.  A round-robin repartition to the
    session's parallelism lets every core decode.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` stored as ``{root}/{name}.parquet``."""
    configure(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def quake_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "quake_responses")


def person_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "person_responses")


def joke_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "joke_responses")


def probe_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "probe_responses")


def joke_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "joke_snapshot")


def person_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "person_snapshot")

"""Streaming jobs over the landed tables, each a function of (spark, root).

Each job streams a landed table through the same loader a batch job uses
and, once the stream has drained, returns what the targets hold.  Tables
and the stream checkpoint live in a fresh folder under the shared
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedyard.plans import jokes, persons
from feedyard.plans import quake_feed as qf
from feedyard.plans import quake_load as ql
from feedyard.session import configure, scratch_dir
from feedyard.sources import landed
from feedyard.specs import PERSON
from feedyard.streaming.alerts import raise_alerts, read_alerts
from feedyard.streaming.loaders import drain, landed_stream, sliding_counts, table_glob, window_totals


def quake_stream_load(spark: SparkSession, root: str) -> DataFrame:
    """Quake fetches applied as a stream; the warehouse (fact with satellites) after it drains."""
    out = scratch_dir(spark, "quake_stream")
    stream = landed_stream(spark, table_glob(root, "quake_responses"))
    drain(stream, lambda batch, bid: ql.run_quakes(batch, out, batch=bid), f"{out}/_checkpoint")
    return ql.read_warehouse(spark, out)


def joke_stream_load(spark: SparkSession, root: str) -> DataFrame:
    """Joke fetches applied as a stream over the snapshot; the joke table after it drains."""
    out = scratch_dir(spark, "joke_stream")
    initial = landed.joke_snapshot(spark, root)
    stream = landed_stream(spark, table_glob(root, "joke_responses"))
    drain(stream, lambda batch, bid: jokes.run_jokes(batch, out, initial, batch=bid), f"{out}/_checkpoint")
    return jokes.read_jokes(spark, out)


def person_stream_load(spark: SparkSession, root: str) -> DataFrame:
    """Person fetches applied as a stream; the parent table after it drains."""
    out = scratch_dir(spark, "person_stream")
    initial = landed.person_snapshot(spark, root)
    stream = landed_stream(spark, table_glob(root, "person_responses"))
    drain(stream, lambda batch, bid: persons.run_persons(batch, out, initial, batch=bid), f"{out}/_checkpoint")
    return persons.read_table(spark, out, "person", PERSON)


def quake_sliding_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct events per network in 1-hour windows sliding by 15 minutes.

    The event history is written first, then read back as a stream.
    """
    configure(spark)
    out = scratch_dir(spark, "quake_sliding")
    decoded = qf.staged(qf.decode_fetches(landed.spread(landed.quake_responses(spark, root))), f"{out}/decoded")
    ql.append_history(decoded, out, "initial")
    stream = spark.readStream.schema(ql.HISTORY_SCHEMA).parquet(f"{out}/history")
    sliding_counts(stream, f"{out}/sliding", f"{out}/_checkpoint")
    return window_totals(spark, f"{out}/sliding")


def quake_alert_stream(spark: SparkSession, root: str) -> DataFrame:
    """One alert per event, when a fetch first reports it with magnitude 4.5 or above."""
    out = scratch_dir(spark, "quake_alerts")
    # The landed table is one file, which would be decoded in one task.
    responses = landed_stream(spark, table_glob(root, "quake_responses")).repartition(spark.sparkContext.defaultParallelism)
    raise_alerts(responses, f"{out}/alerts", f"{out}/_checkpoint")
    return read_alerts(spark, f"{out}/alerts")

"""Filling the days that no earthquake run fetched from longer downloads.

A daily run can fail for good, and then its day is missing from every table.  A
download of a whole year holds the same events.  Its records are dealt to the
daily runs that would have fetched them, and the missing runs among those are
numbered and loaded as if they had happened now.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedyard.operators.shape import assign_runs
from feedyard.plans import quake_feed as qf
from feedyard.plans import quake_load as ql
from feedyard.session import configure, scratch_dir
from feedyard.sinks.tables import TableStore, replace
from feedyard.sources import landed
from feedyard.specs import QUAKE_HISTORY, WAREHOUSE_CUTOFF

FIELDS = [c for c in QUAKE_HISTORY.names if c != "updated_at"]


def missing_days(responses: DataFrame) -> DataFrame:
    """run_date of every day, from the first run to the last, without a successful fetch."""
    span = responses.agg(F.min("run_date").alias("lo"), F.max("run_date").alias("hi")).where("lo is not null")
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("run_date"))
    return days.join(responses.where("http_status = 200").select("run_date").distinct(), "run_date", "left_anti")


def backfill_runs(responses: DataFrame, downloads: DataFrame) -> DataFrame:
    """Records of the missing runs: conformed fields, load_ts, run_date, run_seq and in_warehouse.

    ``downloads`` has load_ts, http_status and body of longer downloads.  A record
    belongs to the run whose one-day window holds its time, whatever period its
    download asked for; one without time belongs to none.  New runs are numbered
    after the last one in ``responses``, oldest day first.
    """
    plain = downloads.select(*[F.lit(None).cast(t).alias(c) for c, t in (("fetch_id", "bigint"), ("run_seq", "bigint"), ("run_date", "date"))],
                             "load_ts", "http_status", "body")
    decoded = qf.staged(qf.decode_fetches(landed.spread(plain)), scratch_dir(responses.sparkSession, "quake_downloads"))
    rows = assign_runs(qf.conform(qf.records(decoded, ql.HISTORY_OUTCOMES)).drop("run_seq", "run_date"), "time")
    rows = rows.join(missing_days(responses), "run_date")
    # One row per day, so neither the numbering nor the join back meets many rows in one task.
    runs = rows.groupBy("run_date").agg(F.count("*").alias("n"), F.count("id").alias("with_id"))
    repeated = rows.where("id is not null").groupBy("run_date", "id").count().where("count > 1").select("run_date").distinct()
    runs = runs.join(repeated.withColumn("repeated", F.lit(True)), "run_date", "left").crossJoin(responses.agg(F.max("run_seq").alias("last")))
    runs = runs.select("run_date", (F.col("last") + F.row_number().over(Window.orderBy("run_date"))).cast("bigint").alias("run_seq"),
                       ((F.col("run_date") >= F.lit(WAREHOUSE_CUTOFF).cast("date")) & (F.col("n") == F.col("with_id"))
                        & F.col("repeated").isNull()).alias("in_warehouse"))
    return rows.join(runs, "run_date")


def load_backfill(rows: DataFrame, root: str, load: str) -> DataFrame:
    """Load the result of :func:`backfill_runs` into the tables under ``root``; returns the rows as loaded.

    All rows go to the history; the runs in the warehouse are upserted into its four
    tables, which are published together.  A ``load`` published before changes nothing.
    """
    spark = rows.sparkSession
    staged, store = f"{root}/stage/load={load}", TableStore(spark, f"{root}/warehouse")
    if not store.published(load):
        replace(rows, staged)
        written = spark.read.schema(rows.schema).parquet(staged)
        ql.append_history_rows(qf.with_time_bucket(written.select(*QUAKE_HISTORY.names)), root, load)
        ql.publish_warehouse(store, written.where("in_warehouse").withColumn("load_ts", F.col("updated_at")), load)
    return spark.read.schema(rows.schema).parquet(staged)


def quake_gap_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Load all landed runs, then fill the missing ones from the year-long downloads; returns what was filled in."""
    configure(spark)
    out, responses = scratch_dir(spark, "quake_backfill"), landed.quake_responses(spark, root)
    ql.run_quakes(responses, out)
    filled = load_backfill(backfill_runs(responses, landed.probe_responses(spark, root)), out, "backfill")
    return filled.select("run_date", "run_seq", "in_warehouse", *FIELDS)

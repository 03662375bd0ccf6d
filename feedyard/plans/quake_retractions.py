"""Events that the earthquake service has withdrawn.

The service deletes events that prove false, but a load never deletes rows.  An event
counts as withdrawn when the latest run of no date lists it any more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedyard.operators.sequence import neighbor
from feedyard.plans import quake_load as ql
from feedyard.plans import quake_queries as qq

RUNS = 1024  # run numbers that are ordered in one task


def later_runs(runs: DataFrame) -> DataFrame:
    """run_date and run_seq of each run, how many runs of its date came later (``missed_runs``) and when the next one did.

    Dates that were fetched again very often are ordered in parts.
    """
    part = F.floor(F.col("run_seq") / RUNS)
    found = neighbor(runs, ["run_date"], ["run_seq"], part, ["load_ts"], "next", "next_").withColumn("part", part)
    newest_first = F.col("run_seq").desc()
    found = found.withColumn("after", F.row_number().over(Window.partitionBy("run_date", "part").orderBy(newest_first)) - 1)
    later = (found.groupBy("run_date", "part").agg(F.count("*").alias("n"))
             .withColumn("more", F.sum("n").over(Window.partitionBy("run_date").orderBy(F.col("part").desc())) - F.col("n")))
    return found.join(later, ["run_date", "part"]).select(
        "run_date", "run_seq", (F.col("after") + F.col("more")).alias("missed_runs"), F.col("next_load_ts").alias("retracted_at"))


def retracted(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Events in ``rows`` that no current list holds, with the run that listed them last.

    ``rows`` are the records of all warehouse ``runs`` (run_date, run_seq, load_ts).
    The current list of a date is that of its latest run.
    """
    runs = later_runs(runs)
    current = runs.where("missed_runs = 0").select("run_seq", F.lit(True).alias("current"))
    last = F.max_by(F.struct(F.col("run_seq").alias("last_run_seq"), "run_date", "time", "mag", "place"), "run_seq")
    gone = (rows.join(current, "run_seq", "left").groupBy("id").agg(F.max("current").alias("listed"), last.alias("v"))
            .where("listed is null").select("id", "v.*"))
    return (gone.join(runs.withColumnRenamed("run_seq", "last_run_seq"), ["run_date", "last_run_seq"])
            .select("id", "last_run_seq", "run_date", "missed_runs", "retracted_at", "time", "mag", "place"))


def quake_retracted_events(spark: SparkSession, root: str) -> DataFrame:
    """Events still in the warehouse that the service no longer lists."""
    decoded = qq.decoded(spark, root)
    return retracted(ql.warehouse_rows(decoded), decoded.where("outcome = 'warehouse'").select("run_date", "run_seq", "load_ts"))

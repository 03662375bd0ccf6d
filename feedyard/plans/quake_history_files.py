"""Merging the small files of the earthquake history while others read it.

Every load adds a folder to each year that it touches.  A merge writes a year's
rows once more, as a load of its own, and one line of a log then puts it in place
of the loads that it holds.  Readers leave out replaced loads and merges without a
line, so they see every row once before, during and after a merge.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.plans import quake_feed as qf
from feedyard.plans import quake_load as ql
from feedyard.session import scratch_dir
from feedyard.sinks.tables import append_partitioned
from feedyard.sources import landed

TARGET = 128 << 20  # bytes of a merged file
APPENDS = 6         # loads that the query writes before it merges
# With open files to spare, Spark does not sort rows by folder before it writes them.
UNSORTED = "spark.sql.maxConcurrentOutputFileWriters"


def sizes(rows: DataFrame) -> DataFrame:
    """time_bucket, rows, files and bytes of what a reader of the history reads."""
    files = rows.groupBy("time_bucket", F.col("_metadata.file_path").alias("file")).agg(
        F.count("*").alias("rows"), F.max("_metadata.file_size").alias("bytes"))
    return files.groupBy("time_bucket").agg(F.sum("rows").alias("rows"), F.count("*").alias("files"), F.sum("bytes").alias("bytes"))


def merge_history(spark: SparkSession, root: str, target: int = TARGET) -> int:
    """Merge the years that have more files than their size asks for; returns how many."""
    rows = ql.visible_history(spark, root)
    wanted = F.ceil(F.col("bytes") / target)
    many = {r["time_bucket"]: r["wanted"] for r in sizes(rows).where(F.col("files") > wanted).select("time_bucket", wanted.alias("wanted")).collect()}
    if not many:  # one entry per year
        return 0
    log = ql.merge_log(spark, root)
    version = log.next_version()
    chosen = rows.where(F.col("time_bucket").isin(*many))
    replaced = [f"{r['time_bucket']}/{r['load']}" for r in chosen.select("time_bucket", "load").distinct().collect()]
    # Each merged file has a task of its own.
    first = dict(zip(many, accumulate(many.values(), initial=0)))
    years = F.create_map(*[F.lit(x) for year, n in many.items() for x in (year, F.struct(F.lit(first[year]).alias("first"), F.lit(n).alias("n")))])
    year = years[F.col("time_bucket")]
    file = (year["first"] + F.pmod(F.xxhash64("time", "id", "updated_at"), year["n"])).cast("int")
    merged = chosen.withColumn("load", F.lit(f"{ql.MERGED}{version}")).repartitionById(sum(many.values()), file)
    # The loads' files are ordered by time, and their rows are passed on as they come: a
    # file's rows are never sorted again, which would take them all into memory.
    before = spark.conf.get(UNSORTED)
    spark.conf.set(UNSORTED, "1")
    try:
        append_partitioned(merged, f"{root}/history", ["time_bucket", "load"])
    finally:
        spark.conf.set(UNSORTED, before)
    log.commit(version, replaced)
    return len(many)


def quake_history_compact(spark: SparkSession, root: str) -> DataFrame:
    """Write the history in several loads, merge its files, and count them before and after."""
    out = scratch_dir(spark, "quake_history")
    decoded = qf.staged(qf.decode_fetches(landed.spread(landed.quake_responses(spark, root))), f"{out}/decoded")
    bounds = decoded.approxQuantile("run_seq", [i / APPENDS for i in range(1, APPENDS)], 0.01)
    load: Column = sum((F.col("run_seq") > b).cast("int") for b in bounds) if bounds else F.lit(0)
    for number in range(APPENDS):
        ql.append_history(decoded.where(load == number), out, f"load-{number}")
    before = sizes(ql.visible_history(spark, out)).collect()
    merge_history(spark, out)
    after = sizes(ql.visible_history(spark, out)).select("time_bucket", "rows", F.col("files").alias("files_after"))
    counted = spark.createDataFrame([(r["time_bucket"], r["files"]) for r in before], "time_bucket string, files_before bigint")
    return after.join(counted, "time_bucket").select("time_bucket", "rows", "files_before", "files_after")

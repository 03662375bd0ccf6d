"""Structured Streaming loaders for the three feeds.

Landed responses arrive as files; each micro-batch is applied with the
same batch loader a one-off job uses, through ``foreachBatch``.  Progress
is kept in the query's checkpoint.  A micro-batch that is retried after a
failure carries the same load id, and the loaders skip a load id they ever
published, so NULL-key inserts, surrogate ids and history rows are applied
exactly once.  Load ids name the stream and the batch, so that several
streams and one-off loads can write to the same tables.  There is no watermark: a late or re-run fetch
is applied whenever it arrives, and the run order decides which values
win.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.session import configure
from feedyard.sources.landed import RESPONSES_DDL


def landed_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Landed responses under ``path`` (a folder or a glob) as a stream."""
    configure(spark)
    reader = spark.readStream.schema(RESPONSES_DDL)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def table_glob(root: str, name: str) -> str:
    """A glob naming exactly the landed table ``{root}/{name}.parquet``."""
    return f"{root.rstrip('/')}/{name}.[p]arquet"


def load_ids(spark: SparkSession, checkpoint: str) -> Callable[[int], str]:
    """Load id of each batch of the stream with this checkpoint.

    Batch numbers start anew with every checkpoint.  The stream's own id is
    stored there before its first batch, and stays the same over restarts.
    """
    @functools.cache
    def stream() -> str:
        written = spark.read.text(f"{checkpoint.rstrip('/')}/metadata")
        return written.select(F.get_json_object("value", "$.id")).first()[0]

    return lambda batch_id: f"{stream()}-{batch_id}"


def load_stream(stream: DataFrame, load: Callable[[DataFrame, str], object], checkpoint: str,
                processing_time: str | None = None):
    """Start applying each micro-batch with ``load(batch, load_id)``.

    Without ``processing_time`` the query drains what is available and
    stops (``availableNow``); with it, it runs on that interval.
    """
    name = load_ids(stream.sparkSession, checkpoint)

    def apply(batch: DataFrame, batch_id: int) -> None:
        load(batch, name(batch_id))

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def drain(stream: DataFrame, load: Callable[[DataFrame, str], object], checkpoint: str) -> None:
    """Apply everything available now, then return."""
    query = load_stream(stream, load, checkpoint)
    query.awaitTermination()


def sliding_counts(stream: DataFrame, sink_root: str, checkpoint: str, width: str = "1 hour",
                   slide: str = "15 minutes") -> None:
    """Rows and event ids per network in sliding windows, from a history stream.

    The stream keeps per (window, net, id) row counts in Spark's state
    store; each micro-batch emits the counts it changed (update mode) and
    they replace earlier counts in a sink table keyed the same way, so a
    retried micro-batch writes the same totals again.  Distinct ids per
    window are then a count over the sink.
    """
    from feedyard.sinks.tables import TableStore

    spark = stream.sparkSession
    counts = (stream.filter(F.col("time").isNotNull())
              .groupBy(F.window("time", width, slide).alias("w"), "net", "id")
              .agg(F.count(F.lit(1)).alias("rows")))
    store = TableStore(spark, sink_root)
    name = load_ids(spark, checkpoint)
    keys = ["window_start", "window_end", "net", "id"]

    def merge(batch: DataFrame, batch_id: int) -> None:
        if store.published(name(batch_id)):
            return
        fresh = batch.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                             "net", "id", "rows")
        old = store.read("window_counts")
        if old is not None:
            cond = [old[k].eqNullSafe(fresh[k]) for k in keys]
            kept = old.join(fresh.select(*keys), cond, "left_anti")
            fresh = kept.unionByName(fresh)
        store.publish({"window_counts": fresh}, batch=name(batch_id))

    (counts.writeStream.outputMode("update").foreachBatch(merge)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())


def window_totals(spark: SparkSession, sink_root: str) -> DataFrame:
    """Final per-window, per-network totals from the sliding-count sink."""
    from feedyard.sinks.tables import TableStore

    sink = TableStore(spark, sink_root).read("window_counts")
    return sink.groupBy("window_start", "window_end", "net").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.count("id").alias("distinct_ids"))

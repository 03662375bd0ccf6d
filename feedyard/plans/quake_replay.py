"""Loading the sound records of earthquake fetches that were set aside whole.

One unreadable number, missing id or contradicting pair of lines keeps a whole
fetch out of the warehouse.  A replay judges such a fetch line by line, loads the
sound lines as if the fetch had been loaded in its turn, and keeps the others
with what is wrong with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.plans import quake_feed as qf
from feedyard.plans import quake_load as ql
from feedyard.session import scratch_dir
from feedyard.sinks.tables import TableStore, append_partitioned, replace
from feedyard.sources import landed
from feedyard.specs import QUAKE_FEED_COLUMNS, QUAKE_HISTORY, WAREHOUSE_CUTOFF


def judged_records(decoded: DataFrame) -> DataFrame:
    """Every record of the rejected warehouse runs in ``decoded``, with its ``reason`` or NULL if it is sound.

    Reasons: field (one cannot be stored), null_id, or conflicting_id (the fetch has
    another record of that id with other values).  Fetches whose header lacks a column
    are left out, as nothing tells what their fields are.
    """
    rejected = decoded.where(F.col("outcome").isin("undecodable", "history_only") & F.col("header_ok")
                             & (F.col("run_date") >= F.lit(WAREHOUSE_CUTOFF).cast("date")))
    lines = qf.records(rejected)
    values = F.struct(*QUAKE_FEED_COLUMNS)
    conflicts = (lines.where("id is not null").groupBy("fetch_id", "id").agg(F.min(values).alias("x"), F.max(values).alias("y"))
                 .where("x != y").select("fetch_id", "id", F.lit(True).alias("conflict")))
    reason = (F.when(F.size("problems") > 0, "field").when(F.col("id").isNull(), "null_id").when(F.col("conflict"), "conflicting_id"))
    return lines.join(conflicts, ["fetch_id", "id"], "left").withColumn("reason", reason).drop("conflict")


def replay(spark: SparkSession, root: str, load: str) -> DataFrame:
    """Load the sound records of the fetches that ``load`` set aside; returns the events that changed.

    An event changes if no later run has written it.  The four warehouse tables are
    published together.  Sound records of fetches that the history lacks are appended
    to it, and the others go to ``rejected_records``.  A load is replayed once: a
    second call changes nothing and returns the same events.
    """
    name, store = f"replay-{load}", TableStore(spark, f"{root}/warehouse")
    lines_at, changes_at = f"{root}/replay/lines/load={load}", f"{root}/replay/changes/load={load}"
    if not store.published(name):
        replace(judged_records(ql.staged_fetches(spark.read.parquet(f"{root}/stage/load={load}"))), lines_at)
        lines = spark.read.parquet(lines_at)
        append_partitioned(lines.where("reason is not null").withColumn("load", F.lit(load)), f"{root}/rejected_records", ["load"])
        sound = lines.where("reason is null")
        ql.append_history_rows(qf.with_time_bucket(qf.conform(sound.where("outcome = 'undecodable'")).select(*QUAKE_HISTORY.names)), root, name)
        rows = qf.conform(sound).withColumn("load_ts", F.col("updated_at"))
        before = ql.read_warehouse_runs(store)
        changes = ql.collapse(rows).join(before, "id", "left").where("written_by is null or written_by < _run_seq")
        action = F.when(F.col("known"), "updated").otherwise("inserted").alias("action")
        replace(changes.select("id", action, F.col("_run_seq").alias("run_seq"), *ql.WAREHOUSE_COLUMNS[1:-1], F.col("_updated").alias("updated_at")),
                changes_at)
        ql.publish_warehouse(store, rows, name)
    return spark.read.parquet(changes_at)


def quake_quarantine_replay(spark: SparkSession, root: str) -> DataFrame:
    """Load all landed runs, then the sound records of those that were rejected; the events that this changed."""
    out = scratch_dir(spark, "quake_replay")
    done = ql.run_quakes(landed.quake_responses(spark, root), out)
    return replay(spark, out, done["load"])

"""Loading one earthquake run at a cost that follows the run, not the warehouse.

The four warehouse tables are kept in key buckets (:mod:`feedyard.sinks.buckets`).
A run lists some dozens of events, so it rewrites the few buckets that hold them.
``quake_load`` suits loads of many runs and readers by time or place instead: it
writes the tables anew, ordered for such lookups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.plans import quake_feed as qf
from feedyard.plans import quake_load as ql
from feedyard.session import configure, scratch_dir
from feedyard.sinks.buckets import Upserted, read_buckets, upsert_buckets
from feedyard.sinks.tables import TableStore, replace
from feedyard.sources import landed
from feedyard.specs import QUAKE_FACT, QUAKE_LOCATIONS, QUAKE_OBSERVATIONS, QUAKE_SOURCES

TABLES = {"quake_events": QUAKE_FACT, "quake_locations": QUAKE_LOCATIONS, "quake_observations": QUAKE_OBSERVATIONS,
          "quake_sources": QUAKE_SOURCES}


def load_runs(store: TableStore, rows: DataFrame, load: str) -> dict[str, Upserted]:
    """Upsert the rows of warehouse runs into the four tables and publish these together.

    A ``load`` published before changes nothing and gives no figures.
    """
    if store.published(load):
        return {}
    path = scratch_dir(store.spark, "quake_batch")
    replace(ql.collapse(rows), path)
    batch, version = store.spark.read.parquet(path), store.next_version()
    done = {name: upsert_buckets(store, version, spec, batch.withColumnRenamed("id", spec.key)) for name, spec in TABLES.items()}
    store.commit(version, [piece for table in done.values() for piece in table.pieces], batch=load)
    return done


def read_table(store: TableStore, name: str) -> DataFrame:
    return read_buckets(store, TABLES[name]).select(*TABLES[name].names)


def next_run(decoded: DataFrame) -> int | None:
    """run_seq of the last run that loads the warehouse."""
    return decoded.where("outcome = 'warehouse'").agg(F.max("run_seq")).first()[0]


def quake_next_run_load(spark: SparkSession, root: str) -> DataFrame:
    """Load all runs but the last one, then that one alone; what it did to the rows of each table."""
    configure(spark)
    out = scratch_dir(spark, "quake_next_run")
    decoded = qf.staged(qf.decode_fetches(landed.spread(landed.quake_responses(spark, root))), f"{out}/decoded")
    store, last, done = TableStore(spark, f"{out}/warehouse"), next_run(decoded), {}
    if last is not None:
        load_runs(store, ql.warehouse_rows(decoded.where(F.col("run_seq") < last)), "before")
        done = load_runs(store, ql.warehouse_rows(decoded.where(F.col("run_seq") == last)), "next")
    figures = [(name, *((t.inserted, t.updated, t.kept, t.untouched) if (t := done.get(name)) else (0, 0, 0, 0))) for name in TABLES]
    return spark.createDataFrame(figures, "table_name string, inserted bigint, updated bigint, kept bigint, untouched bigint")

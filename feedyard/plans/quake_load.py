"""The earthquake pipeline: history, warehouse and the stage.

Each landed fetch is one run's CSV of one day's events.  Decodable fetches
are appended to an event history partitioned by year (re-runs add copies;
nothing is deduplicated).  Fetches of runs dated from 2000 on, whose event
ids are present and unique, also load the warehouse: a fact table of
current events and three satellites (locations, observations, sources)
that share its key.  For each event the warehouse holds the values of its
latest run, even when that run carries an older revision.

All runs are loaded in one job: the warehouse rows of every run are
collapsed per event (the latest run's values, map-side merged), then
upserted into the current tables, which are checked and published
together.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.operators import checks
from feedyard.operators.figures import counted, load_figures
from feedyard.operators.keys import SEQ, latest_per_key, upsert
from feedyard.plans import quake_feed as qf
from feedyard.session import configure
from feedyard.sources.landed import spread
from feedyard.sinks.tables import TableStore, along_curve, append_partitioned, clustered, empty, replace
from feedyard.specs import (QUAKE_FACT, QUAKE_HISTORY, QUAKE_LOCATIONS, QUAKE_OBSERVATIONS,
                            QUAKE_SOURCES)

HISTORY_OUTCOMES = ["history_only", "warehouse"]
SATELLITES = {"locations": QUAKE_LOCATIONS, "observations": QUAKE_OBSERVATIONS,
              "sources": QUAKE_SOURCES}
CURRENT_COLUMNS = [c for c in QUAKE_HISTORY.names if c != "updated_at"]
# Columns of the fact joined with its three satellites.
WAREHOUSE_COLUMNS = (QUAKE_FACT.names[:-1] + ["latitude", "longitude", "place"]
                     + QUAKE_OBSERVATIONS.names[1:-1] + QUAKE_SOURCES.names[1:-1] + ["updated_at"])


def history_rows(decoded: DataFrame) -> DataFrame:
    """History rows of every decodable fetch, with ``time_bucket``."""
    rows = qf.conform(qf.records(decoded, HISTORY_OUTCOMES))
    return qf.with_time_bucket(rows.select(*QUAKE_HISTORY.names))


def stage_rows(decoded: DataFrame) -> DataFrame:
    """The stage of a load: a row per history record in its final types, so that each later step reads only the columns it needs.

    The first row of each fetch, or its only one when it adds nothing to the history, has the decoded fetch in ``fetch``.
    The texts of its records stay there in ``rows`` unless all of them load the warehouse.
    """
    texts = F.when(F.col("outcome") != "warehouse", F.col("rows")).alias("rows")
    fetch = F.struct(*[texts if c == "rows" else F.col(c) for c in decoded.columns]).alias("fetch")
    typed = F.when(F.col("outcome").isin(*HISTORY_OUTCOMES), F.col("rows"))
    rows = decoded.select("run_seq", "load_ts", "outcome", fetch, F.inline_outer(typed))
    first = F.when(F.coalesce("line_no", F.lit(1)) == 1, F.col("fetch"))
    return qf.conform(rows.withColumn("fetch", first), keep=("run_seq", "outcome", "fetch"))


def staged_fetches(stage: DataFrame) -> DataFrame:
    """The decoded fetches of a stage, one row each."""
    return stage.where("fetch IS NOT NULL").select("fetch.*")


def warehouse_rows(decoded: DataFrame) -> DataFrame:
    """Conformed records of warehouse runs, with fetch_id, run_seq and load_ts."""
    rows = qf.records(decoded, ["warehouse"])
    return qf.conform(rows).withColumn("load_ts", F.col("updated_at"))


def collapse(rows: DataFrame) -> DataFrame:
    """Latest warehouse values per event id over all runs (see keys.latest_per_key).

    The tables keep nothing of an event's first delivery, so it is left out and never computed.
    """
    return latest_per_key(rows, "id", ["run_seq"], [c for c in CURRENT_COLUMNS if c != "id"]).drop("_first", "_created")


def current_events(decoded: DataFrame) -> DataFrame:
    """Fact and satellites in one wide row per event, without writing anything."""
    cur = collapse(warehouse_rows(decoded))
    return cur.select(*[c for c in WAREHOUSE_COLUMNS if c != "updated_at"],
                      F.col("_updated").alias("updated_at"))


def fact_of(current: DataFrame) -> DataFrame:
    return current.select(*QUAKE_FACT.names)


def satellite_of(current: DataFrame, spec) -> DataFrame:
    return current.select(F.col("id").alias("event_id"), *spec.names[1:])


def warehouse_tables(batch: DataFrame, store: TableStore | None = None) -> dict[str, DataFrame]:
    """New contents of the fact and satellites after upserting the collapsed runs in ``batch``.

    Without a store the targets start empty.
    """
    spark = batch.sparkSession
    out = {}

    def target(name, spec):
        if store is None:
            return empty(spark, spec.ddl)
        return store.read_or_empty(name, spec.ddl)

    out["fact"] = upsert(target("fact", QUAKE_FACT), batch, "id", QUAKE_FACT.names,
                         updated="updated_at")
    sat_batch = batch.withColumnRenamed("id", "event_id")
    for name, spec in SATELLITES.items():
        out[name] = upsert(target(name, spec), sat_batch, "event_id", spec.names, updated="updated_at")
    return out


def integrity_checks(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Key and parent checks of the four warehouse tables, one row per check, in one pass."""
    keys = {"fact": (tables["fact"], "id", "event")}
    rules = [("fact_id_unique", "unique", "fact", None), ("fact_id_not_null", "not_null", "fact", None)]
    for name in SATELLITES:
        keys[name] = (tables[name], "event_id", "event")
        rules += [(f"{name}_key_unique", "unique", name, None), (f"{name}_has_fact", "has_parent", name, "fact")]
    return checks.key_report(spark, keys, rules)


# Layouts of the published tables: the fact by time, a copy of it by
# magnitude type and magnitude, locations by both coordinates alike.
LAYOUTS = {
    "fact": clustered("time"),
    "fact_by_magnitude": clustered("mag_type", "mag"),
    "locations": along_curve(latitude=(-90.0, 90.0), longitude=(-180.0, 180.0)),
}


def quarantine(decoded: DataFrame) -> DataFrame:
    """Fetches that failed a check, with the reason; empty and pre-2000 runs are not failures."""
    reason = (F.when(F.col("outcome") == "http_error", F.lit("http_error"))
              .when(F.col("outcome") == "undecodable",
                    F.when(~F.col("header_ok"), F.lit("header")).otherwise(F.lit("field")))
              .when(F.col("null_ids") > 0, F.lit("null_id"))
              .when(F.col("repeated_ids") > 0, F.lit("repeated_id")))
    return (decoded.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select(*qf.FETCH_COLUMNS, "data_lines", "outcome", "reason"))


def run_quakes(responses: DataFrame, root: str, batch: str | None = None, history: bool = True) -> dict:
    """Load landed quake responses into the tables under ``root``.

    Steps: decode and classify every fetch, write the stage (decoded
    records of this load), quarantine failed fetches, append decodable
    fetches to the history (partitioned by year bucket and load, so a
    repeated load replaces its own partitions), then upsert the fact and
    satellites, check their keys and publish them together.  A ``batch``
    ever published is skipped, which makes stream retries harmless.
    ``history=False`` loads only the warehouse.  Returns the load's id and
    version, and its figures per table.
    """
    spark = configure(responses.sparkSession)
    store = TableStore(spark, f"{root}/warehouse")
    if batch is not None and store.published(batch):
        return {"skipped": batch}
    load = batch or uuid.uuid4().hex[:12]

    decoded = qf.decode_fetches(spread(responses))
    stage_path = f"{root}/stage/load={load}"
    in_history, in_warehouse, lines = F.col("outcome").isin(*HISTORY_OUTCOMES), F.col("outcome") == "warehouse", F.col("data_lines")
    seen = counted(decoded, lambda df: replace(stage_rows(df), stage_path), fetches=F.lit(1), history=in_history, warehouse=in_warehouse,
                   history_rows=F.when(in_history, lines), warehouse_rows=F.when(in_warehouse, lines))
    staged = spark.read.parquet(stage_path)

    append_partitioned(quarantine(staged_fetches(staged)).withColumn("load", F.lit(load)), f"{root}/quarantine", ["load"])
    if history:
        append_history_rows(qf.with_time_bucket(staged.where(in_history).select(*QUAKE_HISTORY.names)), root, load)

    before = {name: store.read_or_empty(name, spec.ddl).count() for name, spec in {"fact": QUAKE_FACT, **SATELLITES}.items()}
    version = publish_warehouse(store, staged.where(in_warehouse).withColumn("load_ts", F.col("updated_at")), load)
    figures = {name: load_figures(seen["fetches"], seen["warehouse"], seen["warehouse_rows"], rows, store.rows[name]) for name, rows in before.items()}
    if history:
        total = read_history(spark, root).count()
        figures["history"] = load_figures(seen["fetches"], seen["history"], seen["history_rows"], total - seen["history_rows"], total)
    return {"load": load, "version": version, "figures": figures}


def publish_warehouse(store: TableStore, rows: DataFrame, load: str) -> int:
    """Upsert the rows of warehouse runs into the fact and satellites, check the keys and publish all together."""
    version = store.next_version()
    collapsed = collapse(rows).persist(StorageLevel.MEMORY_AND_DISK)
    try:  # kept for the four upserts only, so that a long stream does not fill the executors' disks
        tables = warehouse_tables(collapsed, store)
        written = {name: store.write(version, name, df, LAYOUTS.get(name)) for name, df in tables.items()}
    finally:
        collapsed.unpersist()
    store.write(version, "fact_by_magnitude", written["fact"], LAYOUTS["fact_by_magnitude"])
    checks.fail_on_violations(integrity_checks(store.spark, written))
    return store.commit(version, [*written, "fact_by_magnitude"], batch=load)


def append_history(decoded: DataFrame, root: str, load: str) -> None:
    """Append the history rows of decoded fetches as load ``load``.

    The history is partitioned by year bucket and by load; a load that is
    written again replaces its own partitions, so it never adds copies.
    """
    append_history_rows(history_rows(decoded), root, load)


def append_history_rows(history: DataFrame, root: str, load: str) -> None:
    """Append rows that already have the history's columns and ``time_bucket``."""
    history = history.withColumn("load", F.lit(load))
    # Range partitioning gives each task one or two buckets and files ordered
    # by time; the load time splits the many copies of one event.
    order = ("time_bucket", "time", "updated_at")
    history = history.repartitionByRange(*order).sortWithinPartitions(*order)
    append_partitioned(history, f"{root}/history", ["time_bucket", "load"])


# Declared, because a reader that guesses takes buckets such as 2024 for numbers.
HISTORY_SCHEMA = f"{QUAKE_HISTORY.ddl}, time_bucket string, load string"


# Loads of this name stand for the loads that a merge of files replaced (see quake_history_files).
MERGED = "merged-"


def merge_log(spark: SparkSession, root: str) -> TableStore:
    """Log of merges: the version of each merge by ``time_bucket/load`` that it replaced."""
    return TableStore(spark, f"{root}/history_merges")


def visible_history(spark: SparkSession, root: str) -> DataFrame:
    """The history with its partition columns, each row once however far a merge of files is."""
    rows = spark.read.schema(HISTORY_SCHEMA).parquet(f"{root}/history")
    entry = merge_log(spark, root).latest()
    replaced = entry["tables"] if entry else {}
    # Filters on partition columns only: folders that are out are not read.
    done = [f"{MERGED}{version}" for version in set(replaced.values())]
    rows = rows.where(~F.col("load").startswith(MERGED) | F.col("load").isin(*done))
    return rows.where(~F.concat_ws("/", "time_bucket", "load").isin(*replaced)) if replaced else rows


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """The whole event history (copies included), without the load column."""
    return visible_history(spark, root).drop("load")


def read_warehouse_runs(store: TableStore) -> DataFrame:
    """id, ``written_by`` (run_seq of the run that wrote it last) and ``known`` (true) of every event in the fact."""
    fact = store.read_or_empty("fact", f"{QUAKE_FACT.ddl}, {SEQ} bigint")
    return fact.select("id", F.col(SEQ).alias("written_by"), F.lit(True).alias("known"))


def read_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Fact joined with its three satellites, one row per event."""
    store = TableStore(spark, f"{root}/warehouse")
    fact = store.read("fact")
    out = fact.select(*QUAKE_FACT.names[:-1], "updated_at")
    for name in SATELLITES:
        sat = store.read(name).drop("updated_at", "_run_seq")
        out = out.join(sat.withColumnRenamed("event_id", "id"), "id", "left")
    return out.select(*WAREHOUSE_COLUMNS)

"""Earthquake jobs over landed responses, each a function of (spark, root).

``root`` is the folder holding the landed tables.  Jobs that write tables
(history, warehouse, stage) write under a fresh folder inside the shared
checkpoint folder and return what they read back.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedyard.functions import csv
from feedyard.operators import checks, nearby
from feedyard.operators.compare import differences
from feedyard.operators.layout import buckets_between, route_ranges, yearly_ranges
from feedyard.operators.sequence import gap_sessions, neighbor
from feedyard.operators.shape import earliest_period
from feedyard.plans import quake_feed as qf
from feedyard.plans import quake_load as ql
from feedyard.session import configure, scratch_dir
from feedyard.sinks.tables import TableStore, replace
from feedyard.sources import landed
from feedyard.specs import (QUAKE_FACT, QUAKE_FEED_COLUMNS, QUAKE_HISTORY, QUAKE_LOCATIONS,
                            QUAKE_OBSERVATIONS, QUAKE_SOURCES, WAREHOUSE_CUTOFF)

META = ["fetch_id", "run_seq", "run_date", "load_ts"]


def decoded(spark: SparkSession, root: str, responses: DataFrame | None = None) -> DataFrame:
    """Decoded and classified quake fetches of the landed table."""
    configure(spark)
    src = responses if responses is not None else landed.quake_responses(spark, root)
    return qf.staged(qf.decode_fetches(landed.spread(src)), scratch_dir(spark, "quake_decoded"))


def _day(ts) -> Column:
    return F.to_date(ts)


# ---------------------------------------------------------------- decoding

def quake_csv_decode(spark: SparkSession, root: str) -> DataFrame:
    """Records of successful fetches whose header names all 22 feed columns.

    Fields are bound by header name; the 12 numeric fields are doubles and
    a fetch with numeric text that is not a number is left out entirely.
    """
    d = decoded(spark, root).filter(F.col("header_ok") & ~F.col("bad_numbers"))
    rows = qf.numeric_fields(qf.records(d).select(*META, "line_no", *QUAKE_FEED_COLUMNS))
    return rows.withColumn("line_no", F.col("line_no").cast("int"))


def quake_header_drift(spark: SparkSession, root: str) -> DataFrame:
    """Successful fetches whose header is not exactly the standard 22 columns."""
    std = F.array(*[F.lit(c) for c in QUAKE_FEED_COLUMNS])
    d = decoded(spark, root).filter(F.col("http_status") == 200)
    h = F.coalesce(F.col("header"), F.array().cast("array<string>"))
    extra = F.filter(h, lambda x: ~F.array_contains(std, x))
    missing = F.filter(std, lambda x: ~F.array_contains(h, x))
    common_h = F.filter(h, lambda x: F.array_contains(std, x))
    common_s = F.filter(std, lambda x: F.array_contains(h, x))
    return (d.filter(~F.coalesce(h == std, F.lit(False)))
            .select("fetch_id", "run_seq", extra.alias("extra_columns"),
                    missing.alias("missing_columns"), (common_h != common_s).alias("reordered")))


def quake_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Event ids repeated within a fetch, and fetches with NULL ids."""
    d = decoded(spark, root).filter((F.col("http_status") == 200)
                                    & F.array_contains(F.col("header"), "id"))
    rows = qf.records(d).select("fetch_id", "run_seq", F.col("id").alias("event_id"))
    counted = rows.groupBy("fetch_id", "run_seq", "event_id").agg(F.count(F.lit(1)).alias("occurrences"))
    return counted.filter(F.col("event_id").isNull() | (F.col("occurrences") > 1))


def quake_conform_violations(spark: SparkSession, root: str) -> DataFrame:
    """Every field of a successful fetch that its target column cannot store."""
    d = decoded(spark, root).filter(F.col("http_status") == 200)
    rows = qf.records(d).select("fetch_id", "line_no", F.explode("problems").alias("p"))
    return rows.select("fetch_id", F.col("line_no").cast("int"), "p.column_name", "p.value", "p.problem")


def quake_fetch_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """How far each fetch loads: http_error, empty, undecodable, history_only, warehouse.

    Rejected fetches are written to a quarantine table with their reason.
    """
    d = decoded(spark, root)
    replace(ql.quarantine(d), scratch_dir(spark, "quake_quarantine"))
    return d.select("fetch_id", "run_seq", "run_date", "data_lines", "outcome")


def quake_stage_after_runs(spark: SparkSession, root: str) -> DataFrame:
    """The stage after all fetches: rows of the last successful fetch with data.

    Each such fetch replaces the stage; the rows of the last one (highest
    run_seq) are written to a stage folder and read back.  No cast, length
    or key check applies to the stage.
    """
    d = decoded(spark, root).filter((F.col("http_status") == 200) & (F.col("data_lines") > 0))
    last = d.agg(F.max("run_seq").alias("run_seq"))
    rows = qf.records(d.join(F.broadcast(last), "run_seq"))
    stage = qf.numeric_fields(rows.select(*QUAKE_FEED_COLUMNS))
    path = scratch_dir(spark, "quake_stage")
    replace(stage, path)
    return spark.read.parquet(path)


# ----------------------------------------------------------------- history

def history(spark: SparkSession, root: str) -> DataFrame:
    """History rows (without writing): every record of every decodable fetch."""
    return ql.history_rows(decoded(spark, root))


def quake_history_load(spark: SparkSession, root: str) -> DataFrame:
    """Append all decodable fetches to a year-partitioned history and read it back."""
    out = scratch_dir(spark, "quake_history")
    ql.append_history(decoded(spark, root), out, "initial")
    return ql.read_history(spark, out).select(*QUAKE_HISTORY.names, "time_bucket")


def quake_history_buckets(spark: SparkSession, root: str) -> DataFrame:
    """History rows per range under the original half-open yearly bounds."""
    ranges = yearly_ranges(2000, 2026, cold=("1661-01-01 00:00:00", "1999-12-31 00:00:00"))
    h = history(spark, root)
    return h.groupBy(route_ranges(F.col("time"), ranges).alias("bucket")).agg(F.count(F.lit(1)).alias("rows"))


def read_range(spark: SparkSession, root: str, lo: dt.datetime, hi: dt.datetime) -> DataFrame:
    """History rows with lo <= time < hi, reading only the buckets that can hold them."""
    return ql.visible_history(spark, root).filter(F.col("time_bucket").isin(*buckets_between(lo, hi))
                                                   & (F.col("time") >= F.lit(lo)) & (F.col("time") < F.lit(hi)))


def quake_history_range_read(spark: SparkSession, root: str) -> DataFrame:
    """History rows of calendar year 2024, read from the 2024 partition only."""
    out = scratch_dir(spark, "quake_history")
    ql.append_history(decoded(spark, root), out, "initial")
    rows = read_range(spark, out, dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1))
    return rows.select(*QUAKE_HISTORY.names, "time_bucket")


def quake_history_current(spark: SparkSession, root: str) -> DataFrame:
    """Latest record of every event id from the history, pre-2000 runs included."""
    return latest_records(decoded(spark, root))


def latest_records(d: DataFrame) -> DataFrame:
    """The last record of every event id in decodable fetches, and how many fetches hold it."""
    rows = qf.conform(qf.records(d, ql.HISTORY_OUTCOMES)).filter(F.col("id").isNotNull())
    values = [c for c in QUAKE_HISTORY.names if c != "id"]
    latest = rows.groupBy("id").agg(
        F.max_by(F.struct(*values), F.struct("run_seq", "line_no")).alias("v"),
        F.count_distinct("fetch_id").alias("versions"))
    return latest.select("v.*", "id", "versions").select(*QUAKE_HISTORY.names, "versions")


def quake_warehouse_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Events that the warehouse lacks or holds in an older state than the history, with the columns that differ.

    The history takes every decodable fetch, the warehouse leaves out those with
    missing or repeated ids; this shows what such fetches kept out.
    """
    d = decoded(spark, root).where(F.col("run_date") >= F.lit(WAREHOUSE_CUTOFF).cast("date"))
    out = scratch_dir(spark, "quake_states")
    values = [c for c in QUAKE_HISTORY.names if c not in ("id", "updated_at")]
    for name, state in (("history", latest_records(d)), ("warehouse", ql.current_events(d))):
        replace(state.select("id", *values, "updated_at"), f"{out}/{name}")
    history, warehouse = (spark.read.parquet(f"{out}/{name}") for name in ("history", "warehouse"))
    found = differences(history, warehouse, "id", values, "updated_at")
    return found.select("id", F.when(F.col("left_only"), F.lit("missing")).otherwise(F.lit("outdated")).alias("problem"), "differing",
                        F.col("left_updated_at").alias("history_loaded_at"), F.col("right_updated_at").alias("warehouse_loaded_at"))


def quake_distinct_events_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct event ids and exact rows per network and year of the history."""
    h = history(spark, root)
    return h.groupBy("net", F.year("time").alias("year")).agg(
        F.approx_count_distinct("id", 0.01).cast("double").alias("approx_ids"),
        F.count(F.lit(1)).alias("rows"))


# --------------------------------------------------------------- warehouse

def warehouse(spark: SparkSession, root: str, responses: DataFrame | None = None) -> dict[str, DataFrame]:
    """New fact and satellites (pure; nothing written), checked for key violations."""
    return ql.warehouse_tables(ql.collapse(ql.warehouse_rows(decoded(spark, root, responses))))


def _checked(spark, tables, name, spec):
    """The table ``name`` once the key checks of all four pass; each table is written once and read by both."""
    out = scratch_dir(spark, "quake_tables")
    for n, df in tables.items():
        replace(df, f"{out}/{n}")
    kept = {n: spark.read.parquet(f"{out}/{n}") for n in tables}
    checks.fail_on_violations(ql.integrity_checks(spark, kept))
    return kept[name].select(*spec.names)


def quake_fact_load(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every event from runs dated 2000 on, keyed by id."""
    t = warehouse(spark, root)
    return _checked(spark, t, "fact", QUAKE_FACT)


def quake_locations_load(spark: SparkSession, root: str) -> DataFrame:
    t = warehouse(spark, root)
    return _checked(spark, t, "locations", QUAKE_LOCATIONS)


def quake_observations_load(spark: SparkSession, root: str) -> DataFrame:
    t = warehouse(spark, root)
    return _checked(spark, t, "observations", QUAKE_OBSERVATIONS)


def quake_sources_load(spark: SparkSession, root: str) -> DataFrame:
    t = warehouse(spark, root)
    return _checked(spark, t, "sources", QUAKE_SOURCES)


def quake_as_of_state(spark: SparkSession, root: str) -> DataFrame:
    """The fact table as it stood after the fetches executed before 2025-01-01."""
    src = landed.quake_responses(spark, root).filter(
        F.col("load_ts") < F.lit("2025-01-01 00:00:00").cast("timestamp"))
    return warehouse(spark, root, src)["fact"].select(*QUAKE_FACT.names)


def load_warehouse(spark: SparkSession, root: str, history: bool = True) -> str:
    """Run the pipeline into a fresh folder and return that folder."""
    out = scratch_dir(spark, "quake_load")
    ql.run_quakes(landed.quake_responses(spark, root), out, history=history)
    return out


def quake_daily_load(spark: SparkSession, root: str) -> DataFrame:
    """Load every fetch end to end; return the fact joined with its satellites."""
    return ql.read_warehouse(spark, load_warehouse(spark, root))


def quake_warehouse_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Key and parent checks of the four warehouse tables; fails on any violation."""
    t = warehouse(spark, root)
    return checks.fail_on_violations(ql.integrity_checks(spark, t))


def _published(spark, out, name):
    return TableStore(spark, f"{out}/warehouse").read(name).drop("_run_seq")


def quake_time_range_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Events of January 2024 from the time-clustered fact."""
    fact = _published(spark, load_warehouse(spark, root, history=False), "fact")
    return fact.filter((F.col("time") >= F.lit("2024-01-01 00:00:00").cast("timestamp"))
                       & (F.col("time") < F.lit("2024-02-01 00:00:00").cast("timestamp")))


def quake_magnitude_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Events of magnitude type 'ml' with 4.0 <= mag <= 5.0 (as floats)."""
    fact = _published(spark, load_warehouse(spark, root, history=False), "fact_by_magnitude")
    return fact.filter((F.col("mag_type") == "ml")
                       & (F.col("mag") >= F.lit(4.0).cast("float"))
                       & (F.col("mag") <= F.lit(5.0).cast("float")))


def quake_bbox_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Locations inside latitude [30, 45] and longitude [-130, -110], with time and mag."""
    out = load_warehouse(spark, root, history=False)
    loc = _published(spark, out, "locations")
    fact = _published(spark, out, "fact").select(F.col("id").alias("event_id"), "time", "mag")
    box = loc.filter(F.col("latitude").between(F.lit(30.0).cast("float"), F.lit(45.0).cast("float"))
                     & F.col("longitude").between(F.lit(-130.0).cast("float"), F.lit(-110.0).cast("float")))
    return box.join(fact, "event_id", "left").select("event_id", "latitude", "longitude", "place", "time", "mag")


def quake_clustered_write(spark: SparkSession, root: str) -> DataFrame:
    """Publish the clustered fact and location tables; report each file's value ranges.

    One row per written file with the range of its clustering columns, so
    a reader can see that files cover disjoint time and coordinate ranges.
    """
    out = load_warehouse(spark, root, history=False)
    parts = []
    for table, col in (("fact", "time"), ("fact_by_magnitude", "mag"), ("locations", "latitude")):
        df = _published(spark, out, table)
        parts.append(df.groupBy(F.input_file_name().alias("file")).agg(
            F.lit(table).alias("table"), F.lit(col).alias("column"), F.count(F.lit(1)).alias("rows"),
            F.min(col).cast("string").alias("min_value"), F.max(col).cast("string").alias("max_value")))
    result = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return result.select("table", "column", F.regexp_extract("file", r"([^/]+)$", 1).alias("file"),
                         "rows", "min_value", "max_value")


# ------------------------------------------------------------- run history

def warehouse_versions(spark: SparkSession, root: str) -> DataFrame:
    """Conformed rows of every warehouse run (one per event id and run)."""
    return ql.warehouse_rows(decoded(spark, root))


def quake_event_versions(spark: SparkSession, root: str) -> DataFrame:
    """One row per event and warehouse run, valid from its load time to the next run's."""
    rows = warehouse_versions(spark, root).select("id", "run_seq", "load_ts", "type", "status",
                                                  "time", "mag", "mag_type")
    nxt = neighbor(rows, ["id"], ["run_seq"], _day("load_ts"), ["load_ts"], "next", "next_")
    return nxt.select("id", "run_seq", F.col("load_ts").alias("valid_from"),
                      F.col("next_load_ts").alias("valid_to"), (~F.col("next_exists")).alias("is_current"),
                      "type", "status", "time", "mag", "mag_type")


FACT_VALUES = ["type", "status", "time", "mag", "mag_type"]


def quake_revision_log(spark: SparkSession, root: str) -> DataFrame:
    """Each warehouse run that changed an event's fact values against its previous run."""
    rows = warehouse_versions(spark, root).select("id", "run_seq", "load_ts", *FACT_VALUES)
    prev = neighbor(rows, ["id"], ["run_seq"], _day("load_ts"), FACT_VALUES, "prev", "old_")
    changed = F.filter(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"old_{c}")), F.lit(c))
                                 for c in FACT_VALUES]), lambda x: x.isNotNull())
    out = prev.filter(F.col("old_exists")).withColumn("changed", changed).filter(F.size("changed") > 0)
    return out.select("id", "run_seq", "load_ts", "changed", F.col("old_mag"), F.col("mag").alias("new_mag"))


def quake_load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per warehouse run, events it inserted into the fact and events it updated."""
    rows = warehouse_versions(spark, root).select("fetch_id", "run_seq", "run_date", "id")
    first = rows.groupBy("id").agg(F.min("run_seq").alias("first_seq"))
    tagged = rows.join(first, "id")
    return tagged.groupBy("fetch_id", "run_seq", "run_date").agg(
        F.count(F.when(F.col("run_seq") == F.col("first_seq"), 1)).alias("inserted"),
        F.count(F.when(F.col("run_seq") != F.col("first_seq"), 1)).alias("updated"))


def quake_late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Events missing from the first successful fetch of their run date."""
    d = decoded(spark, root).filter(F.col("http_status") == 200)
    fetches = d.select("run_date", "run_seq", "load_ts")
    order = Window.partitionBy("run_date").orderBy("run_seq")
    fetches = fetches.withColumn("_rank", F.row_number().over(order)).withColumn(
        "_first_ts", F.first("load_ts").over(order)).withColumn("_first_seq", F.first("run_seq").over(order))
    rows = qf.records(d).filter(F.col("id").isNotNull()).select("id", "run_date", "run_seq")
    firsts = rows.groupBy("id", "run_date").agg(F.min("run_seq").alias("first_run_seq"))
    out = firsts.join(fetches.withColumnRenamed("run_seq", "first_run_seq"), ["run_date", "first_run_seq"])
    out = out.filter(F.col("first_run_seq") != F.col("_first_seq"))
    delay = (F.unix_micros("load_ts") - F.unix_micros("_first_ts")) / F.lit(3_600_000_000.0)
    return out.select("id", "run_date", "first_run_seq", (F.col("_rank") - 1).cast("bigint").alias("fetches_before"),
                      delay.alias("delay_hours"))


def quake_stray_rows(spark: SparkSession, root: str) -> DataFrame:
    """Records dated outside the one-day window their run asked for."""
    d = decoded(spark, root).filter(F.col("http_status") == 200)
    rows = qf.records(d).select("fetch_id", "line_no", "id", "run_date",
                                F.when(csv.instant_problem(F.col("time")).isNull(), F.col("time").try_cast("timestamp")).alias("time"))
    lo = F.date_add("run_date", -2).cast("timestamp")
    hi = F.date_add("run_date", -1).cast("timestamp")
    stray = rows.filter(F.col("time").isNotNull() & ((F.col("time") < lo) | (F.col("time") >= hi)))
    return stray.select("fetch_id", F.col("line_no").cast("int"), "id", "run_date", "time",
                        F.datediff(F.date_add("run_date", -2), F.to_date("time")).alias("days_early"))


def quake_run_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Every day from the first to the last run date, with its window and what landed."""
    d = decoded(spark, root)
    per_day = d.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count(F.when(F.col("http_status") == 200, 1)).alias("ok_fetches"),
        F.sum("data_lines").alias("data_lines"),
        F.max("run_seq").alias("last_run_seq"))
    span = per_day.agg(F.min("run_date").alias("lo"), F.max("run_date").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("run_date"))
    out = days.join(per_day, "run_date", "left")
    return out.select("run_date", F.date_add("run_date", -2).alias("window_start"),
                      F.date_add("run_date", -1).alias("window_end"),
                      F.coalesce("fetches", F.lit(0)).cast("bigint").alias("fetches"),
                      F.coalesce("ok_fetches", F.lit(0)).cast("bigint").alias("ok_fetches"),
                      F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"),
                      "last_run_seq")


# ----------------------------------------------------------- probe for start

def quake_earliest_year(spark: SparkSession, root: str) -> DataFrame:
    """First probe year whose successful probe holds an event really dated in that year."""
    probes = landed.probe_responses(spark, root)
    probes = (probes.withColumn("fetch_id", F.col("probe_year").cast("bigint"))
              .withColumn("run_seq", F.col("probe_year").cast("bigint"))
              .withColumn("run_date", F.lit(None).cast("date")))
    d = qf.staged(qf.decode_fetches(landed.spread(probes)), scratch_dir(spark, "probe_decoded"))
    rows = qf.records(d.filter(F.col("http_status") == 200)).select(
        F.col("fetch_id").cast("int").alias("probe_year"), "time")
    best = earliest_period(rows, "probe_year", "time")
    return best.select(F.col("probe_year").alias("start_year"), "first_time")


# --------------------------------------------------------------- analytics

def current(spark: SparkSession, root: str) -> DataFrame:
    """Fact and satellites as one wide row per current event (not written)."""
    return ql.current_events(decoded(spark, root))


def quake_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Current events per UTC day and whole-magnitude band, with the largest magnitude."""
    fact = current(spark, root).filter(F.col("time").isNotNull())
    return fact.groupBy(F.to_date("time").alias("day"), F.floor("mag").cast("int").alias("band")).agg(
        F.count(F.lit(1)).alias("events"), F.max("mag").alias("max_mag"))


def top_per_group(df: DataFrame, group: list[str], order: list, k: int, split) -> DataFrame:
    """The first ``k`` rows per group by ``order``, with ``rank``.

    Each group is first cut to ``k`` rows per (group, split) in parallel,
    then the survivors, at most k per split, are ranked per group.
    """
    pre = Window.partitionBy(*group, split).orderBy(*order)
    cut = df.withColumn("_r", F.row_number().over(pre)).filter(F.col("_r") <= k).drop("_r")
    final = Window.partitionBy(*group).orderBy(*order)
    return cut.withColumn("rank", F.row_number().over(final)).filter(F.col("rank") <= k)


def quake_strongest_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Top five current events by magnitude in each UTC calendar year."""
    cur = current(spark, root).filter(F.col("mag").isNotNull() & F.col("time").isNotNull())
    cur = cur.withColumn("year", F.year("time"))
    top = top_per_group(cur, ["year"], [F.col("mag").desc(), F.col("id").asc()], 5, F.dayofyear("time"))
    return top.select("year", F.col("rank").cast("int"), "id", "mag", "time", "place")


def quake_magnitude_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile magnitude per magnitude type."""
    fact = current(spark, root).filter(F.col("mag").isNotNull())
    q = F.percentile_approx("mag", [0.5, 0.9, 0.99], 10000)
    agg = fact.groupBy("mag_type").agg(F.count("mag").alias("n"), q.alias("q"))
    return agg.select("mag_type", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def quake_gr_bvalue(spark: SparkSession, root: str) -> DataFrame:
    """Gutenberg-Richter b-value per network (maximum likelihood, completeness 2.0)."""
    cur = current(spark, root).filter(F.col("net").isNotNull()
                                      & (F.col("mag") >= F.lit(2.0).cast("float")))
    agg = cur.groupBy("net").agg(F.count(F.lit(1)).alias("n"),
                                 F.avg(F.col("mag").cast("double")).alias("mean_mag"))
    return agg.filter(F.col("n") >= 50).withColumn(
        "b_value", F.lit(math.log10(math.e)) / (F.col("mean_mag") - F.lit(1.995)))


def quake_aftershock_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sequences of current events per one-degree cell, split by gaps over six hours."""
    cur = current(spark, root).filter(F.col("time").isNotNull() & F.col("latitude").isNotNull()
                                      & F.col("longitude").isNotNull())
    cur = cur.select("id", "time", "mag", F.floor("latitude").cast("int").alias("cell_lat"),
                     F.floor("longitude").cast("int").alias("cell_lon"))
    s = gap_sessions(cur, ["cell_lat", "cell_lon"], "time", "id", 6 * 3600, F.to_date("time"))
    return s.groupBy("cell_lat", "cell_lon", "session_start").agg(
        F.min("time").alias("start_time"), F.max("time").alias("end_time"),
        F.count(F.lit(1)).alias("events"), F.max("mag").alias("max_mag"),
        F.min_by("id", F.struct("time", "id")).alias("first_id")).drop("session_start")


def network_pairs(events: DataFrame, secs: int = 16, km: float = 100.0) -> DataFrame:
    """Pairs of events from different networks within ``secs`` seconds and ``km`` kilometres.

    Candidates meet on an equi-join of time slot and cube.  Both are twice the
    match distance wide, so a partner can only sit in the same one or in the
    neighbour on the nearer side: one event stays in its own cell, the other is
    copied into 2 slots x 8 cubes.  Every pair within bounds meets exactly once
    and far-apart events never meet; there is no cross join.
    """
    cur = events.dropna(subset=["time", "latitude", "longitude", "net"]).select(
        "id", "net", "time", F.col("latitude").cast("double").alias("lat"), F.col("longitude").cast("double").alias("lon"))
    slot = F.unix_micros("time") / F.lit(2 * secs * 1_000_000)
    side = F.when(slot - F.floor(slot) < 0.5, F.lit(-1)).otherwise(F.lit(1))
    left = nearby.in_own_cube(cur, "lat", "lon", F.lit(km)).withColumn("slot", F.floor(slot))
    right = (nearby.in_near_cubes(cur, "lat", "lon", F.lit(km)).select("*", F.explode(F.array(F.floor(slot), F.floor(slot) + side)).alias("slot"))
             .select("slot", *nearby.AXES, *[F.col(c).alias(f"b_{c}") for c in cur.columns]))
    pairs = left.join(right, ["slot", *nearby.AXES]).where((F.col("id") < F.col("b_id")) & (F.col("net") != F.col("b_net")))
    seconds = F.abs(F.unix_micros("time") - F.unix_micros("b_time")) / F.lit(1_000_000.0)
    dist = nearby.distance_km(F.col("lat"), F.col("lon"), F.col("b_lat"), F.col("b_lon"))
    out = pairs.select(F.col("id").alias("id_a"), F.col("b_id").alias("id_b"), seconds.alias("seconds_apart"), dist.alias("km_apart"))
    return out.filter((F.col("seconds_apart") <= secs) & (F.col("km_apart") <= km))


def quake_cross_network_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of current events from different networks within 16 s and 100 km."""
    return network_pairs(current(spark, root))


def quake_epicenter_clusters(spark: SparkSession, root: str, zones: int = 12, seed: int = 7) -> DataFrame:
    """Seismic zones: k-means over current epicentres on the unit sphere.

    Epicentres become 3-D unit vectors, so distance respects the sphere
    and the date line.  Returns one row per zone with its event count,
    centre, largest magnitude and mean distance of its events from the
    centre.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    cur = current(spark, root).filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    x, y, z = nearby.unit_vector(F.col("latitude").cast("double"), F.col("longitude").cast("double"))
    pts = cur.select("id", "mag", "latitude", "longitude", x.alias("x"), y.alias("y"), z.alias("z"))
    # k-means passes over its input once per iteration, so the input is
    # written once, rather than decoded again on every pass.
    path = scratch_dir(spark, "quake_epicenters")
    replace(pts, path)
    feats = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(spark.read.parquet(path))
    model = KMeans(k=zones, seed=seed, maxIter=30, featuresCol="features", predictionCol="zone").fit(feats)
    assigned = model.transform(feats)
    sums = assigned.groupBy("zone").agg(
        F.count(F.lit(1)).alias("events"), F.max("mag").alias("max_mag"),
        F.sum("x").alias("sx"), F.sum("y").alias("sy"), F.sum("z").alias("sz"))
    norm = F.sqrt(F.col("sx") ** 2 + F.col("sy") ** 2 + F.col("sz") ** 2)
    centres = sums.select("zone", "events", "max_mag",
                          F.degrees(F.asin(F.col("sz") / norm)).alias("center_lat"),
                          F.degrees(F.atan2("sy", "sx")).alias("center_lon"),
                          (F.col("sx") / norm).alias("ux"), (F.col("sy") / norm).alias("uy"),
                          (F.col("sz") / norm).alias("uz"))
    spread_km = assigned.join(centres.select("zone", "ux", "uy", "uz"), "zone").groupBy("zone").agg(
        F.avg(F.lit(nearby.EARTH_KM) * F.acos(F.least(F.lit(1.0), F.col("x") * F.col("ux") + F.col("y") * F.col("uy")
                                               + F.col("z") * F.col("uz")))).alias("mean_km"))
    return centres.join(spread_km, "zone").select(F.col("zone").cast("int"), "events", "center_lat",
                                                 "center_lon", "max_mag", "mean_km")


# ------------------------------------------------------- data-quality reports

def quake_quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    """Fetches the quake pipeline set aside, per reason, read from its quarantine table.

    One row per reason (http_error, header, field, null_id, repeated_id):
    fetches, data_lines, and the first and last run date affected, so an
    operator knows which days to fetch again.
    """
    out = load_warehouse(spark, root, history=False)
    q = spark.read.parquet(f"{out}/quarantine")
    return q.groupBy("reason").agg(F.count(F.lit(1)).alias("fetches"), F.sum("data_lines").alias("data_lines"),
                                   F.min("run_date").alias("first_run_date"), F.max("run_date").alias("last_run_date"))


def quake_type_variants(spark: SparkSession, root: str) -> DataFrame:
    """Spellings of event type and magnitude type among current events.

    One row per (field, exact value): how many current events carry it and
    its trimmed lower-case form, so case and spacing variants of one type
    show up side by side.
    """
    cur = current(spark, root)
    parts = [cur.groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("events"))
             .withColumn("field", F.lit(c)) for c in ("type", "mag_type")]
    both = parts[0].unionByName(parts[1])
    folded = F.lower(F.regexp_replace("value", r"^\s+|\s+$", ""))
    return both.select("field", "value", "events", folded.alias("folded"))

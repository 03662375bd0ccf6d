"""The joke pipeline: one JSON object per fetch into an upserted joke table.

A fetch loads when its status is 200, its body contains the text 'setup',
it parses as a JSON object holding the keys id, type, setup and punchline
(in any order), its id is a 32-bit integer or null, and its type has at
most 50 characters.  Loaded fetches upsert the joke table on joke_id: a
known joke takes the text of its latest fetch and keeps its surrogate id
and creation time; a new joke, and every fetch with a null id, adds a row.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedyard.functions import jsonpaths as js
from feedyard.operators.figures import counted, load_figures
from feedyard.operators.guard import guard_reason
from feedyard.operators.keys import latest_per_key, upsert
from feedyard.session import configure, scratch_dir
from feedyard.sinks.tables import TableStore, append_partitioned, replace
from feedyard.sources import landed
from feedyard.sources.landed import spread
from feedyard.specs import JOKE_KEYS, JOKES

MARKER = "setup"


def decode_jokes(responses: DataFrame) -> DataFrame:
    """Each fetch with its ``outcome`` and, when decodable, its typed fields.

    ``outcome`` is the first that applies: http_error, no_marker,
    bad_json, missing_field, bad_id, too_long, loaded.
    """
    v = js.parse(F.col("body"))
    obj = F.coalesce(js.is_object(v), F.lit(False))
    has_all = F.lit(True)
    for k in JOKE_KEYS:
        has_all = has_all & js.has_path(v, k)
    id_node = js.node(v, "id")
    id_ok = F.is_variant_null(id_node) | js.is_int32(id_node)
    typ = js.text_at(v, "type")
    outcome = (F.coalesce(guard_reason(F.col("http_status"), F.col("body"), MARKER),
                          F.when(~obj, F.lit("bad_json"))
                          .when(~has_all, F.lit("missing_field"))
                          .when(~id_ok, F.lit("bad_id"))
                          .when(F.length(typ) > JOKES.limits["joke_type"], F.lit("too_long"))
                          .otherwise(F.lit("loaded"))))
    parsed = responses.withColumn("_v", v)
    vv = F.col("_v")
    return parsed.select(
        "fetch_id", "run_seq", "run_date", "load_ts", "http_status",
        outcome.alias("outcome"),
        F.when(js.is_int32(js.node(vv, "id")), F.try_variant_get(vv, "$.id", "int")).alias("id"),
        js.text_at(vv, "type").alias("type"), js.text_at(vv, "setup").alias("setup"),
        js.text_at(vv, "punchline").alias("punchline"))


def loaded(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("outcome") == "loaded")


def stage_rows(decoded: DataFrame) -> DataFrame:
    """Loaded fetches in the joke table's names: joke_id, joke_type, setup, punchline."""
    return loaded(decoded).select("fetch_id", "run_seq", "load_ts", F.col("id").alias("joke_id"),
                                  F.col("type").alias("joke_type"), "setup", "punchline")


def upsert_jokes(target: DataFrame, stage: DataFrame) -> DataFrame:
    """New joke table after applying staged fetches in run_seq order."""
    batch = latest_per_key(stage, "joke_id", ["run_seq"], ["joke_type", "setup", "punchline"])
    return upsert(target, batch, "joke_id", JOKES.names, surrogate="id", created="created_at")


def run_jokes(responses: DataFrame, root: str, initial: DataFrame | None = None,
              batch: str | None = None) -> dict:
    """Load landed joke fetches into the joke table under ``root``.

    Decodes every fetch, writes rejected fetches with their reason to the
    quarantine, writes the loaded ones to this load's stage, upserts the
    stage into the current table (``initial`` when nothing is published
    yet) and publishes it.  A ``batch`` ever published is skipped.
    """
    spark = configure(responses.sparkSession)
    store = TableStore(spark, f"{root}/warehouse")
    if batch is not None and store.published(batch):
        return {"skipped": batch}
    load = batch or uuid.uuid4().hex[:12]
    decoded = decode_jokes(spread(responses))
    stage_path = f"{root}/stage/load={load}"
    seen = counted(decoded, lambda df: replace(df, stage_path), fetches=F.lit(1), loaded=F.col("outcome") == "loaded")
    staged = spark.read.parquet(stage_path)
    rejects = staged.filter(F.col("outcome") != "loaded").select(
        "fetch_id", "run_seq", "http_status", F.col("outcome").alias("reason"), F.lit(load).alias("load"))
    append_partitioned(rejects, f"{root}/quarantine", ["load"])
    current = store.read("jokes")
    if current is None:
        current = initial if initial is not None else spark.createDataFrame([], JOKES.ddl)
    table = upsert_jokes(current, stage_rows(staged))
    before, version = current.count(), store.publish({"jokes": table}, batch=load)
    figures = {"jokes": load_figures(seen["fetches"], seen["loaded"], seen["loaded"], before, store.rows["jokes"])}
    return {"load": load, "version": version, "figures": figures}


def read_jokes(spark: SparkSession, root: str) -> DataFrame:
    return TableStore(spark, f"{root}/warehouse").read("jokes").select(*JOKES.names)


# ------------------------------------------------------------------ queries

def _decoded(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return decode_jokes(spread(landed.joke_responses(spark, root)))


def joke_load(spark: SparkSession, root: str) -> DataFrame:
    """Load all joke fetches over the snapshot end to end; the joke table read back."""
    out = scratch_dir(spark, "jokes")
    run_jokes(landed.joke_responses(spark, root), out, landed.joke_snapshot(spark, root))
    return read_jokes(spark, out)


def final_table(spark: SparkSession, root: str) -> DataFrame:
    """The joke table after all fetches, computed without writing."""
    return upsert_jokes(landed.joke_snapshot(spark, root), stage_rows(_decoded(spark, root))).select(*JOKES.names)


def joke_fetch_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Every joke fetch with whether and why it loads; rejects go to a quarantine table."""
    d = _decoded(spark, root).select("fetch_id", "run_seq", "outcome")
    path = scratch_dir(spark, "joke_quarantine")
    d.filter(F.col("outcome") != "loaded").write.parquet(path)
    return d


def joke_json_decode(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per successful fetch whose body is an object with the four keys."""
    d = _decoded(spark, root).filter(
        (F.col("http_status") == 200) & F.col("outcome").isin("loaded", "bad_id", "too_long"))
    return d.select("fetch_id", "run_seq", "load_ts", "id", "type", "setup", "punchline")


def joke_popularity(spark: SparkSession, root: str) -> DataFrame:
    """The twenty joke ids the feed served most often."""
    d = loaded(_decoded(spark, root)).filter(F.col("id").isNotNull())
    counts = d.groupBy(F.col("id").alias("joke_id")).agg(
        F.count(F.lit(1)).alias("served"), F.min("load_ts").alias("first_served"),
        F.max("load_ts").alias("last_served"))
    top = counts.orderBy(F.col("served").desc(), F.col("joke_id").asc()).limit(20)
    # At most twenty rows reach this window.
    rank = F.row_number().over(Window.orderBy(F.col("served").desc(), F.col("joke_id").asc()))
    return top.select(rank.alias("rank"), "joke_id", "served", "first_served", "last_served")


def joke_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Jokes whose delivered type, setup or punchline changed between fetches."""
    d = loaded(_decoded(spark, root)).filter(F.col("id").isNotNull())
    triple = F.struct("type", "setup", "punchline")
    d = d.select(F.col("id").alias("joke_id"), "run_seq", triple.alias("t"))
    per = d.groupBy("joke_id").agg(F.count_distinct("t").alias("versions"),
                                   F.count(F.lit(1)).alias("fetches"),
                                   F.max_by("t", "run_seq").alias("last_t"))
    per = per.filter(F.col("versions") > 1)
    tagged = d.join(per.select("joke_id", "last_t"), "joke_id")
    same = F.col("t").eqNullSafe(F.col("last_t"))
    first_other = tagged.groupBy("joke_id").agg(F.min(F.when(~same, F.col("run_seq"))).alias("first_other"))
    change = (tagged.join(first_other, "joke_id")
              .filter(same & (F.col("run_seq") > F.col("first_other")))
              .groupBy("joke_id").agg(F.min("run_seq").alias("last_change_run_seq")))
    return per.join(change, "joke_id", "left").select("joke_id", "versions", "fetches", "last_change_run_seq")


def joke_duplicate_setups(spark: SparkSession, root: str) -> DataFrame:
    """Different joke ids whose setups match up to case, spacing and punctuation."""
    t = final_table(spark, root).filter(F.col("joke_id").isNotNull() & F.col("setup").isNotNull())
    norm = F.trim(F.regexp_replace(F.regexp_replace(F.lower("setup"), r"[^\p{L}\p{N}]", " "), " +", " "))
    g = t.groupBy(norm.alias("norm")).agg(F.array_sort(F.collect_set("joke_id")).alias("joke_ids"),
                                          F.count(F.lit(1)).alias("rows"))
    return g.filter(F.size("joke_ids") >= 2)


def joke_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Jokes per exact type in the final table, with the trimmed lower-case form."""
    t = final_table(spark, root)
    folded = F.lower(F.regexp_replace("joke_type", r"^\s+|\s+$", ""))
    return t.groupBy("joke_type").agg(F.count(F.lit(1)).alias("jokes")).withColumn("folded", folded)

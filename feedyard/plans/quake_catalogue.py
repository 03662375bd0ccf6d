"""Catalogues made from the earthquake warehouse: one row per quake, and mainshocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.operators.components import Tables, components
from feedyard.operators.nearby import AXES, distance_km, in_near_cubes, in_own_cube
from feedyard.plans import quake_queries as qq

DAY = 86_400_000_000  # microseconds
# Magnitudes from which each step looks for mainshocks; events that have one by then are done.
STEPS = [6.0, 5.0, 4.0, 3.0, float("-inf")]
BAND = 0.5            # mainshocks within so much magnitude share a grid; 6.5, where the reach in time bends, is a border
LARGEST = 12.0        # what is reached does not grow beyond this magnitude; the globe is covered by then


# ---------------------------------------------------------------- one row per quake

def merged(events: DataFrame, pairs: DataFrame, tables: Tables) -> tuple[DataFrame, DataFrame]:
    """The merged catalogue, and the mapping (id, quake_id) of every event.

    ``pairs`` (id_a, id_b) name reports of one quake; chains of pairs count too.  A
    quake is named by its smallest id and valued from the report of most stations.
    """
    roots = components(pairs.select(F.col("id_a").alias("a"), F.col("id_b").alias("b")), tables)
    mapping = tables.keep(events.select("id").join(roots.withColumnRenamed("node", "id"), "id", "left")
                          .select("id", F.coalesce("root", "id").alias("quake_id")))
    values = ["time", "latitude", "longitude", "depth", "mag", "mag_type", "place"]
    # NULL stations come last, ties go to the smallest id.
    best = F.struct(F.col("nst").isNull(), -F.col("nst"), "id")
    catalogue = events.join(mapping, "id").groupBy("quake_id").agg(
        F.count("*").alias("reports"), F.count_distinct("net").alias("networks"),
        F.min_by(F.struct(F.col("id").alias("preferred_id"), *values), best).alias("v"))
    return catalogue.select("quake_id", "reports", "networks", "v.*"), mapping


def quake_merged_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """One row per physical quake, merged from what several networks report of it."""
    tables = Tables(spark, "quake_catalogue")
    events = tables.keep(qq.current(spark, root))
    return merged(events, qq.network_pairs(events), tables)[0]


# ------------------------------------------------------------------- mainshocks

def reach_km(mag: Column) -> Column:
    """How far from a quake its aftershocks lie."""
    return F.pow(F.lit(10.0), 0.1238 * mag + 0.983)


def reach_days(mag: Column) -> Column:
    """How long after a quake its aftershocks come."""
    return F.pow(F.lit(10.0), F.when(mag < 6.5, 0.5409 * mag - 0.547).otherwise(0.032 * mag + 2.7389))


def aftershocks(mains: DataFrame, events: DataFrame) -> DataFrame:
    """id and mainshock_id: for each event in reach of a larger one in ``mains``, the largest of those.

    Each band of magnitudes has a grid as wide as its largest reach.  A mainshock is
    put into the cells that it can reach, an event into its own cell of every band.
    """
    top = F.least((F.floor(F.col("mag") / BAND) + 1) * BAND, F.lit(LARGEST))
    mains = mains.select("*", top.alias("band"))
    bands = mains.select("band").distinct()
    slot = (reach_days(F.col("band") - 1e-9) * DAY).cast("long") + 1  # longest reach in the band
    km = reach_km(F.col("band"))
    begun = F.floor(F.unix_micros("time") / slot)
    # One number for a cell keeps the many copies small.  Cells that share it by chance add no pair, as all limits are tested.
    cell = F.xxhash64("band", "slot", *AXES).alias("cell")
    size = F.least(F.col("mag").cast("double"), F.lit(LARGEST))
    ended = F.floor((F.unix_micros("time") + reach_days(size) * DAY + 1) / slot)
    left = (in_near_cubes(mains, "latitude", "longitude", km, reach_km(size)).select("*", F.explode(F.sequence(begun, ended)).alias("slot"))
            .select(cell, *[F.col(c).alias(f"m_{c}") for c in ("id", "time", "mag", "latitude", "longitude")]))
    # At most two bands per unit of magnitude, so the copies of an event are few.
    right = in_own_cube(events.join(F.broadcast(bands), F.col("mag") < F.col("band")), "latitude", "longitude", km).withColumn("slot", begun).select(cell, *events.columns)
    later = F.unix_micros("time") - F.unix_micros("m_time")
    main = F.least(F.col("m_mag").cast("double"), F.lit(LARGEST))
    near = distance_km(*[F.col(c).cast("double") for c in ("m_latitude", "m_longitude", "latitude", "longitude")])
    found = left.join(right, "cell").where(
        (F.col("mag") < F.col("m_mag")) & (later >= 0) & (later <= reach_days(main) * DAY) & (near <= reach_km(main)))
    return found.groupBy("id").agg(F.min_by("m_id", F.struct(-F.col("m_mag"), "m_time", "m_id")).alias("mainshock_id"))


def declustered(events: DataFrame, tables: Tables) -> DataFrame:
    """id, time, mag, is_mainshock and mainshock_id of every event with time, magnitude and position.

    An event belongs to the largest one that reaches it.  Large events are tried
    first: they take whole aftershock sequences, so that the many small events in
    these are never compared with each other.
    """
    events = tables.keep(events.dropna(subset=["time", "mag", "latitude", "longitude"]).select("id", "time", "mag", "latitude", "longitude"))
    open_, found, above = events, None, float("inf")
    for least in STEPS:
        now = tables.keep(aftershocks(events.where((F.col("mag") >= least) & (F.col("mag") < above)), open_))
        found = now if found is None else found.unionByName(now)
        open_, above = tables.keep(open_.join(now, "id", "left_anti")), least
    out = events.join(found, "id", "left")
    return out.select("id", "time", "mag", F.col("mainshock_id").isNull().alias("is_mainshock"), "mainshock_id")


def quake_declustering(spark: SparkSession, root: str) -> DataFrame:
    """Mainshocks and, for every aftershock, the largest event that it follows."""
    return declustered(qq.current(spark, root), Tables(spark, "quake_declustering"))

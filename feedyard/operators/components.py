"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.session import scratch_dir


class Tables:
    """Intermediate tables in the shared checkpoint folder, one folder per run."""

    def __init__(self, spark: SparkSession, name: str = "tables"):
        self.spark, self.folder, self.count = spark, scratch_dir(spark, name), 0

    def keep(self, frame: DataFrame) -> DataFrame:
        """Write a table and read it back, which also cuts its lineage."""
        self.count += 1
        path = f"{self.folder}/{self.count}"
        frame.write.parquet(path)
        return self.spark.read.schema(frame.schema).parquet(path)


def components(edges: DataFrame, tables: Tables) -> DataFrame:
    """node and root, the smallest node it is connected to, for every node of ``edges`` (a, b) but the roots.

    Alternates between linking larger neighbours and smaller neighbours to
    the smallest one, until every node has one link, to a root.  Every step
    is a join and an aggregation over edges; no task or driver holds a
    component.
    """
    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.min("b").alias("m"))

    edges = tables.keep(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    while True:
        ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up")).unionAll(edges.select("b", F.lit(0)))
        if not ends.groupBy("node").agg(F.max("up").alias("up"), F.count("*").alias("n")).where("up = 1 AND n > 1").count():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = smallest(both).select("a", F.least("a", "m").alias("m"))
        large = both.join(near, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        near = smallest(large)
        small = (large.join(near, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(near.select("a", F.col("m").alias("b"))).where("a != b").distinct())
        edges = tables.keep(small)

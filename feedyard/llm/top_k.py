"""Exact nearest vectors by inner product, in tiles of queries and candidates.

Queries and candidates are dealt into blocks of bounded size.  Every pair of
a query block and a candidate block is one tile: a matrix product of which
only the best ``k`` of each query leave the task.  The top lists of the
tiles are then merged as a tree, so no task sees all lists of a query.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedyard.llm.frames import ready_workers, table

QUERY_BLOCK = 2_000       # queries in a tile
CANDIDATE_BLOCK = 10_000  # candidates in a tile
FAN_IN = 16               # top lists merged at once
EXACT = 2.0 ** 53         # doubles hold all integers up to here


def products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact integer inner products; beyond 64 bits they stop at the limits of a long."""
    reach = [np.abs(m).max(initial=0.0) for m in (queries, candidates)]
    if reach[0] * reach[1] * queries.shape[1] < EXACT:
        return (queries @ candidates.T).astype(np.int64)
    whole = [np.array([[int(x) for x in row] for row in m], object).reshape(m.shape) for m in (queries, candidates)]
    return np.clip(whole[0] @ whole[1].T, -2 ** 63, 2 ** 63 - 1).astype(np.int64)


def tile_top(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best candidates of each query of a tile; ties go to the smaller vec_id."""
    found = []
    if queries.empty or candidates.empty:  # then the frame has no columns
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
    for size, asked in queries.groupby(queries["v"].map(len)):
        there = candidates[candidates["v"].map(len) == size].sort_values("vec_id")
        if there.empty:
            continue
        ids, matrix = there["vec_id"].to_numpy(), np.stack(there["v"]).reshape(len(there), size)
        scores = products(np.stack(asked["v"]).reshape(len(asked), size), matrix)
        for query, row in zip(asked["vec_id"], scores):
            others = ids != query
            own, names = (row, ids) if others.all() else (row[others], ids[others])
            if len(own) > k:
                # All that reach the k-th score, in order of vec_id, hold the winners of a tie.
                least = np.partition(own, len(own) - k)[len(own) - k]
                near = np.flatnonzero(own >= least)
                own, names = own[near], names[near]
            best = np.argsort(-own.astype(object) if own.min(initial=0) == -2 ** 63 else -own, kind="stable")[:k]
            found.append(pd.DataFrame({"query_id": query, "vec_id": names[best], "score": own[best]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")


def search(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` best other vectors of each query.

    ``vectors`` has vec_id and embedding; a component x counts as
    floor(scale * x).  Vectors that are NULL or hold NULL or non-finite
    components take no part, nor do rows without a vec_id; vectors of
    different length are not compared.  A repeated row is a candidate as
    often as it occurs, but asks only once.  No queries or no candidates
    give an empty result.
    """
    ready_workers(vectors.sparkSession)
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    if vectors.schema["embedding"].dataType.elementType.typeName() not in ("float", "double"):
        vectors = vectors.withColumn("embedding", F.col("embedding").cast("array<double>"))
    rows = (vectors.where(F.col("embedding").isNotNull() & F.col("vec_id").isNotNull() & usable)
            .select(F.col("vec_id").cast("long"), is_query.alias("asks"), whole.alias("v")))
    queries = rows.where("asks").select("vec_id", "v").distinct()
    asked, there = rows.agg(F.count_if("asks"), F.count("*")).first()
    blocks, shards = (max(1, math.ceil(n / size)) for n, size in ((asked, QUERY_BLOCK), (there, CANDIDATE_BLOCK)))

    def dealt(frame: DataFrame, own: int, other: int, names: tuple[str, str]) -> DataFrame:
        """Each row in its own block, once for every block of the other side.

        Both sides come from one table; new names tell their columns apart.
        """
        return frame.select(F.col("vec_id").alias("vec_id"), F.col("v").alias("v"), F.pmod(F.xxhash64("vec_id"), F.lit(own)).cast("int").alias(names[0]),
                            F.explode(F.sequence(F.lit(0), F.lit(other - 1))).alias(names[1]))

    left = dealt(queries, blocks, shards, ("block", "shard")).groupBy("block", "shard")
    right = dealt(rows, shards, blocks, ("shard", "block")).groupBy("block", "shard")

    def tile(key, q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        return tile_top(q, c, k).assign(shard=key[1])

    lists = left.cogroup(right).applyInPandas(tile, "query_id long, vec_id long, score long, shard int")
    order = (F.desc("score"), F.asc("vec_id"))
    while shards > FAN_IN:
        shards = math.ceil(shards / FAN_IN)
        lists = (lists.withColumn("shard", F.floor(F.col("shard") / FAN_IN).cast("int"))
                 .withColumn("rank", F.row_number().over(Window.partitionBy("query_id", "shard").orderBy(*order)))
                 .where(F.col("rank") <= k).drop("rank"))
    return (lists.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order)))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches, among all vectors, of each vector whose id is divisible by 100."""
    return search(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)

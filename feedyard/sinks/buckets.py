"""Keyed tables whose upserts cost as much as their batch, not as the table.

A table is split by a hash of its key into about as many buckets as a bucket has
rows.  An upsert reads and writes only the buckets that hold keys of its batch;
all other files stay as they are.  The publish log of :class:`TableStore` names
the version of each bucket, so readers see all tables of a load or none.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedyard.operators.keys import SEQ, upsert
from feedyard.sinks.tables import TableStore, empty
from feedyard.specs import TableSpec


@dataclass
class Upserted:
    """Names and version to publish, and what the upsert did to a table's rows."""

    pieces: list[str]
    inserted: int
    updated: int
    kept: int
    untouched: int


def bucket_of(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def pieces(store: TableStore, name: str) -> tuple[int, dict[int, int]]:
    """Number of buckets of a table, and the version of each bucket that has rows; 0 without any."""
    entry = store.latest()
    found = [(int(of), int(bucket), version) for (table, of, bucket), version in
             ((piece.split("/"), v) for piece, v in (entry["tables"] if entry else {}).items() if piece.count("/") == 2) if table == name]
    buckets = max((of for of, _, _ in found), default=0)  # a table that grew was written anew in more buckets
    return buckets, {bucket: version for of, bucket, version in found if of == buckets}


def read_buckets(store: TableStore, spec: TableSpec, only: set[int] | None = None) -> DataFrame:
    """A table, or the part of it in the buckets ``only``."""
    buckets, versions = pieces(store, spec.name)
    paths = [f"{folder(store, spec.name, buckets, v)}/bucket={b}" for b, v in versions.items() if only is None or b in only]
    schema = f"{spec.ddl}, {SEQ} bigint"
    return store.spark.read.schema(schema).parquet(*paths) if paths else empty(store.spark, schema)


def folder(store: TableStore, name: str, buckets: int, version: int) -> str:
    return f"{store.path(name, version)}/of={buckets}"


def find_keys(store: TableStore, spec: TableSpec, keys: list) -> DataFrame:
    """Rows of the given keys, read from their buckets only."""
    buckets, _ = pieces(store, spec.name)
    wanted = store.spark.createDataFrame([(k,) for k in keys], f"{spec.key} {dict(spec.columns)[spec.key]}")
    only = {r[0] for r in wanted.select(bucket_of(spec.key, buckets or 1)).distinct().collect()}
    return read_buckets(store, spec, only).where(F.col(spec.key).isin(keys))


def upsert_buckets(store: TableStore, version: int, spec: TableSpec, batch: DataFrame) -> Upserted:
    """Write the buckets of ``spec`` that ``batch`` changes; they show once ``pieces`` are committed.

    ``batch`` comes from ``latest_per_key`` and has no NULL key.  A table that has
    outgrown its buckets fourfold is written anew in more of them.
    """
    buckets, versions = pieces(store, spec.name)
    before = read_buckets(store, spec).count()  # from the files' footers
    fits = math.log2(max(before, batch.count() if not before else 0, 1)) / 2
    if not buckets or fits >= math.log2(buckets) + 1:
        buckets, touched, target = 2 ** round(fits), None, read_buckets(store, spec)
    else:
        touched = {r[0] for r in batch.select(bucket_of(spec.key, buckets)).distinct().collect()}
        target = read_buckets(store, spec, touched)
    out = folder(store, spec.name, buckets, version)
    (upsert(target, batch, spec.key, spec.names, updated=spec.updated).withColumn("bucket", bucket_of(spec.key, buckets))
     .repartition("bucket").sortWithinPartitions("bucket", spec.key).write.mode("overwrite").partitionBy("bucket").parquet(out))
    written = store.spark.read.parquet(out).groupBy("bucket").count().collect()
    replaced = before if touched is None else target.count()
    inserted = sum(r["count"] for r in written) - replaced
    updated = batch.count() - inserted
    return Upserted([f"{spec.name}/{buckets}/{r['bucket']}" for r in written], inserted, updated, before - updated, before - replaced)

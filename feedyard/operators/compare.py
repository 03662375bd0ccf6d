"""Finding the rows in which two versions of a keyed table differ."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16  # digests that are compared before any row is


def bucket_digests(table: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """bucket, rows and a digest of the rows of each bucket, whatever their order."""
    # A hash skips NULLs, so each value goes in with the fact that it is one.
    parts = [part for c in (key, *columns) for part in (F.col(c), F.col(c).isNull())]
    return (table.groupBy(F.pmod(F.xxhash64(key), F.lit(BUCKETS)).alias("bucket"))
            .agg(F.count("*").alias("rows"), F.bit_xor(F.xxhash64(*parts)).alias("digest")))


def differences(left: DataFrame, right: DataFrame, key: str, columns: list[str], carry: str) -> DataFrame:
    """key, left_only, right_only, differing and both sides' ``carry`` for every key whose ``columns`` differ.

    Both tables hold each key once and no NULL key.  They are first compared by
    one digest per bucket of keys; only rows of differing buckets are then shuffled
    and compared by column.  NULL equals NULL.
    """
    a, b = (bucket_digests(t, key, columns) for t in (left, right))
    both = a.join(b.withColumnsRenamed({"rows": "rows_b", "digest": "digest_b"}), "bucket", "full")
    open_ = both.where(~(F.col("rows").eqNullSafe(F.col("rows_b")) & F.col("digest").eqNullSafe(F.col("digest_b")))).select("bucket")

    def side(table: DataFrame, name: str) -> DataFrame:
        rows = table.withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(BUCKETS))).join(F.broadcast(open_), "bucket", "left_semi")  # at most BUCKETS
        return rows.select(key, F.struct(*columns).alias(name), F.col(carry).alias(f"{name}_{carry}"))

    joined = side(left, "left").join(side(right, "right"), key, "full")
    names = F.array(*[F.when(~F.col(f"left.{c}").eqNullSafe(F.col(f"right.{c}")), F.lit(c)) for c in columns])
    one_sided = F.col("left").isNull() | F.col("right").isNull()
    return joined.select(
        key, F.col("right").isNull().alias("left_only"), F.col("left").isNull().alias("right_only"),
        F.when(one_sided, F.array().cast("array<string>")).otherwise(F.array_compact(names)).alias("differing"),
        f"left_{carry}", f"right_{carry}").where("left_only OR right_only OR size(differing) > 0")

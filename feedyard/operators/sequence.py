"""Ordered operations per key that stay parallel when one key is huge.

A window partitioned by a key puts every row of that key in one task.
When a single key can hold a large share of all rows (an aftershock cell,
an event delivered by thousands of re-runs), that task decides the run
time.  These operators split each key further by a coarse ``bucket`` that
grows with the order (a day, for example): the ordered step runs per
(key, bucket), and what crosses a bucket border (the last row of the
previous bucket, a running count) comes from a small per-(key, bucket)
summary, one row per bucket, that is combined per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _struct(cols: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def neighbor(df: DataFrame, key: list[str], order: list[str], bucket: Column, cols: list[str],
             direction: str = "prev", prefix: str = "prev_") -> DataFrame:
    """Adds the ``cols`` of the previous (or next) row of the same key.

    Rows are ordered by ``order`` (a total order within a key) and
    ``bucket`` must not decrease along it.  Adds ``{prefix}{c}`` for each
    column and ``{prefix}exists``, false for the first (or last) row.
    """
    prev = direction == "prev"
    b = df.withColumn("_bucket", bucket)
    inner = Window.partitionBy(*key, "_bucket").orderBy(*[F.col(c) for c in order])
    shift = (lambda c: F.lag(c)) if prev else (lambda c: F.lead(c))
    packed = _struct(list(dict.fromkeys(cols + order)))
    b = b.withColumn("_near", shift(packed).over(inner))

    pick = F.max_by if prev else F.min_by
    edges = b.groupBy(*key, "_bucket").agg(pick(packed, _struct(order)).alias("_edge"))
    across = Window.partitionBy(*key).orderBy("_bucket")
    edges = edges.withColumn("_carry", (F.lag if prev else F.lead)("_edge").over(across)).drop("_edge")
    joined = b.join(edges, [*key, "_bucket"], "left")
    near = F.coalesce(F.col("_near"), F.col("_carry"))
    out = joined.select(*df.columns, *[near[c].alias(f"{prefix}{c}") for c in cols],
                        near.isNotNull().alias(f"{prefix}exists"))
    return out


def gap_sessions(df: DataFrame, key: list[str], ts: str, tie: str, gap_seconds: int,
                 bucket: Column) -> DataFrame:
    """Adds ``session_start``: the time of the first row of each row's session.

    Within a key, rows ordered by (ts, tie) form one session while the gap
    to the previous row is at most ``gap_seconds``; a larger gap starts a
    new session.  ``bucket`` must not decrease with ``ts``.
    """
    with_prev = neighbor(df, key, [ts, tie], bucket, [ts], "prev", "_p_")
    gap = F.unix_micros(F.col(ts)) - F.unix_micros(F.col(f"_p_{ts}"))
    starts = with_prev.withColumn(
        "_start", F.when(~F.col("_p_exists") | (gap > F.lit(gap_seconds * 1_000_000)), F.col(ts)))
    starts = starts.withColumn("_bucket", bucket)
    inner = (Window.partitionBy(*key, "_bucket").orderBy(F.col(ts), F.col(tie))
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    starts = starts.withColumn("_run", F.max("_start").over(inner))
    last = starts.groupBy(*key, "_bucket").agg(F.max("_start").alias("_last_start"))
    across = Window.partitionBy(*key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    last = last.withColumn("_carry", F.max("_last_start").over(across)).drop("_last_start")
    out = starts.join(last, [*key, "_bucket"], "left")
    return out.select(*df.columns, F.coalesce("_run", "_carry").alias("session_start"))

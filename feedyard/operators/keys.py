"""Keyed merges: collapsing many runs, surrogate ids, upserts and lookups.

The targets are current-state tables keyed by a natural key.  A load of
many runs reaches the state those runs reach one after another: for each
key the values of its latest delivery win, while the surrogate id and the
creation time come from its first delivery.  A NULL natural key never
matches anything, so every such row is inserted as a row of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedyard.session import checkpoint_dir

SEQ = "_run_seq"


def latest_per_key(rows: DataFrame, key: str, order: list[str], values: list[str],
                   load_ts: str = "load_ts") -> DataFrame:
    """One row per key: values of its latest delivery, audit data of its first.

    ``order`` is a total order of deliveries (for example run_seq and the
    position in the response).  Rows with a NULL key are not merged; each
    is returned as it is.  Columns: key, values, ``_first`` (order struct of
    the first delivery), ``_created`` (its load time), ``_updated`` (load
    time of the latest) and ``_run_seq`` (run_seq of the latest).

    Both aggregates merge partially on the map side, so a key delivered
    millions of times costs one row per task before the shuffle.
    """
    by = F.struct(*[F.col(c) for c in order])
    keyed = rows.filter(F.col(key).isNotNull())
    merged = keyed.groupBy(key).agg(
        F.max_by(F.struct(*[F.col(c) for c in values], F.col(load_ts).alias("_updated"),
                          F.col(order[0]).alias(SEQ)), by).alias("_last"),
        F.min_by(F.struct(by.alias("_first"), F.col(load_ts).alias("_created")), by).alias("_head"),
    )
    merged = merged.select(key, "_last.*", "_head.*")
    loose = rows.filter(F.col(key).isNull()).select(
        key, *values, F.col(load_ts).alias("_updated"), F.col(order[0]).alias(SEQ),
        by.alias("_first"), F.col(load_ts).alias("_created"))
    return merged.unionByName(loose)


def assign_ids(rows: DataFrame, order: str | Column, start: int, id_col: str = "id") -> DataFrame:
    """Number rows start+1, start+2, ... by ``order``, which must be total.

    The rows are range-partitioned on the order and sorted within each
    partition, each row takes its position inside its partition, and a
    partition's offset is the number of rows in the partitions before it.
    Only the per-partition counts (one row per partition) are combined, so
    no step puts all rows in one task.  The numbered rows are checkpointed
    to the shared checkpoint folder, which fixes the numbering even when a
    task is re-run after an executor loss.
    """
    checkpoint_dir(rows.sparkSession)
    ordered = F.col(order) if isinstance(order, str) else order
    ranged = rows.repartitionByRange(ordered).sortWithinPartitions(ordered)
    tagged = ranged.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), 33)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition, so this window and the broadcast stay small.
    offsets = counts.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(part, 33)
    numbered = tagged.join(F.broadcast(offsets), part == F.col("_part"))
    return numbered.withColumn(id_col, F.lit(start) + F.col("_offset") + local + 1).drop(
        "_mid", "_part", "_offset")


def max_id(target: DataFrame, id_col: str = "id") -> int:
    """Largest surrogate id of a table, 0 when it is empty."""
    value = target.agg(F.max(id_col)).first()[0]
    return int(value or 0)


def upsert(target: DataFrame, batch: DataFrame, key: str, columns: list[str], *,
           surrogate: str | None = None, created: str | None = None,
           updated: str | None = None) -> DataFrame:
    """New contents of ``target`` after upserting a collapsed ``batch``.

    ``batch`` comes from :func:`latest_per_key`.  A key only in the target
    stays as it is; a key in both takes every value column from the batch,
    NULLs included, keeps its surrogate and creation time, and moves its
    update time.  A batch row with a new or NULL key is inserted with a new
    surrogate (numbered by its first delivery), creation time and update
    time.  When the target records the run that last wrote a row, a batch
    row from an older run leaves that row alone, so late runs cannot undo
    newer ones.  Nothing is deleted.
    """
    values = [c for c in columns if c not in {key, surrogate, created, updated}]
    tracked = SEQ in target.columns
    tgt = target if tracked else target.withColumn(SEQ, F.lit(None).cast("bigint"))
    keys = tgt.select(key).filter(F.col(key).isNotNull())
    keyed = batch.filter(F.col(key).isNotNull())
    fresh = keyed.join(keys, key, "left_anti").unionByName(batch.filter(F.col(key).isNull()))

    b = keyed.select(key, *[F.col(c).alias(f"_b_{c}") for c in values],
                       F.col("_updated").alias("_b__updated"), F.col(SEQ).alias("_b__seq"),
                       F.lit(True).alias("_hit"))
    joined = tgt.filter(F.col(key).isNotNull()).join(b, key, "left")
    take = F.col("_hit") & (F.col(SEQ).isNull() | (F.col("_b__seq") > F.col(SEQ)))
    kept = []
    for c in columns:
        if c in values:
            kept.append(F.when(take, F.col(f"_b_{c}")).otherwise(F.col(c)).alias(c))
        elif c == updated:
            kept.append(F.when(take, F.col("_b__updated")).otherwise(F.col(c)).alias(c))
        else:
            kept.append(F.col(c))
    kept.append(F.when(take, F.col("_b__seq")).otherwise(F.col(SEQ)).alias(SEQ))
    # Rows without a key match nothing and stay out of the join, where they would meet in one task.
    existing = joined.select(*kept).unionByName(tgt.filter(F.col(key).isNull()).select(*columns, SEQ))

    if surrogate is not None:
        start = max_id(tgt, surrogate)
        fresh = assign_ids(fresh, F.col("_first"), start, surrogate)
    added = []
    for c in columns:
        if c == created:
            added.append(F.col("_created").alias(c))
        elif c == updated:
            added.append(F.col("_updated").alias(c))
        else:
            added.append(F.col(c))
    added.append(F.col(SEQ))
    return existing.unionByName(fresh.select(*added))


def lookup_key(rows: DataFrame, parent: DataFrame, on: str, take: str, into: str) -> DataFrame:
    """Copy ``parent.take`` onto ``rows`` as ``into`` where ``rows.on`` matches.

    Rows whose key is NULL or has no parent keep a NULL.  The parent's key
    is unique, so the join never multiplies rows.
    """
    ref = parent.select(F.col(on).alias("_k"), F.col(take).alias("_v")).filter(F.col("_k").isNotNull())
    keyed = rows.filter(F.col(on).isNotNull())
    found = keyed.join(ref, keyed[on] == ref["_k"], "left").withColumn(into, F.col("_v").cast("bigint")).drop("_k", "_v")
    return found.unionByName(rows.filter(F.col(on).isNull()).withColumn(into, F.lit(None).cast("bigint")))

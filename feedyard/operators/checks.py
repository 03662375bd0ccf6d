"""Table checks that stand in for declared key constraints.

Parquet tables declare no primary, unique or foreign keys, so a load
checks them itself before it publishes.  Each check returns the offending
rows; :func:`integrity_report` counts them per named check.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def repeated_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose non-NULL key occurs more than once, with ``occurrences``.

    Counting is a partial aggregation, so a hot key costs one row per task
    before the shuffle; only the keys found repeated are joined back.
    """
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    counts = df.filter(present).groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.filter(F.col("occurrences") > 1)


def null_keys(df: DataFrame, key: str) -> DataFrame:
    """Rows with a NULL key."""
    return df.filter(F.col(key).isNull())


def orphans(child: DataFrame, parent: DataFrame, on: str, parent_key: str | None = None) -> DataFrame:
    """Child rows with a non-NULL reference that no parent row carries."""
    pk = parent_key or on
    ref = parent.select(F.col(pk).alias("_pk")).filter(F.col("_pk").isNotNull())
    return child.filter(F.col(on).isNotNull()).join(ref, F.col(on) == F.col("_pk"), "left_anti")


def count_rows_with_repeated_key(df: DataFrame, key: str) -> DataFrame:
    """Number of rows (not keys) whose non-NULL key occurs more than once."""
    return repeated_keys(df, [key]).agg(F.coalesce(F.sum("occurrences"), F.lit(0)).alias("violations"))


def integrity_report(spark: SparkSession, checks: list[tuple[str, DataFrame]]) -> DataFrame:
    """One row per named check with the number of offending rows.

    Each entry is (name, offending rows).  The counts are aggregates, so
    the report is as many rows as there are checks.
    """
    parts = [bad.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(name).alias("check"), "violations")
             for name, bad in checks]
    return reduce(DataFrame.unionByName, parts)


def rows_with_repeated_key(df: DataFrame, key: str) -> DataFrame:
    """The rows themselves whose non-NULL key occurs more than once."""
    rep = repeated_keys(df, [key]).select(F.col(key).alias("_rk"))
    return df.join(rep, F.col(key) == F.col("_rk"), "left_semi")


def fail_on_violations(report: DataFrame) -> DataFrame:
    """Raise when any check of a report counts a violation; else return it."""
    bad = [r for r in report.collect() if r["violations"]]
    if bad:
        raise ValueError("integrity checks failed: " + ", ".join(f"{r['check']}={r['violations']}" for r in bad))
    return report


def key_report(spark: SparkSession, keys: dict[str, tuple[DataFrame, str, str]],
               rules: list[tuple[str, str, str, str | None]]) -> DataFrame:
    """Key checks of several tables in one pass, one row per named check.

    ``keys`` maps a key set name to (table, key column, domain); key sets of
    one domain are compared with each other.  ``rules`` lists (check name,
    kind, key set, other key set) with kind 'unique' (rows whose non-NULL
    key occurs more than once), 'not_null' (rows with a NULL key) or
    'has_parent' (rows whose non-NULL key is not in the other key set).

    All key columns are tagged and unioned, then counted per (domain, key)
    and key set in one partially aggregated shuffle; the checks are sums
    over those counts.
    """
    parts = [df.select(F.lit(domain).alias("_domain"), F.col(key).cast("string").alias("_key"),
                       F.lit(name).alias("_set")) for name, (df, key, domain) in keys.items()]
    tagged = reduce(DataFrame.unionByName, parts)
    counts = tagged.groupBy("_domain", "_key").agg(
        *[F.count_if(F.col("_set") == name).alias(name) for name in keys])
    has_key = F.col("_key").isNotNull()
    sums = []
    for check, kind, name, other in rules:
        n = F.col(name)
        if kind == "unique":
            expr = F.when(has_key & (n > 1), n)
        elif kind == "not_null":
            expr = F.when(~has_key, n)
        elif kind == "has_parent":
            expr = F.when(has_key & (F.col(other) == 0), n)
        else:
            raise ValueError(kind)
        sums.append(F.coalesce(F.sum(expr), F.lit(0)).cast("bigint").alias(check))
    totals = counts.agg(*sums)
    pairs = ", ".join(f"'{check}', `{check}`" for check, *_ in rules)
    return totals.selectExpr(f"stack({len(rules)}, {pairs}) AS (check, violations)")

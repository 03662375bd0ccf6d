"""Shaping batches: flattening nested structs, projections, gates and conforming.

These are the small steps between decoding and loading: flatten nested
objects into leaf columns, add a typed NULL placeholder, select and
rename, keep only runs that delivered rows or are past a cutoff, and check
that values fit their target columns before casting them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedyard.specs import FLOAT_MAX, TableSpec


def flatten(df: DataFrame, sep: str = ".") -> DataFrame:
    """Nested struct columns to leaf columns named by their path joined with ``sep``.

    Arrays and maps stay whole.  One ``select``; no data moves.
    """
    cols: list[Column] = []

    def walk(prefix: list[str], dtype, ref: Column) -> None:
        if isinstance(dtype, StructType):
            for f in dtype.fields:
                walk(prefix + [f.name], f.dataType, ref.getField(f.name))
        else:
            cols.append(ref.alias(sep.join(prefix)))

    for f in df.schema.fields:
        walk([f.name], f.dataType, F.col(f"`{f.name}`"))
    return df.select(*cols)


def with_null(df: DataFrame, name: str, dtype: str = "bigint") -> DataFrame:
    """Adds an all-NULL column of a given type, a placeholder a later step fills."""
    return df.withColumn(name, F.lit(None).cast(dtype))


def project(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Select ``mapping``'s source columns under their new names, in mapping order."""
    return df.select(*[F.col(f"`{src}`").alias(dst) for dst, src in mapping.items()])


def non_empty_runs(runs: DataFrame, rows: DataFrame, on: str = "run_seq") -> DataFrame:
    """Runs that delivered at least one row; an empty run changes nothing downstream."""
    return runs.join(rows.select(on).distinct(), on, "left_semi")


def after_cutoff(df: DataFrame, cutoff: str, on: str = "run_date") -> DataFrame:
    """Rows whose ``on`` date is on or after ``cutoff`` (an ISO date)."""
    return df.filter(F.col(on) >= F.lit(cutoff).cast("date"))


def value_problems(df: DataFrame, spec: TableSpec, source: dict[str, str] | None = None) -> DataFrame:
    """One row per value of ``df`` that the target column of ``spec`` cannot store.

    ``source`` maps target columns to source columns (same name by default).
    Text longer than its limit is 'too_long'; text that does not cast to a
    number or instant is 'unparseable'; a number beyond single precision for
    a float column is 'out_of_range'.  NULL is never a problem.
    """
    source = source or {}
    checks = []
    for name, dtype in spec.columns:
        src = source.get(name, name)
        if src not in df.columns:
            continue
        v = F.col(f"`{src}`")
        if dtype == "string":
            limit = spec.limits.get(name, 255)
            bad = F.when(F.length(v) > limit, F.lit("too_long"))
        elif dtype in ("float", "double", "int", "bigint", "timestamp", "date"):
            as_text = v.cast("string")
            cast = as_text.try_cast(dtype if dtype != "float" else "double")
            bad = F.when(v.isNotNull() & cast.isNull(), F.lit("unparseable"))
            if dtype == "float":
                bad = bad.when(F.abs(cast) > F.lit(FLOAT_MAX), F.lit("out_of_range"))
        else:
            continue
        checks.append(F.struct(F.lit(name).alias("column_name"), v.cast("string").alias("value"),
                               bad.alias("problem")))
    found = df.select("*", F.explode(F.filter(F.array(*checks), lambda c: c["problem"].isNotNull())).alias("_p"))
    return found.select(*df.columns, "_p.*")


def conform(df: DataFrame, spec: TableSpec, source: dict[str, str] | None = None) -> DataFrame:
    """Cast ``df`` to ``spec``'s columns, failing on any value the target cannot store.

    Spark's casts would silently truncate nothing and turn an out-of-range
    double into an infinite float, so lengths and ranges are checked
    first, inside the same pass, with ``raise_error``.
    """
    source = source or {}
    out = []
    for name, dtype in spec.columns:
        src = source.get(name, name)
        if src not in df.columns:
            continue
        v = F.col(f"`{src}`")
        if dtype == "string":
            limit = spec.limits.get(name, 255)
            v = F.when(F.length(v) > limit, F.raise_error(F.lit(f"{name}: text over {limit} characters"))
                       ).otherwise(v)
        elif dtype == "float":
            d = v.cast("double")
            v = F.when(F.abs(d) > F.lit(FLOAT_MAX), F.raise_error(F.lit(f"{name}: beyond single precision"))
                       ).otherwise(d)
        out.append(v.cast(dtype).alias(name))
    return df.select(*out)


def earliest_period(rows: DataFrame, period: str, time_text: str) -> DataFrame:
    """The smallest period holding a row really dated in it, and that row's earliest instant.

    A row counts for its period when its time text begins with the period
    (four digits) and '-'.  One row; both NULL when no period qualifies.
    """
    own = rows.filter(F.col(time_text).startswith(
        F.concat(F.lpad(F.col(period).cast("string"), 4, "0"), F.lit("-"))))
    per = own.groupBy(period).agg(F.min(F.col(time_text).try_cast("timestamp")).alias("first_time"))
    best = per.agg(F.min_by(F.struct(period, "first_time"), period).alias("b"))
    return best.select(F.col(f"b.{period}").alias(period), F.col("b.first_time").alias("first_time"))


def assign_runs(rows: DataFrame, ts: str, lag_days: int = 2) -> DataFrame:
    """Adds ``run_date``: the daily run whose window holds the row's time (day + lag)."""
    return rows.withColumn("run_date", F.date_add(F.to_date(F.col(ts)), lag_days))


def union_all(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)

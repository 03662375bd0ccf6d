"""Parquet tables in one folder, published together.

Parquet has no transactions, and overwriting a folder that the same job
reads fails and leaves it empty.  So every load writes the new contents of
each table it changes into a fresh version folder, and only then appends
one line to the folder's publish log naming the tables it changed.
Readers take the latest version of each table from the log, so they see
either all tables of a load or none.  The log also records the id of the load that made the
version, which lets a retried micro-batch see that it already ran, even if
other loads were published since.

The append-only history is different: it is partitioned by time bucket and
by the load that wrote it, and a load overwrites only its own partitions,
so writing the same load twice leaves one copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from feedyard.operators.figures import counted

LOG_SCHEMA = "version long, batch string, tables map<string, long>"


def empty(spark: SparkSession, ddl: str) -> DataFrame:
    """A table without rows.  The limit tells the optimizer so, which then drops joins with it instead of shuffling the other side."""
    return spark.createDataFrame([], ddl).limit(0)


class TableStore:
    """Versioned tables under ``root`` with a shared publish log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log = f"{self.root}/_publish_log"
        self.rows: dict[str, int] = {}  # of the tables written through this store

    def latest(self) -> dict | None:
        """The latest version and the version of every table as of it, None before the first publish."""
        log = self.log()
        if log is None:
            return None
        found = (log.select("version", F.explode_outer("tables").alias("name", "at")).groupBy("name")
                 .agg(F.max("at").alias("at"), F.max("version").alias("version")).collect())
        return {"version": max(r["version"] for r in found), "tables": {r["name"]: r["at"] for r in found if r["name"]}}

    def log(self) -> DataFrame | None:
        """All log entries, None before the first publish; any other failure to read them is raised."""
        try:
            return self.spark.read.schema(LOG_SCHEMA).json(self._log)
        except AnalysisException as err:
            if err.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    def path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/version={version}"

    def read(self, name: str) -> DataFrame | None:
        """Current contents of a table, None when it was never published."""
        entry = self.latest()
        if entry is None or name not in (entry["tables"]):
            return None
        return self.spark.read.parquet(self.path(name, entry["tables"][name]))

    def read_or_empty(self, name: str, ddl: str) -> DataFrame:
        df = self.read(name)
        return df if df is not None else empty(self.spark, ddl)

    def published(self, batch: str) -> bool:
        """Whether any publish so far, not only the latest, was made by load ``batch``."""
        log = self.log()
        return log is not None and not log.where(F.col("batch") == batch).isEmpty()

    def ensure(self, ddls: dict[str, str]) -> None:
        """Publish empty tables for names never published; existing data stays."""
        entry = self.latest()
        have = set(entry["tables"] if entry is not None else ())
        missing = {n: self.spark.createDataFrame([], ddl) for n, ddl in ddls.items() if n not in have}
        if missing:
            self.publish(missing)

    def next_version(self) -> int:
        entry = self.latest()
        return (entry["version"] + 1) if entry is not None else 1

    def write(self, version: int, name: str, df: DataFrame, layout=None) -> DataFrame:
        """Write an unpublished version of one table and return it read back."""
        out = layout(df) if layout is not None else df
        self.rows[name] = counted(out, lambda df: replace(df, self.path(name, version)), rows=F.lit(1))["rows"]
        return self.spark.read.parquet(self.path(name, version))

    def commit(self, version: int, names: list[str], batch: str | None = None) -> int:
        """Publish the written versions of ``names`` in one log line."""
        line = self.spark.createDataFrame([(version, batch, {n: version for n in names})], LOG_SCHEMA)
        line.coalesce(1).write.mode("append").json(self._log)
        return version

    def publish(self, tables: dict[str, DataFrame], batch: str | None = None,
                layouts: dict | None = None, check=None) -> int:
        """Write new versions of ``tables`` and publish them in one log line.

        ``layouts`` maps a table name to a function that orders its rows
        before the write (see :func:`clustered`).  ``check`` receives the
        written versions, read back, and raises to stop the publish; the
        unpublished versions then stay invisible.  Tables not named keep
        their current version.
        """
        version = self.next_version()
        written = {name: self.write(version, name, df, (layouts or {}).get(name))
                   for name, df in tables.items()}
        if check is not None:
            check(written)
        return self.commit(version, list(tables), batch)


def clustered(*cols: str, partitions: int | None = None):
    """A layout that range-partitions on ``cols`` and sorts each file by them.

    Files then cover disjoint ranges of the leading column and Parquet's
    min/max statistics let a range filter skip files and row groups.
    """
    def arrange(df: DataFrame) -> DataFrame:
        ranged = df.repartitionByRange(partitions, *cols) if partitions else df.repartitionByRange(*cols)
        return ranged.sortWithinPartitions(*cols)
    return arrange


def along_curve(**bounds: tuple[float, float]):
    """A layout for filters on several columns at once, each with its lowest and highest value.

    Rows are ordered along a curve that winds through all columns alike (their bits
    interleaved), so a file covers a small box of values rather than a thin strip.
    """
    bits = 62 // len(bounds)

    def arrange(df: DataFrame) -> DataFrame:
        # The steps are columns of their own, so they are computed once per row and not once per bit.
        code, steps = F.lit(0).cast("bigint"), {}
        for i, (name, (low, high)) in enumerate(bounds.items()):
            part = F.greatest(F.lit(0.0), F.least(F.lit(1.0), (F.col(name).cast("double") - low) / (high - low)))
            steps[f"_step{i}"] = F.floor(part * float(2 ** bits - 1))
            for bit in range(bits):
                code = code.bitwiseOR(F.shiftleft(F.shiftright(f"_step{i}", bit).bitwiseAND(F.lit(1)), bit * len(bounds) + i))
        coded = df.withColumns(steps).withColumn("_code", F.when(~F.greatest(*[F.col(c).isNull() for c in bounds]), code)).drop(*steps)
        return coded.repartitionByRange("_code").sortWithinPartitions("_code").drop("_code")
    return arrange


def append_partitioned(df: DataFrame, path: str, by: list[str]) -> None:
    """Append rows under ``path``, replacing only the partitions they fill.

    With the load id among the partition columns, writing the same load
    again replaces its own earlier copy instead of adding a second one.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*by).parquet(path))


def replace(df: DataFrame, path: str) -> None:
    """Replace the rows and schema at ``path`` with ``df`` (a stage table)."""
    df.write.mode("overwrite").parquet(path)

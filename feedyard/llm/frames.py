"""Reading tables and shipping code for the corpus operators."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

LIBRARY_ROOT = str(Path(__file__).resolve().parents[2])
BATCH_ROWS = 2000  # texts that Spark hands to a Python worker at once


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``folder``; only Spark's reader touches the path."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def ready_workers(spark: SparkSession) -> None:
    """Let Python workers import this library from where the driver did, and bound what they hold at once.

    Batches of whole texts are kept several times over, in the JVM and in Python.  On a cluster without a shared file system, submit the package with
    ``--py-files``; the added path is then simply not found.
    """
    environment = spark.sparkContext.environment
    paths = [p for p in environment.get("PYTHONPATH", "").split(os.pathsep) if p]
    if LIBRARY_ROOT not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, LIBRARY_ROOT])
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file in ``folder``, which defaults to $TOKENIZER_DIR.

    The driver reads it (a few MB) and Spark ships it inside the function,
    so executors need no copy of the folder.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()

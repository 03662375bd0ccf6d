"""feedyard: load HTTP feeds into warehouse tables with Spark.

The library decodes landed responses (CSV and nested JSON), checks and
conforms them to fixed target schemas, keeps an append-only event history
partitioned by year, and maintains current-state tables through keyed
upserts with surrogate ids, audit timestamps and integrity checks.  Every
operator is a function from DataFrames to DataFrames, so the same code
serves one batch, a backfill of many runs in one job, or a Structured
Streaming query.
"""

__version__ = "0.1.0"

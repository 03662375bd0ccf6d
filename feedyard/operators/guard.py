"""Response guard: which landed fetches may be decoded at all.

A fetch passes when its HTTP status is 200 and, for feeds that have one,
its raw body contains a marker text.  The marker is a plain substring
test on the body, not a test for a JSON key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def guard_reason(status: Column, body: Column, marker: str | None = None) -> Column:
    """'http_error', 'no_marker', or NULL for a fetch that passes the guard.

    A fetch without any status (the request failed) counts as an HTTP error.
    """
    reason = F.when(F.coalesce(status != 200, F.lit(True)), F.lit("http_error"))
    if marker is not None:
        reason = reason.when(~body.contains(marker), F.lit("no_marker"))
    return reason


def rejected(responses: DataFrame, marker: str | None = None) -> DataFrame:
    """Fetches the guard rejects, with a ``reason`` column."""
    reason = guard_reason(F.col("http_status"), F.col("body"), marker)
    return responses.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def guard(responses: DataFrame, marker: str | None = None) -> DataFrame:
    """Fetches that pass the guard."""
    reason = guard_reason(F.col("http_status"), F.col("body"), marker)
    return responses.filter(reason.isNull())


def require_none(bad: DataFrame, what: str) -> None:
    """Raise when ``bad`` has any row; used to fail a load before it writes."""
    first = bad.limit(1).collect()
    if first:
        raise ValueError(f"{what}: {first[0].asDict()}")

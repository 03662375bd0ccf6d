"""Fetching feeds from their services on the executors.

A fetch is a row with a URL.  Rows are spread over a fixed number of
tasks, which bounds how many requests hit the service at once, and each
task fetches its rows one after another with a timeout and no retry.
The result is one landed response row per request: the request's own
columns plus ``http_status``, ``body`` and ``load_ts`` (the clock time of
the fetch).  A request that fails before any HTTP status (refused,
timed out, unknown host) lands with status NULL and the error text as its
body, so the guard rejects it like an HTTP error.

``transport`` can replace the network: a function from (url, timeout) to
(status, body).  URLs with the ``file:`` scheme are read from disk.
"""

from __future__ import annotations

import datetime as dt
import http.client
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

Transport = Callable[[str, float], tuple[int | None, str]]


def fetch(requests: DataFrame, url: str = "url", timeout: float = 10.0, tasks: int = 16,
          transport: Transport | None = None) -> DataFrame:
    """Fetch every request row's URL on the executors; add status, body and load_ts.

    The per-task code is defined here, so it ships to the executors whole
    and needs nothing but the standard library, pandas and the transport.
    """
    def urllib_transport(url: str, timeout: float) -> tuple[int | None, str]:
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                status = getattr(resp, "status", None) or 200
                return status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")
        except (urllib.error.URLError, OSError, http.client.HTTPException) as err:
            return None, str(err)

    send = transport or urllib_transport
    out_schema = StructType(list(requests.schema.fields) + [
        StructField("http_status", IntegerType()), StructField("body", StringType()),
        StructField("load_ts", TimestampType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            status, body, stamp = [], [], []
            for u in batch[url]:
                stamp.append(pd.Timestamp(dt.datetime.now(dt.timezone.utc)).tz_convert(None))
                s, b = send(u, timeout)
                status.append(s)
                body.append(b)
            yield batch.assign(http_status=pd.array(status, dtype="Int32"), body=body, load_ts=stamp)

    return requests.repartition(tasks).mapInPandas(run, out_schema)


def window_requests(runs: DataFrame, url_template: str, run_date: str = "run_date") -> DataFrame:
    """One request per run: run date D asks for the window [D-2, D-1).

    ``url_template`` holds two ``%s`` for the window's first and last day
    as ISO dates, as the earthquake service takes them.
    """
    start = F.date_format(F.date_add(F.col(run_date), -2), "yyyy-MM-dd")
    end = F.date_format(F.date_add(F.col(run_date), -1), "yyyy-MM-dd")
    return runs.select("*", start.alias("starttime"), end.alias("endtime"),
                       F.format_string(url_template, start, end).alias("url"))


def poll_requests(spark: SparkSession, url_template: str, polls: int, first_seq: int = 1) -> DataFrame:
    """``polls`` requests numbered by run_seq; ``%d`` in the template takes the number."""
    seq = F.col("id") + F.lit(first_seq)
    url = F.format_string(url_template, seq) if "%d" in url_template else F.lit(url_template)
    return spark.range(polls).select(seq.alias("run_seq"), url.alias("url"))


def daily_runs(spark: SparkSession, first: str, last: str) -> DataFrame:
    """One run per day from ``first`` to ``last`` (ISO dates), as ``run_date``."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("run_date"))

"""One alert per event from a stream of landed earthquake responses.

Spark's state store remembers which events have raised an alert, so a later
revision, in any batch and after any restart, stays silent.  Alerts go to a file
sink, whose log and the stream's checkpoint together write each of them once.
There is no watermark: an event can pass the limit years after its first report.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from feedyard.plans import quake_feed as qf
from feedyard.plans.quake_load import HISTORY_OUTCOMES

LIMIT = 4.5
# pandas cannot hold instants before 1677, so the reported values travel as text.
REPORT = "alerted_at bigint, time bigint, mag float, place string"
ROW = "id string, run_seq bigint, line_no int, report string"
ALERTS = "id string, run_seq bigint, alerted_at timestamp, time timestamp, mag float, place string"


def strong_reports(responses: DataFrame, limit: float) -> DataFrame:
    """Records of decodable fetches with an id and at least the magnitude ``limit``, as ROW."""
    rows = qf.conform(qf.streamed_records(qf.decode_fetches(responses), HISTORY_OUTCOMES))
    report = F.struct(F.unix_micros("updated_at").alias("alerted_at"), F.unix_micros("time").alias("time"), "mag", "place")
    return (rows.where(F.col("id").isNotNull() & (F.col("mag") >= F.lit(limit).cast("float")))
            .select("id", "run_seq", F.col("line_no").cast("int").alias("line_no"), F.to_json(report).alias("report")))


def first_reports(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The first report of each event in each frame, so that an often revised event sends few rows to its state."""
    for frame in frames:
        yield frame.sort_values(["run_seq", "line_no"]).drop_duplicates("id")


def alert_once(key: tuple[str], frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The event's first report, unless an earlier batch had one."""
    if not state.exists:
        yield min((f.sort_values(["run_seq", "line_no"]).head(1) for f in frames), key=lambda f: tuple(f[["run_seq", "line_no"]].iloc[0]))
        state.update((True,))


def alerts(responses: DataFrame, limit: float = LIMIT) -> DataFrame:
    """Stream of alerts: each event when it is first reported with at least the magnitude ``limit``.

    ``responses`` is a stream in run order.  Within a batch the lowest run_seq and
    then the first line counts.
    """
    found = (strong_reports(responses, limit).mapInPandas(first_reports, ROW).groupBy("id")
             .applyInPandasWithState(alert_once, ROW, "alerted boolean", "append", GroupStateTimeout.NoTimeout))
    found = found.select("id", "run_seq", F.from_json("report", REPORT).alias("r"))
    return found.select("id", "run_seq", F.timestamp_micros("r.alerted_at").alias("alerted_at"), F.timestamp_micros("r.time").alias("time"),
                        "r.mag", "r.place")


def raise_alerts(responses: DataFrame, path: str, checkpoint: str, limit: float = LIMIT) -> None:
    """Append the alerts of everything available now to the table at ``path``, then return."""
    (alerts(responses, limit).writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
     .outputMode("append").trigger(availableNow=True).start().awaitTermination())


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ALERTS).parquet(path)

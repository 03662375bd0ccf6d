"""Decoding and classifying landed earthquake CSV responses.

Each landed fetch holds one CSV document.  :func:`decode_fetches` keeps
one row per fetch and turns its body into an array of records bound to
the 22 feed columns by the document's own header.  Every check that
decides how far a fetch loads (header complete, every field storable, no
NULL or repeated event id) is an array expression on that one row, so
classifying fetches needs no shuffle and no join, whatever their size.
:func:`records` then explodes the arrays into one row per record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedyard.functions import csv
from feedyard.operators.guard import guard_reason
from feedyard.operators.layout import year_bucket
from feedyard.specs import (QUAKE_FEED_COLUMNS, QUAKE_INSTANTS, QUAKE_NUMERIC, QUAKE_TEXT, TEXT_LIMIT,
                            WAREHOUSE_CUTOFF, quake_name)

FETCH_COLUMNS = ["fetch_id", "run_seq", "run_date", "load_ts", "http_status"]

# How far a fetch loads, in the order the tests apply.
OUTCOMES = ["http_error", "empty", "undecodable", "history_only", "warehouse"]


def field_problem(name: str, text: Column) -> Column:
    """Why a feed field's text cannot be stored in its target column."""
    if name in QUAKE_NUMERIC:
        return csv.number_problem(text)
    if name in QUAKE_INSTANTS:
        return csv.instant_problem(text)
    return csv.text_problem(text, TEXT_LIMIT)


def _problems(record: dict[str, Column]) -> Column:
    """Fields of a record that cannot be stored.  Most records are plainly sound, which a few tests on all fields together tell."""
    sound = csv.plain_numbers([record[c] for c in QUAKE_NUMERIC]) & csv.short_texts([record[c] for c in QUAKE_TEXT], TEXT_LIMIT)
    for c in QUAKE_INSTANTS:
        sound = sound & csv.instant_problem(record[c]).isNull()
    items = [F.struct(F.lit(c).alias("column_name"), record[c].alias("value"),
                      field_problem(c, record[c]).alias("problem"))
             for c in QUAKE_FEED_COLUMNS]
    found = F.filter(F.array(*items), lambda p: p["problem"].isNotNull())
    return F.when(~sound, found).otherwise(F.array().cast("array<struct<column_name:string,value:string,problem:string>>"))


def decode_fetches(responses: DataFrame) -> DataFrame:
    """One row per fetch with its decoded records and load classification.

    Added columns: ``header`` (array of names), ``data_lines`` (records
    after the header; 0 unless status 200), ``header_ok`` (all 22 feed
    columns named), ``rows`` (array of structs: line_no, the 22 fields as
    text with null tokens mapped to NULL, and ``problems``), ``problems``
    (fields that cannot be stored), ``bad_numbers`` (numeric text that is
    not a number), ``null_ids``, ``repeated_ids`` and ``outcome``.
    """
    ok = guard_reason(F.col("http_status"), F.col("body")).isNull()
    df = responses.withColumn(
        "_recs", F.when(ok, csv.records(F.col("body"))).otherwise(F.array().cast("array<string>")))
    df = df.withColumn("header", F.when(ok, csv.fields(F.try_element_at("_recs", F.lit(1)))))
    df = df.withColumn("data_lines", F.greatest(F.size("_recs") - 1, F.lit(0)).cast("bigint"))
    # An array, because the optimizer copies the derivation of a struct's fields (a regex over
    # the body) to every place that reads one, here into every field of every record.
    df = df.withColumn("_at", F.array(*csv.header_positions(F.col("header"), QUAKE_FEED_COLUMNS)))

    body = F.slice("_recs", 2, F.greatest(F.size("_recs") - 1, F.lit(0)))

    # Fields are bound and checked in one step: each step over the records copies all their texts.
    def bind(values, i):
        record = {c: csv.field_at(values, F.get("_at", F.lit(j))) for j, c in enumerate(QUAKE_FEED_COLUMNS)}
        return F.struct((i + 1).alias("line_no"), *[value.alias(c) for c, value in record.items()], _problems(record).alias("problems"))

    df = df.withColumn("rows", F.transform(F.transform(body, csv.values), bind))

    feed = F.array(*[F.lit(c) for c in QUAKE_FEED_COLUMNS])
    numeric = F.array(*[F.lit(c) for c in QUAKE_NUMERIC])
    ids = F.col("rows.id")
    present = F.filter(ids, lambda x: x.isNotNull())
    df = df.select(
        "*", F.aggregate("rows.problems", F.lit(0), lambda acc, p: acc + F.size(p)).alias("n_problems"),
        F.exists("rows.problems", lambda found: F.exists(found, lambda p: (p["problem"] == "unparseable")
                                                         & F.array_contains(numeric, p["column_name"]))).alias("bad_numbers"),
        (F.size(ids) - F.size(present)).cast("bigint").alias("null_ids"),
        (F.size(present) - F.size(F.array_distinct(present))).cast("bigint").alias("repeated_ids"))
    header_ok = ok & (F.size(F.array_intersect(F.coalesce("header", F.array().cast("array<string>")), feed))
                      == len(QUAKE_FEED_COLUMNS))
    df = df.withColumn("header_ok", header_ok)
    outcome = (F.when(~ok, F.lit("http_error"))
               .when(F.col("data_lines") == 0, F.lit("empty"))
               .when(~F.col("header_ok") | (F.col("n_problems") > 0), F.lit("undecodable"))
               .when((F.col("run_date") < F.lit(WAREHOUSE_CUTOFF).cast("date"))
                     | (F.col("null_ids") > 0) | (F.col("repeated_ids") > 0), F.lit("history_only"))
               .otherwise(F.lit("warehouse")))
    keep = [c for c in df.columns if c not in ("body", "_recs", "_at")]
    return df.withColumn("outcome", outcome).select(*keep, "outcome")


def staged(decoded: DataFrame, path: str) -> DataFrame:
    """Write decoded fetches to a stage folder and read them back.

    Downstream steps filter and explode the decoded records many ways.
    Reading them from the stage parses each body once, and keeps the
    optimizer from copying the parse into every pushed-down filter.
    """
    decoded.write.mode("overwrite").parquet(path)
    return decoded.sparkSession.read.parquet(path)


def records(decoded: DataFrame, outcomes: list[str] | None = None) -> DataFrame:
    """One row per CSV record: fetch columns, line_no and the 22 text fields."""
    df = decoded if outcomes is None else decoded.filter(F.col("outcome").isin(*outcomes))
    return df.select(*FETCH_COLUMNS, "outcome", F.inline("rows"))


def streamed_records(decoded: DataFrame, outcomes: list[str]) -> DataFrame:
    """:func:`records` for a stream, which cannot be staged.

    The decoded fetch passes through an ``explode``.  The optimizer does not look
    behind that, so filters and fields that follow do not each parse the body again.
    """
    once = decoded.select(*FETCH_COLUMNS, F.explode(F.array(F.struct("outcome", "rows"))).alias("_d"))
    return once.select(*FETCH_COLUMNS, F.inline(F.when(F.col("_d.outcome").isin(*outcomes), F.col("_d.rows"))))


def numeric_fields(df: DataFrame) -> DataFrame:
    """The 12 numeric feed fields as doubles; other fields stay text."""
    return df.select(*[csv.to_double(F.col(c)).alias(c) if c in QUAKE_NUMERIC else F.col(c)
                       for c in df.columns])


def conform(rows: DataFrame, keep: tuple[str, ...] = ("fetch_id", "run_seq", "run_date", "line_no")) -> DataFrame:
    """Records of decodable fetches in the history's types and names.

    Instants become timestamps, numbers single-precision floats, and the
    feed's camelCase names snake_case; ``updated_at`` is the fetch's load
    time.  Callers pass only records that passed the field checks, so
    every cast succeeds.  Columns in ``keep`` stay if present.
    """
    cols = []
    for c in QUAKE_FEED_COLUMNS:
        if c in QUAKE_NUMERIC:
            cols.append(F.col(c).cast("double").cast("float").alias(quake_name(c)))
        elif c in QUAKE_INSTANTS:
            cols.append(F.col(c).cast("timestamp").alias(c))
        else:
            cols.append(F.col(c).alias(quake_name(c)))
    extra = [c for c in keep if c in rows.columns]
    return rows.select(*cols, F.col("load_ts").alias("updated_at"), *extra)


def with_time_bucket(history: DataFrame) -> DataFrame:
    """Adds ``time_bucket``: 'cold' before 2000, the year from 2000, 'default' for NULL."""
    return history.withColumn("time_bucket", year_bucket(F.col("time")))

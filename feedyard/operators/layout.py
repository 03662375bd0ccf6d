"""Row routing into time ranges and yearly buckets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def route_ranges(ts: Column, ranges: list[tuple[str, str, str]], default: str = "default") -> Column:
    """Name of the half-open range [lo, hi) holding ``ts``, else ``default``.

    ``ranges`` is a list of (name, lo, hi) with lo and hi as UTC instants
    in text.  NULL and uncovered instants go to ``default``.
    """
    out = None
    for name, lo, hi in ranges:
        cond = (ts >= F.lit(lo).cast("timestamp")) & (ts < F.lit(hi).cast("timestamp"))
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out.otherwise(F.lit(default)) if out is not None else F.lit(default)


def yearly_ranges(first_year: int, last_year: int, cold: tuple[str, str] | None = None) -> list[tuple[str, str, str]]:
    """Ranges [Y-01-01, Y-12-31) for each year, after an optional cold range.

    These are the bounds the earthquake history was first declared with:
    each year's range stops at 31 December, so that day falls to the
    default range.
    """
    out = []
    if cold is not None:
        out.append(("cold", cold[0], cold[1]))
    for y in range(first_year, last_year + 1):
        out.append((f"{y:04d}", f"{y:04d}-01-01 00:00:00", f"{y:04d}-12-31 00:00:00"))
    return out


def year_bucket(ts: Column, cold_before: int = 2000, default: str = "default") -> Column:
    """Whole-year bucket: 'cold' before ``cold_before``, else the year as text."""
    return (F.when(ts.isNull(), F.lit(default))
            .when(F.year(ts) < cold_before, F.lit("cold"))
            .otherwise(F.lpad(F.year(ts).cast("string"), 4, "0")))


def buckets_between(lo: dt.datetime, hi: dt.datetime, cold_before: int = 2000) -> list[str]:
    """Buckets that can hold instants in [lo, hi), for partition pruning."""
    last = (hi - dt.timedelta(microseconds=1)).year
    out = []
    if lo.year < cold_before:
        out.append("cold")
    out += [f"{y:04d}" for y in range(max(lo.year, cold_before), last + 1)]
    return out

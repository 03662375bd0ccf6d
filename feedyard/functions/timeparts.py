"""Date and time arithmetic of the feeds: fetch windows and year parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_instant(text: Column) -> Column:
    """ISO-8601 text to a UTC instant; NULL stays NULL, malformed text fails."""
    return text.cast("timestamp")


def try_instant(text: Column) -> Column:
    """ISO-8601 text to a UTC instant, NULL when the text is not an instant."""
    return text.try_cast("timestamp")


def lagged_window(run_date: Column, start: int = -2, end: int = -1) -> tuple[Column, Column]:
    """The fetch window of a run: run date D asks for [D+start, D+end)."""
    return F.date_add(run_date, start), F.date_add(run_date, end)


def year_prefix(text: Column) -> Column:
    """The year part of an ISO-8601 time text: everything before the first '-'."""
    return F.substring_index(text, "-", 1)


def year_bounds(year: Column) -> tuple[Column, Column]:
    """First and last day of a year, as dates."""
    return F.make_date(year, F.lit(1), F.lit(1)), F.make_date(year, F.lit(12), F.lit(31))

"""Counting what a load does in the same pass that writes it."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


class LoadFigures(NamedTuple):
    """What one load did to one table; inserted and updated add up to delivered."""

    loaded_fetches: int
    skipped_fetches: int
    delivered: int
    inserted: int
    updated: int
    total: int


def counted(df: DataFrame, write: Callable[[DataFrame], None], **sums: Column) -> dict[str, int]:
    """Run ``write`` on ``df`` and return the sum of each column over the rows written."""
    seen = Observation()
    write(df.observe(seen, *[F.sum(column.cast("bigint")).alias(name) for name, column in sums.items()]))
    found = seen.get
    return {name: int(found.get(name) or 0) for name in sums}


def load_figures(fetches: int, loaded: int, delivered: int, before: int, total: int) -> LoadFigures:
    """Figures of a table that had ``before`` rows and now has ``total``; a load never deletes."""
    return LoadFigures(loaded, fetches - loaded, delivered, total - before, delivered - (total - before), total)

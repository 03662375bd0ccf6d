"""Joins of events that are near each other on the globe and in time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_KM = 6371.0
AXES = ["x", "y", "z"]


def unit_vector(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """The point on a sphere of radius 1, in which near points have near coordinates everywhere."""
    la, lo = F.radians(lat), F.radians(lon)
    return F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance."""
    la1, la2 = F.radians(lat1), F.radians(lat2)
    h = F.pow(F.sin((la2 - la1) / 2), 2) + F.cos(la1) * F.cos(la2) * F.pow(F.sin((F.radians(lon2) - F.radians(lon1)) / 2), 2)
    return F.lit(2 * EARTH_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def cube(lat: Column, lon: Column, km: Column) -> list[Column]:
    """Position of a point in a grid of cubes twice ``km`` wide, fractions included."""
    return [v / (2 * km / EARTH_KM) for v in unit_vector(lat, lon)]


def in_own_cube(rows: DataFrame, lat: str, lon: str, km: Column) -> DataFrame:
    """Add x, y and z, the cube that holds the row."""
    return rows.select("*", *[F.floor(v).alias(axis) for axis, v in zip(AXES, cube(F.col(lat), F.col(lon), km))])


def in_near_cubes(rows: DataFrame, lat: str, lon: str, km: Column, reach: Column | None = None) -> DataFrame:
    """Each row in all cubes, eight at most, that can hold a point within ``km`` of it.

    A cube is twice that wide, so on each axis only the neighbour on the nearer side counts.
    A row that reaches less far than ``km`` is put only into the neighbours within its ``reach``.
    """
    for axis, v in zip(AXES, cube(F.col(lat), F.col(lon), km)):
        side = F.when(v - F.floor(v) < 0.5, F.lit(-1)).otherwise(F.lit(1))
        both = F.array(F.floor(v), F.floor(v) + side)
        if reach is not None:
            gap = F.least(v - F.floor(v), F.floor(v) + 1 - v) * 2 * km
            both = F.when(gap > reach * 1.000001, F.array(F.floor(v))).otherwise(both)
        rows = rows.select("*", F.explode(both).alias(axis))
    return rows

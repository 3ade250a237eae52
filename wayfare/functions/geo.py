"""Great-circle distance and grid cells as native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6371000.0


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                radius_m: float = EARTH_RADIUS_M) -> Column:
    """Haversine distance in metres between two points given in degrees.

    The haversine term is capped at 1 so that rounding near antipodes cannot
    produce NaN. The cap uses ``when`` rather than ``least`` because ``least``
    skips NULLs: a first point with no predecessor must stay NULL.
    """
    p1 = F.radians(lat1)
    p2 = F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    h = F.when(h > 1, F.lit(1.0)).otherwise(h)
    return F.lit(radius_m) * (F.lit(2.0) * F.atan2(F.sqrt(h), F.sqrt(1 - h)))


def grid_cell(coord: Column, cells_per_degree: int = 100) -> Column:
    """Index of the grid cell holding a coordinate, rounding down (also below 0)."""
    return F.floor(coord.cast("double") * F.lit(float(cells_per_degree))).cast("bigint")

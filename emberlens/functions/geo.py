"""Great-circle distance and the spatial cells that make proximity joins selective."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from emberlens.config import EARTH_RADIUS_MILES


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def haversine_miles(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_MILES) -> Column:
    """Haversine distance in miles between two points given in degrees.

    The haversine term is clamped to 1 with `when`, not `least`, because
    `least(1, NULL)` is 1 and would turn a missing coordinate into a distance.
    """
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dlat = p2 - p1
    dlon = F.radians(_c(lon2)) - F.radians(_c(lon1))
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    h = F.when(h > 1, F.lit(1.0)).otherwise(h)
    return F.lit(2 * radius) * F.asin(F.sqrt(h))


def unit_vector(lat, lon) -> tuple[Column, Column, Column]:
    """The point as (x, y, z) on the unit sphere; no special case at poles or the date line."""
    p, l = F.radians(_c(lat)), F.radians(_c(lon))
    return F.cos(p) * F.cos(l), F.cos(p) * F.sin(l), F.sin(p)


def chord_for(miles: float, radius: float = EARTH_RADIUS_MILES) -> float:
    """Straight-line distance on the unit sphere of two points `miles` apart, padded.

    The pad (one part in 10^9 plus 10^-12) keeps points at exactly the radius, after
    rounding, inside the candidate cells; the exact distance test decides them.
    """
    angle = min(miles / radius, math.pi)
    return 2.0 * math.sin(angle / 2.0) * (1.0 + 1e-9) + 1e-12


def cell_of(v: Column, side: float) -> Column:
    """Index of the cell of width `side` holding coordinate `v`."""
    return F.floor(v / F.lit(side)).cast("long")


def cells_around(v: Column, reach: float, side: float) -> Column:
    """Array of the cell indexes within `reach` of `v` along one axis."""
    return F.sequence(cell_of(v - F.lit(reach), side), cell_of(v + F.lit(reach), side))

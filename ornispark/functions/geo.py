"""Distance expressions on the WGS-84 ellipsoid and on the mean sphere.

Positions are converted to Earth-centred x, y, z; the straight-line distance
between two positions (the chord) is then turned into an arc length. For the
distances that matter when cleaning survey points (metres to kilometres) the
chord-to-arc correction is far below a millimetre, so the result is the
geodesic distance for all practical purposes, computed with native
expressions only.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from ornispark.schema import MEAN_EARTH_RADIUS_M, WGS84_A, WGS84_F

_E2 = WGS84_F * (2.0 - WGS84_F)


def ecef(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Earth-centred coordinates in metres of a position on the WGS-84 ellipsoid."""
    phi = F.radians(lat)
    lam = F.radians(lon)
    sin_phi = F.sin(phi)
    n = F.lit(WGS84_A) / F.sqrt(F.lit(1.0) - F.lit(_E2) * sin_phi * sin_phi)
    x = n * F.cos(phi) * F.cos(lam)
    y = n * F.cos(phi) * F.sin(lam)
    z = n * F.lit(1.0 - _E2) * sin_phi
    return x, y, z


def sphere_xyz(lat: Column, lon: Column, radius: float = MEAN_EARTH_RADIUS_M) -> tuple[Column, Column, Column]:
    """Cartesian coordinates in metres of a position on a sphere."""
    phi = F.radians(lat)
    lam = F.radians(lon)
    return (
        F.lit(radius) * F.cos(phi) * F.cos(lam),
        F.lit(radius) * F.cos(phi) * F.sin(lam),
        F.lit(radius) * F.sin(phi),
    )


def chord_to_arc(chord: Column, radius: float = MEAN_EARTH_RADIUS_M) -> Column:
    """Arc length of a chord: 2R asin(min(1, c / 2R))."""
    return F.lit(2.0 * radius) * F.asin(F.least(F.lit(1.0), chord / F.lit(2.0 * radius)))


def _chord(a: tuple[Column, Column, Column], b: tuple[Column, Column, Column]) -> Column:
    return F.sqrt((a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2 + (a[2] - b[2]) ** 2)


def valid_latitude(lat: Column) -> Column:
    return F.abs(lat) <= F.lit(90.0)


def geodesic_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance in metres between two positions on the WGS-84 ellipsoid.

    A latitude beyond +-90 gives null: such a position has no distance.
    """
    d = chord_to_arc(_chord(ecef(lat1, lon1), ecef(lat2, lon2)))
    return F.when(valid_latitude(lat1) & valid_latitude(lat2), d)


def great_circle_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle (haversine) distance in metres on the mean Earth sphere."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlam = F.radians(lon2) - F.radians(lon1)
    h = F.sin(dphi / 2) ** 2 + F.cos(p1) * F.cos(p2) * F.sin(dlam / 2) ** 2
    return F.lit(2.0 * MEAN_EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def chord_for_arc(arc_m: float, radius: float = MEAN_EARTH_RADIUS_M) -> float:
    """The chord length of an arc, the inverse of chord_to_arc."""
    return 2.0 * radius * math.sin(min(math.pi / 2, arc_m / (2.0 * radius)))

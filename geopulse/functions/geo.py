"""Spherical geometry as column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius used for every distance, in kilometres.
EARTH_RADIUS_KM = 6371.0


def _c(x: Column | str | float) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(float(x))


def haversine_km(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km: ``2R·atan2(√a, √(1−a))``.

    ``a = sin²(Δφ/2) + cos φ1·cos φ2·sin²(Δλ/2)`` is capped at 1, so rounding near
    antipodes cannot produce NaN. The cap is a CASE, not ``least``, so a NULL
    coordinate still gives NULL.
    """
    lat1, lon1, lat2, lon2 = (_c(v) for v in (lat1, lon1, lat2, lon2))
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(
        F.sin(dlon / 2), 2
    )
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * radius) * F.atan2(F.sqrt(a), F.sqrt(1.0 - a))


def unit_xyz(lat, lon) -> tuple[Column, Column, Column]:
    """Point on the unit sphere for (lat, lon) in degrees."""
    lat, lon = _c(lat), _c(lon)
    phi, lam = F.radians(lat), F.radians(lon)
    return F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)


def chord_for_km(km: float, radius: float = EARTH_RADIUS_KM) -> float:
    """Chord length on the unit sphere of a great-circle arc of ``km``.

    A chord is never longer than its arc, so every pair within ``km`` along the
    surface is within this chord in 3-D.
    """
    angle = min(km / radius, math.pi)
    return 2.0 * math.sin(angle / 2.0)

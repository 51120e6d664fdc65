"""Earth-centred coordinates and per-step motion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skytrace.config import CRUISE_HEIGHT_M, WGS84_A, WGS84_E2


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ecef(lat, lon, height=CRUISE_HEIGHT_M) -> tuple[Column, Column, Column]:
    """WGS84 geodetic (degrees, metres) to Earth-centred X, Y, Z in metres.

    ``height`` is a column or a number; by default the fixed cruise height, so
    the reported altitude is not used.
    """
    phi = F.radians(_col(lat))
    lam = F.radians(_col(lon))
    h = height if isinstance(height, Column) else F.lit(float(height))
    n = F.lit(WGS84_A) / F.sqrt(F.lit(1.0) - F.lit(WGS84_E2) * F.pow(F.sin(phi), 2))
    x = (n + h) * F.cos(phi) * F.cos(lam)
    y = (n + h) * F.cos(phi) * F.sin(lam)
    z = (F.lit(1.0 - WGS84_E2) * n + h) * F.sin(phi)
    return x, y, z


def heading_delta(heading, previous) -> Column:
    """Signed heading change wrapped to [-180, 180); null if either is null."""
    return F.pmod(_col(heading) - _col(previous) + F.lit(180.0), F.lit(360.0)) - F.lit(180.0)


def planar_step(x, y, px, py) -> Column:
    """Distance in the X/Y plane between a point and its predecessor."""
    return F.sqrt(F.pow(_col(x) - _col(px), 2) + F.pow(_col(y) - _col(py), 2))

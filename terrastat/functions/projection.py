"""Transverse Mercator on GRS80 as Spark column expressions (Krüger series).

The metric layers use a Transverse Mercator projection on the GRS80 ellipsoid
with origin 39.668258333 N, 8.133108333 W, scale factor 1 and no false
easting or northing.  Forward and inverse use the series to fourth order in
the third flattening n, accurate to well below a millimetre in the study area.
All arithmetic stays inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ellipsoid and projection parameters of the metric CRS.
A_AXIS = 6378137.0
FLATTENING = 1 / 298.257222101
LAT0_DEG = 39.668258333
LON0_DEG = -8.133108333
K0 = 1.0
FALSE_E = 0.0
FALSE_N = 0.0

_n = FLATTENING / (2 - FLATTENING)
_E = math.sqrt(FLATTENING * (2 - FLATTENING))
_RECT = A_AXIS / (1 + _n) * (1 + _n ** 2 / 4 + _n ** 4 / 64)
_ALPHA = (
    _n / 2 - 2 * _n ** 2 / 3 + 5 * _n ** 3 / 16 + 41 * _n ** 4 / 180,
    13 * _n ** 2 / 48 - 3 * _n ** 3 / 5 + 557 * _n ** 4 / 1440,
    61 * _n ** 3 / 240 - 103 * _n ** 4 / 140,
    49561 * _n ** 4 / 161280,
)
_BETA = (
    _n / 2 - 2 * _n ** 2 / 3 + 37 * _n ** 3 / 96 - _n ** 4 / 360,
    _n ** 2 / 48 + _n ** 3 / 15 - 437 * _n ** 4 / 1440,
    17 * _n ** 3 / 480 - 37 * _n ** 4 / 840,
    4397 * _n ** 4 / 161280,
)
_DELTA = (
    2 * _n - 2 * _n ** 2 / 3 - 2 * _n ** 3 + 116 * _n ** 4 / 45,
    7 * _n ** 2 / 3 - 8 * _n ** 3 / 5 - 227 * _n ** 4 / 45,
    56 * _n ** 3 / 15 - 136 * _n ** 4 / 35,
    4279 * _n ** 4 / 630,
)


def _xi0() -> float:
    phi = math.radians(LAT0_DEG)
    t = math.sinh(math.atanh(math.sin(phi)) - _E * math.atanh(_E * math.sin(phi)))
    xi_p = math.atan(t)
    return xi_p + sum(a * math.sin(2 * (j + 1) * xi_p) for j, a in enumerate(_ALPHA))


_XI0 = _xi0()


def forward_py(lon: float, lat: float) -> tuple[float, float]:
    """Plain-Python forward projection (used for small constant inputs and tests)."""
    phi = math.radians(lat)
    lam = math.radians(lon - LON0_DEG)
    t = math.sinh(math.atanh(math.sin(phi)) - _E * math.atanh(_E * math.sin(phi)))
    xi_p = math.atan2(t, math.cos(lam))
    eta_p = math.atanh(math.sin(lam) / math.sqrt(1 + t * t))
    xi = xi_p + sum(a * math.sin(2 * (j + 1) * xi_p) * math.cosh(2 * (j + 1) * eta_p)
                    for j, a in enumerate(_ALPHA))
    eta = eta_p + sum(a * math.cos(2 * (j + 1) * xi_p) * math.sinh(2 * (j + 1) * eta_p)
                      for j, a in enumerate(_ALPHA))
    return FALSE_E + K0 * _RECT * eta, FALSE_N + K0 * _RECT * (xi - _XI0)


def to_metric(lon: Column, lat: Column) -> Column:
    """struct<x,y> in metres from longitude/latitude in degrees."""
    phi = F.radians(lat)
    lam = F.radians(lon - F.lit(LON0_DEG))
    sphi = F.sin(phi)
    t = F.sinh(F.atanh(sphi) - F.lit(_E) * F.atanh(F.lit(_E) * sphi))
    xi_p = F.atan2(t, F.cos(lam))
    eta_p = F.atanh(F.sin(lam) / F.sqrt(F.lit(1.0) + t * t))
    xi = xi_p
    eta = eta_p
    for j, a in enumerate(_ALPHA, start=1):
        xi = xi + F.lit(a) * F.sin(2 * j * xi_p) * F.cosh(2 * j * eta_p)
        eta = eta + F.lit(a) * F.cos(2 * j * xi_p) * F.sinh(2 * j * eta_p)
    x = F.lit(FALSE_E) + F.lit(K0 * _RECT) * eta
    y = F.lit(FALSE_N) + F.lit(K0 * _RECT) * (xi - F.lit(_XI0))
    return F.struct(x.alias("x"), y.alias("y"))


def to_lonlat(x: Column, y: Column) -> Column:
    """struct<x = longitude, y = latitude> in degrees from metres."""
    xi = (y - F.lit(FALSE_N)) / F.lit(K0 * _RECT) + F.lit(_XI0)
    eta = (x - F.lit(FALSE_E)) / F.lit(K0 * _RECT)
    xi_p = xi
    eta_p = eta
    for j, b in enumerate(_BETA, start=1):
        xi_p = xi_p - F.lit(b) * F.sin(2 * j * xi) * F.cosh(2 * j * eta)
        eta_p = eta_p - F.lit(b) * F.cos(2 * j * xi) * F.sinh(2 * j * eta)
    chi = F.asin(F.sin(xi_p) / F.cosh(eta_p))
    phi = chi
    for j, d in enumerate(_DELTA, start=1):
        phi = phi + F.lit(d) * F.sin(2 * j * chi)
    lam = F.atan2(F.sinh(eta_p), F.cos(xi_p))
    return F.struct((F.degrees(lam) + F.lit(LON0_DEG)).alias("x"), F.degrees(phi).alias("y"))


def point_to_metric(geom: Column) -> Column:
    """Project a lon/lat POINT struct; null stays null."""
    return F.when(geom.isNotNull(), to_metric(geom["x"], geom["y"]))


def valid_point(geom: Column) -> Column:
    """A usable point: present and not the (0, 0) 'null island'."""
    return geom.isNotNull() & ~((geom["x"] == 0) & (geom["y"] == 0))

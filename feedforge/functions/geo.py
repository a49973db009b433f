"""Coordinates: text forms and Transverse Mercator (UTM) conversion.

UTM to WGS84 uses the Krüger series in the form given by Karney (2011),
"Transverse Mercator with an accuracy of a few nanometers", to fourth order
in the third flattening; it is plain column arithmetic, so it runs in the JVM
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS84 ellipsoid and UTM constants.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
UTM_K0 = 0.9996
UTM_FALSE_EASTING = 500000.0

_N = WGS84_F / (2 - WGS84_F)
# Rectifying radius.
RECTIFYING_RADIUS = WGS84_A / (1 + _N) * (1 + _N ** 2 / 4 + _N ** 4 / 64)
# Series coefficients beta (grid to conformal sphere) and delta (conformal to geodetic latitude).
_BETA = (_N / 2 - 2 * _N ** 2 / 3 + 37 * _N ** 3 / 96 - _N ** 4 / 360,
         _N ** 2 / 48 + _N ** 3 / 15 - 437 * _N ** 4 / 1440,
         17 * _N ** 3 / 480 - 37 * _N ** 4 / 840,
         4397 * _N ** 4 / 161280)
_DELTA = (2 * _N - 2 * _N ** 2 / 3 - 2 * _N ** 3 + 116 * _N ** 4 / 45,
          7 * _N ** 2 / 3 - 8 * _N ** 3 / 5 - 227 * _N ** 4 / 45,
          56 * _N ** 3 / 15 - 136 * _N ** 4 / 35,
          4279 * _N ** 4 / 630)


def zone_meridian(zone: int) -> float:
    """Central meridian in degrees of a UTM zone."""
    return zone * 6 - 183


def utm_to_wgs84(easting: Column, northing: Column, zone: int = 32, north: bool = True):
    """(latitude, longitude) in degrees of a UTM point."""
    k = UTM_K0 * RECTIFYING_RADIUS
    xi = (northing - (0 if north else 10_000_000)) / k
    eta = (easting - UTM_FALSE_EASTING) / k
    xi_p, eta_p = xi, eta
    for j, b in enumerate(_BETA, start=1):
        xi_p = xi_p - b * F.sin(2 * j * xi) * F.cosh(2 * j * eta)
        eta_p = eta_p - b * F.cos(2 * j * xi) * F.sinh(2 * j * eta)
    chi = F.asin(F.sin(xi_p) / F.cosh(eta_p))
    phi = chi
    for j, d in enumerate(_DELTA, start=1):
        phi = phi + d * F.sin(2 * j * chi)
    lam = F.atan2(F.sinh(eta_p), F.cos(xi_p))
    return F.degrees(phi), F.degrees(lam) + zone_meridian(zone)


_NUMBER = r"[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?"
COORDINATE_PATTERNS = {
    # WKT point: POINT (lon lat); case and spaces around the parenthesis are free.
    "wkt": (r"(?i)^\s*POINT\s*\(\s*(" + _NUMBER + r")\s+(" + _NUMBER + r")\s*\)\s*$", 2, 1),
    # Map link with @lat,lon.
    "at_link": (r"@(" + _NUMBER + r"),(" + _NUMBER + r")", 1, 2),
    # Map link with ?map=zoom,lon,lat,EPSG.
    "map_link": (r"[?&]map=[^,&]*,(" + _NUMBER + r"),(" + _NUMBER + r"),", 2, 1),
}


def extract_coordinates(text: Column, style: str = "wkt"):
    """(latitude, longitude) read from text in one of ``COORDINATE_PATTERNS``;
    nulls when the text is null or not of that form."""
    pattern, lat_group, lon_group = COORDINATE_PATTERNS[style]
    ok = text.rlike(pattern)
    lat = F.when(ok, F.regexp_extract(text, pattern, lat_group).try_cast("double"))
    lon = F.when(ok, F.regexp_extract(text, pattern, lon_group).try_cast("double"))
    return lat, lon


def rounded_decimal(col: Column, places: int = 7) -> Column:
    """Half-even rounding to ``places`` decimals, as decimal(10, places); null when the value
    does not fit, as with projected coordinates in place of degrees."""
    return F.bround(col.try_cast("decimal(20,10)"), places).try_cast(f"decimal(10,{places})")

"""Geospatial expressions based on a spherical Earth model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, col, conv, cos, floor, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0
_Z_ORDER_BITS = 31


def has_valid_coordinates() -> Column:
    """Check that ``latitude`` and ``longitude`` are within their valid ranges."""
    return col("latitude").between(-90, 90) & col("longitude").between(-180, 180)


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Compute great-circle distance with the haversine formula, which stays accurate for nearby points."""
    lat_term = sin(radians(lat_b - lat_a) / 2)
    lon_term = sin(radians(lon_b - lon_a) / 2)
    half_chord = sqrt(
        lat_term * lat_term
        + cos(radians(lat_a)) * cos(radians(lat_b)) * lon_term * lon_term
    )
    return 2 * EARTH_RADIUS_KM * asin(when(half_chord > 1, 1.0).otherwise(half_chord))


def unit_vector(latitude: Column, longitude: Column) -> tuple[Column, Column, Column]:
    """Convert coordinates to a 3D unit vector, which avoids grid discontinuities at the poles and the antimeridian."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    return cos(lat_rad) * cos(lon_rad), cos(lat_rad) * sin(lon_rad), sin(lat_rad)


def z_order(latitude: Column, longitude: Column) -> Column:
    """Compute the Z-order (Morton) code. Points with similar codes are usually geographically close."""
    return _spread_bits((latitude + 90) / 360) * 2 + _spread_bits(
        (longitude + 180) / 360
    )


def _spread_bits(fraction: Column) -> Column:
    """Quantize ``fraction`` and spread its bits. Parsing binary digits as base 4 puts a zero between adjacent bits."""
    return conv(F.bin(floor(fraction * (2**_Z_ORDER_BITS - 1))), 4, 10).cast("long")

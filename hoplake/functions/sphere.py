"""Spherical geometry for geographic coordinates.

Spatial searches use unit vectors: the chord length between two vectors increases with their
great-circle distance, and neither the poles nor the antimeridian need special handling.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from hoplake.functions.logic import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def in_range(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Check |latitude| <= 90 and |longitude| <= 180. NaN fails, as Spark sorts it above all numbers."""
    return (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)


def is_valid_point(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Check that a point is in range and not (0, 0), which forms submit for a missing location."""
    is_nonzero = (as_column(latitude) != 0) | (as_column(longitude) != 0)
    return in_range(latitude, longitude) & is_nonzero


def canonical_longitude(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Normalize equivalent longitudes, using 0 at the poles and 180 in place of -180."""
    longitude = as_column(longitude)
    return (
        F.when(F.abs(latitude) == 90, 0.0)
        .when(longitude == -180, 180.0)
        .otherwise(longitude)
    )


def unit_vector(latitude: ColumnOrName, longitude: ColumnOrName) -> dict[str, Column]:
    """Return the unit vector components `x`, `y` and `z` as a mapping for `withColumns`."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(canonical_longitude(latitude, longitude))
    return {
        "x": F.cos(lat_rad) * F.cos(lon_rad),
        "y": F.cos(lat_rad) * F.sin(lon_rad),
        "z": F.sin(lat_rad),
    }


def squared_norm(components: list[Column]) -> Column:
    x, y, z = components
    return x * x + y * y + z * z


def km_to_chord_length(distance_km: float) -> float:
    """Convert a great-circle distance to a chord length on the unit sphere."""
    return 2 * math.sin(min(distance_km / EARTH_RADIUS_KM, math.pi) / 2)


def great_circle_km(
    latitude: ColumnOrName,
    longitude: ColumnOrName,
    other_latitude: ColumnOrName,
    other_longitude: ColumnOrName,
) -> Column:
    """Compute the haversine distance in km, which stays accurate for points centimetres apart."""

    def haversine(start: ColumnOrName, end: ColumnOrName) -> Column:
        return F.pow(F.sin(F.radians(as_column(end) - as_column(start)) / 2), 2)

    cos_lat_product = F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude))
    half_chord = F.sqrt(
        haversine(latitude, other_latitude)
        + cos_lat_product * haversine(longitude, other_longitude)
    )
    # For antipodal points, rounding error can push the half chord above 1, where asin returns NaN.
    return 2 * EARTH_RADIUS_KM * F.nanvl(F.asin(half_chord), F.lit(math.pi / 2))

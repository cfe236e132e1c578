"""Geometry on a spherical Earth. Coordinates are in degrees and may be outside the usual range."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    atan2,
    cos,
    greatest,
    hypot,
    least,
    lit,
    radians,
    sin,
    sqrt,
    when,
)

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Return the great-circle distance in km, or null if any coordinate is null."""

    def haversine(degrees: Column) -> Column:
        return F.pow(sin(radians(degrees) / 2), 2)

    cos_lat_product = cos(radians(lat_a)) * cos(radians(lat_b))
    hav_angle = haversine(lat_b - lat_a) + cos_lat_product * haversine(lon_b - lon_a)
    half_chord = sqrt(least(greatest(hav_angle, lit(0.0)), lit(1.0)))
    has_coordinates = (lat_a + lon_a + lat_b + lon_b).isNotNull()
    return when(has_coordinates, 2 * EARTH_RADIUS_KM * asin(half_chord))


def to_unit_vector(
    latitude: Column, longitude: Column
) -> tuple[Column, Column, Column]:
    """Convert to an (x, y, z) unit vector, avoiding special cases at the poles and date line."""
    lat = radians(latitude)
    lon = radians(longitude)
    return cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)


def vector_to_lat_lon(x: Column, y: Column, z: Column) -> tuple[Column, Column]:
    """Convert a vector of any magnitude to latitude and longitude."""
    return F.degrees(atan2(z, hypot(x, y))), F.degrees(atan2(y, x))

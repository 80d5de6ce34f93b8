"""Coordinates and distances."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# Patterns that capture the coordinates from the WKT string "POINT (longitude latitude)".
LONGITUDE_PATTERN = r"POINT \(([-0-9.]+) "
LATITUDE_PATTERN = r" ([-0-9.]+)\)"


def parse_wkt_point(point: Column | str) -> tuple[Column, Column]:
    """Parse a WKT point into longitude and latitude; each is null if it can't be parsed."""
    return (
        F.regexp_extract(point, LONGITUDE_PATTERN, 1).try_cast("double"),
        F.regexp_extract(point, LATITUDE_PATTERN, 1).try_cast("double"),
    )


def to_unit_vector(longitude: Column | str, latitude: Column | str) -> Column:
    """Convert coordinates to an (x, y, z) struct on the unit sphere.

    This avoids discontinuities at the poles and the antimeridian.
    """
    lon = F.radians(longitude)
    lat = F.radians(latitude)
    return F.struct(
        (F.cos(lat) * F.cos(lon)).alias("x"),
        (F.cos(lat) * F.sin(lon)).alias("y"),
        F.sin(lat).alias("z"),
    )


def chord_distance(a: Column, b: Column) -> Column:
    """Return the Euclidean distance between two unit vectors, from 0 to 2."""
    return F.hypot(F.hypot(a["x"] - b["x"], a["y"] - b["y"]), a["z"] - b["z"])


def great_circle_km(a: Column, b: Column) -> Column:
    """Return the great-circle distance in km between two locations given as unit vectors."""
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(chord_distance(a, b) / 2, F.lit(1.0)))

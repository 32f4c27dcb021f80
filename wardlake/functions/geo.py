"""Geospatial expressions for coordinates and great-circle distances."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_M = 6_371_000.0


def has_valid_coordinates() -> Column:
    """Check that `latitude` and `longitude` are in range and not (0, 0), the sources' sentinel for unknown."""
    return expr(
        "abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)"
    )


def distance_m(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Return the great-circle distance between two points in metres, using the haversine formula."""
    haversine = (
        f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2)"
        f" + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)"
    )
    return expr(f"asin(sqrt(least({haversine}, 1)))") * (2 * EARTH_RADIUS_M)


def to_cartesian_exprs(prefix: str) -> list[str]:
    """Return SQL expressions for Earth-centred `x`, `y` and `z` coordinates in metres, aliased with `prefix`."""
    axis_distance = f"{EARTH_RADIUS_M!r}D * cos(radians(latitude))"
    return [
        f"{axis_distance} * cos(radians(longitude)) AS {prefix}x",
        f"{axis_distance} * sin(radians(longitude)) AS {prefix}y",
        f"{EARTH_RADIUS_M!r}D * sin(radians(latitude)) AS {prefix}z",
    ]


def chord_length_m(arc_length_m: float) -> float:
    """Convert a great-circle distance to the straight-line chord length, in metres."""
    return (
        2 * EARTH_RADIUS_M * math.sin(min(arc_length_m / EARTH_RADIUS_M, math.pi) / 2)
    )

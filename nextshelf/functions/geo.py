"""Geospatial helpers based on Earth-centred Cartesian coordinates.

Searching a 3D grid over `x`, `y` and `z` needs no special handling for the poles or the antimeridian. The
chord between two points is never longer than their great-circle distance, so a search by Euclidean distance
has no false negatives.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    expr,
    floor,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
)

EARTH_RADIUS_METRES = 6_371_000
AXES = ("x", "y", "z")


def has_valid_coordinates() -> Column:
    """Check that `lat` and `lon` are in range and not (0, 0), which devices send when they have no GPS fix."""
    condition = (
        "lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND (lat <> 0 OR lon <> 0)"
    )
    return expr(f"coalesce({condition}, false)")


def to_cartesian() -> Column:
    """Convert `lat` and `lon` to an (x, y, z) struct, in metres from the centre of the Earth."""
    lat, lon = radians("lat"), radians("lon")
    return struct(
        (EARTH_RADIUS_METRES * cos(lat) * cos(lon)).alias("x"),
        (EARTH_RADIUS_METRES * cos(lat) * sin(lon)).alias("y"),
        (EARTH_RADIUS_METRES * sin(lat)).alias("z"),
    )


def map_axes(func: Callable[[str], Column]) -> Column:
    """Build an (x, y, z) struct by applying `func` to each axis name."""
    return struct(*(func(axis).alias(axis) for axis in AXES))


def length(get_component: Callable[[str], Column]) -> Column:
    """Return the Euclidean norm of the vector with components `get_component(axis)`."""
    x, y, z = (get_component(axis) for axis in AXES)
    return sqrt(x * x + y * y + z * z)


def chord_to_arc_metres(chord_metres: Column) -> Column:
    """Convert a chord length to a great-circle distance, rounded to the nearest metre."""
    diameter = 2 * EARTH_RADIUS_METRES
    return floor(diameter * asin(least(chord_metres / diameter, lit(1.0))) + 0.5)


def euclidean_distance(left_col: str, right_col: str) -> Column:
    """Return the Euclidean distance between two point columns, in metres."""
    return length(lambda axis: col(left_col)[axis] - col(right_col)[axis])


def great_circle_distance(left_col: str, right_col: str) -> Column:
    """Return the great-circle distance between two point columns, rounded to the nearest metre."""
    return chord_to_arc_metres(euclidean_distance(left_col, right_col))

"""A cubic grid index over 3D points that turns distance searches into equi-joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, greatest, lit, sequence, struct

from nextshelf.functions.geo import AXES, length, map_axes

CUBE_COLUMNS = [f"cube_{axis}" for axis in AXES]


def point_to_cube(point_col: str, edge_length: Column | float) -> Column:
    """Return the grid coordinates of the cube containing `point_col`, as a struct."""
    return map_axes(lambda axis: floor(col(point_col)[axis] / edge_length))


def with_cube(df: DataFrame, point_col: str, edge_length: Column | float) -> DataFrame:
    """Add `CUBE_COLUMNS`, the grid coordinates of the cube containing `point_col`."""
    return df.withColumns(
        {
            name: floor(col(point_col)[axis] / edge_length)
            for name, axis in zip(CUBE_COLUMNS, AXES)
        }
    )


def explode_nearby_cubes(
    df: DataFrame, point_col: str, radius: Column | float, edge_length: Column | float
) -> DataFrame:
    """Explode each row into one row per cube within `radius` of `point_col`, adding `CUBE_COLUMNS`."""
    point, axis_distances = col(point_col), {}
    for name, axis in zip(CUBE_COLUMNS, AXES):
        span = sequence(
            floor((point[axis] - radius) / edge_length),
            floor((point[axis] + radius) / edge_length),
        )
        df = df.withColumn(name, explode(span))
        centre_distance = F.abs((col(name) + 0.5) * edge_length - point[axis])
        axis_distances[axis] = greatest(centre_distance - edge_length / 2, lit(0.0))
    return df.filter(length(axis_distances.get) <= radius)


def bounding_box(point_col: str) -> Column:
    """Aggregate a group's points into an axis-aligned bounding box with corners `low` and `high`."""
    low = map_axes(lambda axis: F.min(col(point_col)[axis]))
    high = map_axes(lambda axis: F.max(col(point_col)[axis]))
    return struct(low.alias("low"), high.alias("high"))


def min_box_distance(box_col: str, other_box_col: str) -> Column:
    """Return the minimum Euclidean distance between two bounding boxes."""
    left, right = col(box_col), col(other_box_col)
    return length(
        lambda axis: greatest(
            left["low"][axis] - right["high"][axis],
            right["low"][axis] - left["high"][axis],
            lit(0.0),
        )
    )


def max_distance_to_box(point_col: str, box_col: str) -> Column:
    """Return the maximum Euclidean distance from `point_col` to any point in `box_col`."""
    point = col(point_col)
    low = col(box_col)["low"]
    high = col(box_col)["high"]
    return length(
        lambda axis: greatest(point[axis] - low[axis], high[axis] - point[axis])
    )

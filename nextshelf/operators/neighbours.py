"""Exact geospatial k-nearest-neighbour search with a radius that adapts to local density.

A fixed radius would produce a quadratic number of pairs in dense areas. Instead, candidates are first counted
on progressively finer grids. If a query point's cube contains enough candidates, the distance to the farthest
of them is an upper bound on the search radius.
"""

from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, floor, least, lit, sequence

from nextshelf.functions.geo import euclidean_distance, chord_to_arc_metres
from nextshelf.operators.grid import (
    CUBE_COLUMNS,
    bounding_box,
    max_distance_to_box,
    with_cube,
    explode_nearby_cubes,
)
from nextshelf.operators.partitions import repartition_by_keys
from nextshelf.operators.ranking import top_n
from nextshelf.sources.scratch import materialize

# Distances are measured in whole metres, so smaller cubes would not narrow the search further.
MIN_CUBE_METRES = 1

_GRID_KEY = ["level", *CUBE_COLUMNS]


def nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, count: int, radius_metres: int
) -> DataFrame:
    """Return each query `id` with its `count` nearest `neighbours` within `radius_metres`, excluding itself.

    Both inputs have a unique `id` and a 3D `point`, and `queries` is read twice. Distances are great-circle
    distances in whole metres, with ties broken by the lowest id. Neighbours are sorted nearest first, and
    queries without neighbours are omitted.
    """
    # Queries at the same point share a search, which fetches one extra candidate to allow for a self-match.
    k = count + 1
    query_points = queries.groupBy("point").agg(F.min("id").alias("spot"))
    candidates = top_n(candidates, ["point"], ["id"], k, "place")
    candidates = materialize(candidates.selectExpr("id AS neighbour", "point AS there"))

    max_radius = radius_metres + 1.0
    dense_cubes = _find_dense_cubes(candidates, k, max_radius)
    max_level = dense_cubes.agg(F.max("level")).first()[0] or 0
    searches = materialize(
        _with_search_radius(query_points, dense_cubes, max_radius, max_level)
    )
    chord_distance = euclidean_distance("point", "there")
    matches = (
        explode_nearby_cubes(
            repartition_by_keys(searches, "spot"),
            "point",
            col("radius"),
            _cube_edge_length(max_radius),
        )
        .join(
            _explode_grid_levels(candidates, "there", max_radius, max_level), _GRID_KEY
        )
        .filter(chord_distance <= col("radius"))
        .select(
            "spot", "neighbour", chord_to_arc_metres(chord_distance).alias("metres")
        )
        .filter(col("metres") <= radius_metres)
    )
    nearest = (
        top_n(matches, ["spot"], ["metres", "neighbour"], k, "place")
        .groupBy("spot")
        .agg(
            expr(
                "sort_array(collect_list(struct(place, neighbour))).neighbour AS nearest"
            )
        )
    )
    return (
        queries.join(searches.join(nearest, "spot"), "point")
        .selectExpr("id", f"slice(array_remove(nearest, id), 1, {count}) AS neighbours")
        .filter("size(neighbours) > 0")
    )


def _find_dense_cubes(
    candidates: DataFrame, min_candidates: int, max_radius: float
) -> DataFrame:
    """Return the cubes at any level with at least `min_candidates` candidates, and their bounding `box`."""
    return materialize(
        _explode_grid_levels(
            candidates, "there", max_radius, ceil(log2(max_radius / MIN_CUBE_METRES))
        )
        .groupBy(*_GRID_KEY)
        .agg(F.count("*").alias("held"), bounding_box("there").alias("box"))
        .filter(col("held") >= min_candidates)
    )


def _with_search_radius(
    query_points: DataFrame, dense_cubes: DataFrame, max_radius: float, max_level: int
) -> DataFrame:
    """Add the `radius` that bounds each point's neighbours, and the grid `level` with a matching cube size."""
    # The extra metre includes candidates that are farther away but tie once distances are in whole metres.
    radius = least(F.min(max_distance_to_box("point", "box")) + 1, lit(max_radius))
    level = least(floor(F.log2(max_radius / col("radius"))).cast("int"), lit(max_level))
    return (
        _explode_grid_levels(query_points, "point", max_radius, max_level)
        .join(dense_cubes, _GRID_KEY, "left")
        .groupBy("spot", "point")
        .agg(radius.alias("radius"))
        .withColumn("level", level)
    )


def _explode_grid_levels(
    df: DataFrame, point_col: str, max_radius: float, max_level: int
) -> DataFrame:
    """Explode each row to its cube at every `level`. Edge length starts at `max_radius` and halves per level."""
    levels = df.withColumn("level", explode(sequence(lit(0), lit(max_level))))
    return with_cube(levels, point_col, _cube_edge_length(max_radius))


def _cube_edge_length(max_radius: float) -> Column:
    return max_radius / F.pow(2, "level")

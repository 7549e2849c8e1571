"""Exact geospatial density clustering (DBSCAN) that avoids all-pairs comparisons in dense areas.

Places with identical coordinates are deduplicated into one point. Grid cells are small enough that all points
in a cell are neighbours. A cell with enough places therefore contains only core points, and a single pair of
neighbouring core points is enough to merge two cells into a cluster (Gan and Tao, "DBSCAN revisited", 2015).
"""

from itertools import count
from math import sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from nextshelf.functions.geo import great_circle_distance, chord_to_arc_metres
from nextshelf.operators.components import connected_components
from nextshelf.operators.grid import (
    CUBE_COLUMNS,
    bounding_box,
    point_to_cube,
    min_box_distance,
    with_cube,
    explode_nearby_cubes,
)
from nextshelf.sources.scratch import materialize

# An all-core cell with more distinct points than this is dense. Only other cells are compared point by point.
FEW_SPOTS = 32


def density_clusters(
    places: DataFrame, radius_metres: int, min_places: int
) -> DataFrame:
    """Assign a `kind` and `cluster_id` to each place, given its unique `id` and 3D `point`.

    A place with at least `min_places` places within `radius_metres`, including itself, is 'core'. Connected
    core places form a cluster, identified by its lowest core id. Any other place within the radius of a core
    is 'border' and takes the lowest such cluster id; the rest are 'noise'. `places` is read twice.
    """
    cell_size = radius_metres / sqrt(3)
    points = _flag_core_points(
        _assign_points_to_cells(places, cell_size, min_places),
        radius_metres,
        min_places,
    )
    core_points = points.filter("is_core")
    nearby_core_cells = materialize(
        _join_within_distance(points.filter("NOT crowded"), core_points, radius_metres)
        .selectExpr("spot", "cell", "is_core", "other.cell AS other_cell")
        .distinct()
    )

    edges = nearby_core_cells.filter("is_core").select("cell", "other_cell")
    dense_points = points.filter("crowded")
    if not dense_points.isEmpty():
        edges = edges.unionByName(
            _link_dense_cells(dense_points, radius_metres, cell_size)
        )

    memberships = (
        core_points.select("spot", "cell")
        .unionByName(
            nearby_core_cells.filter("NOT is_core").selectExpr(
                "spot", "other_cell AS cell"
            )
        )
        .join(_assign_cell_clusters(core_points, edges), "cell")
        .groupBy("spot")
        .agg(F.min("cluster_id").alias("cluster_id"))
    )
    kind = expr(
        "CASE WHEN is_core THEN 'core' WHEN cluster_id IS NULL THEN 'noise' ELSE 'border' END"
    )
    labelled = points.join(memberships, "spot", "left")
    return places.join(labelled, "point").select("id", kind.alias("kind"), "cluster_id")


def _assign_points_to_cells(
    places: DataFrame, cell_size: float, min_places: int
) -> DataFrame:
    """Return each distinct point with its cell and `places` count. `spot` and `cell` use their lowest id."""
    points = (
        places.groupBy("point")
        .agg(F.min("id").alias("spot"), F.count("*").alias("places"))
        .withColumn("cube", point_to_cube("point", cell_size))
    )
    has_min_places = F.sum("places") >= min_places
    cells = points.groupBy("cube").agg(
        F.min("spot").alias("cell"),
        has_min_places.alias("in_full_cell"),
        (has_min_places & (F.count("*") > FEW_SPOTS)).alias("crowded"),
    )
    return materialize(points.join(materialize(cells), "cube").drop("cube"))


def _flag_core_points(
    points: DataFrame, radius_metres: int, min_places: int
) -> DataFrame:
    """Add `is_core`. Neighbours are counted only for points in cells with fewer than `min_places` places."""
    neighbours = _join_within_distance(
        points.filter("NOT in_full_cell"), points, radius_metres
    )
    counts = neighbours.groupBy("spot").agg(F.sum("other.places").alias("near"))
    is_core = col("in_full_cell") | (col("near") >= min_places)
    return materialize(
        points.join(counts, "spot", "left").withColumn("is_core", is_core).drop("near")
    )


def _assign_cell_clusters(core_points: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the `cluster_id` of each `cell` containing core points, given the `edges` between those cells."""
    edges = edges.unionByName(
        core_points.selectExpr("cell", "cell AS other_cell")
    ).distinct()
    components = connected_components(edges).selectExpr("node AS cell", "component")
    cells = materialize(
        core_points.groupBy("cell")
        .agg(F.min("spot").alias("first_core"))
        .join(components, "cell")
    )
    cluster_ids = cells.groupBy("component").agg(
        F.min("first_core").alias("cluster_id")
    )
    return cells.join(materialize(cluster_ids), "component").select(
        "cell", "cluster_id"
    )


def _join_within_distance(
    points: DataFrame, others: DataFrame, radius_metres: float
) -> DataFrame:
    """Join `points` to each `other` row within `radius_metres`. One side must be spatially sparse."""
    search_radius = radius_metres + 1.0
    others = with_cube(
        others.select(struct(*others.columns).alias("other")),
        "other.point",
        2 * search_radius,
    )
    pairs = explode_nearby_cubes(
        points, "point", search_radius, 2 * search_radius
    ).join(others, CUBE_COLUMNS)
    return pairs.filter(great_circle_distance("point", "other.point") <= radius_metres)


def _link_dense_cells(
    points: DataFrame, radius_metres: int, cell_size: float
) -> DataFrame:
    """Return (`cell`, `other_cell`) edges between cells that have a pair of points within `radius_metres`.

    A pair of bounding boxes is pruned if they are too far apart, and accepted if their representative points
    are within the radius. Otherwise both are halved along every axis and the subcubes are checked, so only
    points separated by roughly the radius are ever compared individually.
    """
    cells = points.groupBy("cell").agg(F.min("point").alias("point"))
    cells = cells.withColumn("part", point_to_cube("point", cell_size))
    # Every point is within `radius_metres` of its cell's representative point.
    pending_pairs = (
        _join_within_distance(cells, cells, 3 * radius_metres + 3)
        .filter("cell < other.cell")
        .selectExpr("part AS whole", "other.part AS other_whole")
    )
    edges = points.selectExpr("cell", "cell AS other_cell").limit(0)
    for depth in count(1):
        subcubes = _subdivide_cubes(points, cell_size / 2**depth)
        checked_pairs = materialize(
            pending_pairs.join(subcubes, "whole")
            .join(
                subcubes.toDF(*(f"other_{column}" for column in subcubes.columns)),
                "other_whole",
            )
            .filter(
                chord_to_arc_metres(min_box_distance("box", "other_box"))
                <= radius_metres
            )
            .withColumn(
                "near", great_circle_distance("point", "other_point") <= radius_metres
            )
            .select("cell", "other_cell", "part", "other_part", "near")
        )
        new_edges = checked_pairs.filter("near").select("cell", "other_cell")
        edges = edges.unionByName(new_edges)
        unresolved = checked_pairs.join(new_edges, ["cell", "other_cell"], "anti")
        pending_pairs = materialize(
            unresolved.selectExpr("part AS whole", "other_part AS other_whole")
        )
        if pending_pairs.isEmpty():
            break
    return edges


def _subdivide_cubes(points: DataFrame, edge_length: float) -> DataFrame:
    """Return each subcube (`part`) of `edge_length` with its parent (`whole`), one point and bounding box."""
    cubes = point_to_cube("point", 2 * edge_length).alias("whole"), point_to_cube(
        "point", edge_length
    ).alias("part")
    subcubes = points.groupBy("cell", *cubes)
    return subcubes.agg(
        F.min("point").alias("point"), bounding_box("point").alias("box")
    )

"""Exact point-in-polygon lookup in the longitude and latitude plane.

Coordinates are converted to integer microdegrees, so points on an edge are detected exactly. Each polygon is
indexed by the grid cells covering its bounding box, and each cell stores only the edges that intersect its
latitude band. A point is then tested against only those edges.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, array_min, collect_list, expr

from nextshelf.sources.scratch import materialize

# The largest polygon is this many grid cells across, which bounds the number of cells any polygon covers.
GRID_CELLS_PER_SIDE = 16

# The sign indicates which side of an edge the point (x, y) is on; 0 means collinear.
_CROSS_PRODUCT = "((e.x2 - e.x1) * (y - e.y1) - (e.y2 - e.y1) * (x - e.x1))"
_ON_EDGE = (
    f"{_CROSS_PRODUCT} = 0 AND x >= least(e.x1, e.x2) AND x <= greatest(e.x1, e.x2) "
    "AND y >= least(e.y1, e.y2) AND y <= greatest(e.y1, e.y2)"
)
_CROSSES_EASTWARD_RAY = (
    f"(e.y1 > y) <> (e.y2 > y) AND ({_CROSS_PRODUCT} > 0) = (e.y2 > e.y1)"
)


def find_containing_polygons(points: DataFrame, polygons: DataFrame) -> DataFrame:
    """Return each point's `id` with every `outline_id` that contains it, by the even-odd rule or on an edge.

    `points` has `id`, `lat` and `lon`, with coordinates as decimals of scale 6. `polygons` has `outline_id`
    and `boundary`, an implicitly closed ring of vertices in the same format. Boundaries that are null,
    contain a null or have fewer than three vertices are ignored.
    """
    is_valid = "size(boundary) >= 3 AND forall(boundary, c -> c.lat IS NOT NULL AND c.lon IS NOT NULL)"
    rings = polygons.filter(is_valid).selectExpr(
        "outline_id",
        f"transform(boundary, c -> {_to_microdegrees('c.lon')}) AS xs",
        f"transform(boundary, c -> {_to_microdegrees('c.lat')}) AS ys",
    )
    extent = rings.selectExpr(
        "max(greatest(array_max(xs) - array_min(xs), array_max(ys) - array_min(ys)))"
    )
    cell_size = (extent.first()[0] or 0) // GRID_CELLS_PER_SIDE + 1
    return (
        points.selectExpr(
            "id", f"{_to_microdegrees('lon')} AS x", f"{_to_microdegrees('lat')} AS y"
        )
        .selectExpr("*", f"y div {cell_size} AS band", f"x div {cell_size} AS strip")
        .join(_index_edges_by_cell(rings, cell_size), ["band", "strip"])
        .filter(
            f"size(filter(edges, e -> {_CROSSES_EASTWARD_RAY})) % 2 = 1 OR exists(edges, e -> {_ON_EDGE})"
        )
        .select("id", "outline_id")
    )


def _index_edges_by_cell(rings: DataFrame, cell_size: int) -> DataFrame:
    """Return one row per polygon, latitude `band` and longitude `strip`, with its `edges` in that band."""

    def explode_cell_range(low: str, high: str) -> Column:
        return expr(f"explode(sequence({low} div {cell_size}, {high} div {cell_size}))")

    edge = "named_struct('x1', x, 'y1', ys[i], 'x2', xs[(i + 1) % size(xs)], 'y2', ys[(i + 1) % size(xs)])"
    return materialize(
        rings.withColumns({"west": array_min("xs"), "east": array_max("xs")})
        .withColumn("e", expr(f"explode(transform(xs, (x, i) -> {edge}))"))
        .withColumn(
            "band", explode_cell_range("least(e.y1, e.y2)", "greatest(e.y1, e.y2)")
        )
        .groupBy("outline_id", "west", "east", "band")
        .agg(collect_list("e").alias("edges"))
        .select(
            "outline_id",
            "band",
            explode_cell_range("west", "east").alias("strip"),
            "edges",
        )
    )


def _to_microdegrees(degrees: str) -> str:
    return f"bigint({degrees} * 1000000)"
